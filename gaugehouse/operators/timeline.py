"""The combined effect of many consecutive loads, computed in one pass over the readings.

Loading poll after poll rewrites the warehouse once per poll. But with the runs numbered from 1, a
reading takes part in each derived table during one unbroken stretch of runs: from the run that
inserts it to the last one whose lookback still reaches it. Everything that the runs would leave
behind, and every count along the way, follows from those stretches. Run 0 stands for what was
stored beforehand.

A run's clock is the ``ingested_at`` of its readings. No window here holds more than a few rows per
run or pair of runs, however many readings a series has.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.measures import rounded_mean
from gaugehouse.functions.times import to_utc, add_duration
from gaugehouse.operators.dedupe import keep_last, dedupe_across_batches
from gaugehouse.operators.merges import with_reading_ids
from gaugehouse.policy import Policy
from gaugehouse.tables import FACT_LATEST, READING_KEY, SERIES_KEY, STATISTICS, Table


def count_runs(rows: DataFrame, clocks: list[datetime], **times: Column) -> DataFrame:
    """Add, under each name, how many of the ascending clocks are at or before that time.

    This is a binary search with one projection per step, which stays in generated code.
    """
    listed = F.lit([to_utc(clock) for clock in clocks])

    def advanced(name: str, step: int) -> Column:
        reached = F.try_element_at(listed, F.col(name) + step) <= times[name]
        return F.col(name) + F.when(reached, step).otherwise(0)

    rows = rows.withColumns({name: F.lit(0) for name in times})
    for power in reversed(range(len(clocks).bit_length())):
        rows = rows.withColumns({name: advanced(name, 2**power) for name in times})
    return rows


def compute_reading_lifetimes(
    stored: DataFrame, queue: DataFrame, clocks: list[datetime], policy: Policy
) -> DataFrame:
    """One row per stored reading and per run's offer, with the runs in which it plays a part.

    ``run`` offered it, and it is ``taken`` unless its key was stored at that moment. A taken
    reading is there from run ``since`` until ``deleted_by`` expires it, which may be past the last
    run. ``hourly_until``, ``daily_until`` and ``snapshot_until`` are the last runs that use it.
    """
    offers = dedupe_across_batches(queue, within=("ingested_at",)).select(
        FACT_LATEST.columns
    )
    entries = offers.withColumn("offered_at", F.col("ingested_at")).unionByName(
        stored.select(FACT_LATEST.columns), allowMissingColumns=True
    )
    earliest = F.min("run").over(
        Window.partitionBy(F.xxhash64(*READING_KEY), *READING_KEY)
    )
    entries = count_runs(entries, clocks, run=F.col("offered_at")).drop("offered_at")
    entries = count_runs(
        entries.withColumn("first_run", earliest),
        clocks,
        hourly_until=add_duration("observed_at", policy.raw_retention),
        daily_until=add_duration("observed_at", policy.daily_lookback),
        snapshot_until=add_duration("ingested_at", policy.snapshot_lookback),
    )
    run = F.col("run")
    too_old_from = F.col("hourly_until") + 1
    deleted_by = F.greatest(run, too_old_from)
    lives = entries.withColumns(
        {
            "taken": (run == F.col("first_run")) | (run > too_old_from),
            "since": F.greatest(run, F.lit(1)),
            "deleted_by": deleted_by,
            "daily_until": F.least("daily_until", deleted_by),
            "snapshot_until": F.least("snapshot_until", deleted_by),
        }
    )
    return with_reading_ids(lives.drop("first_run"), stored)


def _filter_live_readings(lives: DataFrame, until: str) -> DataFrame:
    used = lives.withColumnRenamed(until, "until")
    return used.filter(F.col("taken") & (F.col("since") <= F.col("until")))


def aggregate_bucket_intervals(
    lives: DataFrame, bucket: Column, until: str
) -> DataFrame:
    """Partial statistics per summary bucket and stretch of runs (``since``, ``until``)."""
    return (
        _filter_live_readings(lives, until)
        .groupBy(*SERIES_KEY, bucket, "since", "until")
        .agg(
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("value").alias("samples"),
        )
    )


def last_recomputed(stretches: DataFrame, table: Table) -> DataFrame:
    """Each bucket as the last run that still saw any of its readings computed it."""
    key = list(table.key)
    per_end = stretches.groupBy(*key, "until").agg(
        rounded_mean(F.sum("total"), F.sum("samples")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("samples").cast("int").alias("sample_count"),
    )
    return per_end.groupBy(key).agg(
        *(F.max_by(name, "until").alias(name) for name in STATISTICS)
    )


def sample_count_deltas(
    stretches: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Rows of ``run`` and the ``change`` that it makes to a bucket's ``sample_count``.

    A run that sees none of a bucket's readings leaves the bucket as it was.
    """
    key = list(table.key)
    so_far = Window.partitionBy(key).orderBy("run")

    def event(run: Column, sign: int) -> Column:
        samples = sign * F.col("samples")
        return F.struct(
            run.alias("run"), F.lit(sign).alias("open"), samples.alias("samples")
        )

    before = F.coalesce(F.lag("samples").over(so_far), "sample_count", F.lit(0))
    events = F.array(event(F.col("since"), 1), event(F.col("until") + 1, -1))
    return (
        stretches.select(*key, F.inline(events))
        .withColumns({name: F.sum(name).over(so_far) for name in ("open", "samples")})
        .filter(F.col("open") > 0)
        .join(stored.select(*key, "sample_count"), key, "left")
        .select("run", (F.col("samples") - before).alias("change"))
    )


def final_snapshot(lives: DataFrame, stored: DataFrame) -> DataFrame:
    """The snapshot after the last run: per series, the last candidate that changed anything."""
    per_stretch = _filter_live_readings(lives, "snapshot_until").select(
        *FACT_LATEST.columns, "since", "until"
    )
    per_run = keep_last(
        per_stretch, [*SERIES_KEY, "since", "until"], "observed_at"
    ).select(*FACT_LATEST.columns, F.explode(F.sequence("since", "until")).alias("run"))
    candidates = keep_last(per_run, [*SERIES_KEY, "run"], "observed_at")
    shown = F.struct("observed_at", "value")
    changed = ~shown.eqNullSafe(
        F.lag(shown).over(Window.partitionBy(SERIES_KEY).orderBy("run"))
    )
    changes = (
        candidates.unionByName(stored.withColumn("run", F.lit(0)))
        .withColumn("changed", changed)
        .filter("changed")
    )
    return keep_last(changes, SERIES_KEY, "run").select(FACT_LATEST.columns)
