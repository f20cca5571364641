"""Compute each sensor's baseline mean and range by iterative three-sigma clipping.

Readings are first aggregated into a histogram of distinct values. Most sensors have low cardinality
regardless of reporting rate, so each is clipped within a single task. High-cardinality series use
one distributed aggregation per iteration instead. Both paths use integer arithmetic, so a value
exactly on a clipping bound is retained.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.catalog import STEADY_MEASURES
from gaugehouse.functions.measures import from_thousandths, to_thousandths
from gaugehouse.operators.joins import broadcast_if_small
from gaugehouse.operators.quantiles import histogram
from gaugehouse.session import union_all
from gaugehouse.sources.scratch import materialize
from gaugehouse.tables import SERIES_KEY

CLIP_SIGMAS = 3
MAX_LEVELS_PER_TASK = 50_000

_CLIP_RESULT_SCHEMA = (
    "rounds int, kept bigint, discarded bigint, mean double, low bigint, high bigint"
)


def _clip_bounds(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return inclusive integer bounds for the mean +/- ``CLIP_SIGMAS`` sample standard deviations."""
    margin = isqrt(
        CLIP_SIGMAS**2 * count * (count * sum_squares - total**2) // max(count - 1, 1)
    )
    return -((margin - total) // count), (total + margin) // count


def _sigma_clip(levels: list[int], counts: list[int]) -> tuple:
    """Sigma-clip a histogram and return a tuple matching ``_CLIP_RESULT_SCHEMA``.

    ``levels`` must be sorted ascending, so the retained values always form a contiguous slice.
    """
    bins = list(zip(levels, counts, strict=True))
    moments = [
        [0, *accumulate(n * level**power for level, n in bins)] for power in range(3)
    ]
    start, stop, iterations = 0, len(levels), 0
    while True:
        n_kept, total, sum_squares = (sums[stop] - sums[start] for sums in moments)
        low, high = _clip_bounds(n_kept, total, sum_squares)
        if low <= levels[start] and levels[stop - 1] <= high:
            n_discarded = moments[0][-1] - n_kept
            return (
                iterations,
                n_kept,
                n_discarded,
                total / n_kept,
                levels[start],
                levels[stop - 1],
            )
        start, stop = bisect_left(levels, low, start, stop), bisect_right(
            levels, high, start, stop
        )
        iterations += 1


def _sigma_clip_local(counts: DataFrame) -> DataFrame:
    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip(levels: pd.Series, weights: pd.Series) -> pd.DataFrame:
        histograms = zip(levels, weights, strict=True)
        return pd.DataFrame(
            [
                _sigma_clip(level.tolist(), weight.tolist())
                for level, weight in histograms
            ]
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("level", "count")))
    return (
        counts.groupBy(SERIES_KEY)
        .agg(sorted_bins.alias("bars"))
        .select(*SERIES_KEY, clip("bars.level", "bars.count").alias("outcome"))
        .select(*SERIES_KEY, "outcome.*")
    )


def _sigma_clip_distributed(
    counts: DataFrame, active_series: DataFrame
) -> list[DataFrame]:
    @F.pandas_udf("low bigint, high bigint")
    def compute_bounds(
        count: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        moments = zip(count, total, sum_squares, strict=True)
        return pd.DataFrame([_clip_bounds(*map(int, sums)) for sums in moments])

    level, count = F.col("level"), F.col("count")
    decimal_level = level.cast("decimal(11,0)")
    has_converged = (F.col("fence.low") <= F.col("low")) & (
        F.col("high") <= F.col("fence.high")
    )
    results = []
    while not active_series.isEmpty():
        moments = (
            counts.join(broadcast_if_small(active_series), SERIES_KEY)
            .where(level.between(F.col("low"), F.col("high")))
            .groupBy(*SERIES_KEY, "readings")
            .agg(
                F.sum(count).alias("kept"),
                F.sum(decimal_level * count).alias("total"),
                F.sum(decimal_level * decimal_level * count).alias("squares"),
                F.min(level).alias("low"),
                F.max(level).alias("high"),
            )
            .withColumn("fence", compute_bounds("kept", "total", "squares"))
        )
        moments = materialize(moments, "fences")
        results.append(
            moments.where(has_converged).select(
                *SERIES_KEY,
                F.lit(len(results)).alias("rounds"),
                "kept",
                (F.col("readings") - F.col("kept")).alias("discarded"),
                (F.col("total").cast("double") / F.col("kept")).alias("mean"),
                "low",
                "high",
            )
        )
        active_series = moments.where(~has_converged).select(
            *SERIES_KEY,
            "readings",
            F.greatest("low", "fence.low").alias("low"),
            F.least("high", "fence.high").alias("high"),
        )
    return results


def compute_clipped_baselines(
    readings: DataFrame, max_levels: int = MAX_LEVELS_PER_TASK
) -> DataFrame:
    """Return the mean and range of each steady series after three-sigma clipping converges."""
    steady_df = readings.where(
        F.col("parameter").isin(*STEADY_MEASURES) & F.isnotnull("value")
    )
    counts = materialize(
        histogram(steady_df, SERIES_KEY, to_thousandths(F.col("value"))), "histogram"
    )
    series_stats = counts.groupBy(SERIES_KEY).agg(
        F.count("*").alias("levels"),
        F.sum("count").alias("readings"),
        F.min("level").alias("low"),
        F.max("level").alias("high"),
    )
    high_cardinality_df = broadcast_if_small(
        series_stats.where(F.col("levels") > max_levels)
    )
    local_results = _sigma_clip_local(
        counts.join(high_cardinality_df, SERIES_KEY, "left_anti")
    )
    return union_all(
        [local_results, *_sigma_clip_distributed(counts, high_cardinality_df)]
    ).select(
        *SERIES_KEY,
        "rounds",
        "kept",
        "discarded",
        (F.col("mean") / 1000).alias("mean_value"),
        from_thousandths(F.col("low")).alias("min_value"),
        from_thousandths(F.col("high")).alias("max_value"),
    )
