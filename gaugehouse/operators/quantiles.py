"""Exact order statistics for arbitrarily large groups."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 20


def histogram(df: DataFrame, keys: list[str], level: Column) -> DataFrame:
    """Return the ``count`` of each integer ``level`` per key.

    Null keys are dropped and null levels set to zero up front, so later joins push down no null
    filters and every use of the histogram shares one scan and one shuffle.
    """
    return (
        df.dropna(subset=keys)
        .groupBy(*keys, F.zeroifnull(level).alias("level"))
        .count()
    )


def levels_at_ranks(
    counts: DataFrame, keys: list[str], ranks: DataFrame, rank_cols: list[str]
) -> DataFrame:
    """Replace the 1-based ranks in the ``rank_cols`` of ``ranks`` with the levels at those ranks.

    Sorting a whole group would require it to fit in one task. Instead, the ``histogram`` is
    aggregated into bands of 2**20 levels, and only bands containing a requested rank are sorted.
    """
    banded = counts.withColumn("band", F.shiftright("level", _BAND_BITS))
    band_cumsum = F.sum("in_band").over(Window.partitionBy(keys).orderBy("band"))
    contains_rank = (
        F.col(name).between(F.col("below") + 1, F.col("passed")) for name in rank_cols
    )
    target_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("passed", band_cumsum)
        .withColumn("below", F.col("passed") - F.col("in_band"))
        .join(ranks.select(*keys, *rank_cols), keys)
        .filter(reduce(or_, contains_rank))
    )
    level_cumsum = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("level")
    )
    rank_levels = (
        banded.join(target_bands, [*keys, "band"])
        .withColumn("reached", F.col("below") + level_cumsum)
        .groupBy(keys)
        .agg(
            *(
                F.min(F.when(F.col("reached") >= F.col(c), F.col("level"))).alias(c)
                for c in rank_cols
            )
        )
    )
    return ranks.drop(*rank_cols).join(rank_levels, keys, "left")


def exact_medians(df: DataFrame, keys: list[str], level: Column) -> DataFrame:
    """Return each key's ``count`` and ``median`` level, averaging the middle two for even counts."""
    counts = histogram(df, keys, level)
    total = F.sum("count")
    middle_ranks = counts.groupBy(keys).agg(
        total.alias("total"),
        F.shiftright(total + 1, 1).alias("lower"),
        (F.shiftright(total, 1) + 1).alias("upper"),
    )
    middle_levels = levels_at_ranks(counts, keys, middle_ranks, ["lower", "upper"])
    median = (F.col("lower") + F.col("upper")) / 2
    return middle_levels.select(
        *keys, median.alias("median"), F.col("total").alias("count")
    )
