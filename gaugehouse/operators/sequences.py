"""Skew-tolerant window operations over each key's ordered rows.

A window partitioned by series sorts the whole series in a single task, which fails when one
research mast accounts for a third of the table. Here hot keys are split into slices that are sorted
independently, and only each slice's first and last rows are shuffled together to resolve the slice
boundaries. If there are no hot keys, the optimizer prunes that second step, leaving a plain window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.joins import HOT_KEY_THRESHOLD, find_hot_keys


def slice_hot_keys(
    df: DataFrame,
    keys: list[str],
    slice_expr: Column,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add a ``slice`` column: ``slice_expr`` for keys with over ``busy_rows`` rows, otherwise null.

    ``slice_expr`` must be non-decreasing in the sort order used by downstream windows.
    """
    with_counts = df.join(find_hot_keys(df, keys, busy_rows), keys, "left")
    return with_counts.withColumn(
        "slice", F.when(F.isnotnull("key_rows"), slice_expr)
    ).drop("key_rows")


def with_lag_and_lead(
    sliced: DataFrame, keys: list[str], order_col: str, value_col: str
) -> DataFrame:
    """Add each row's 1-based ``position`` and the ``previous`` and ``next`` value of ``value_col``.

    ``order_col`` must be unique within a key, and ``value_col`` must not contain nulls.
    """
    key_window = Window.partitionBy(keys).orderBy("slice")
    boundaries = (
        sliced.filter(F.isnotnull("slice"))
        .groupBy(*keys, "slice")
        .agg(
            F.min_by(value_col, order_col).alias("first"),
            F.max_by(value_col, order_col).alias("last"),
            F.count("*").alias("rows"),
        )
        .select(
            *keys,
            "slice",
            F.lag("last").over(key_window).alias("before_slice"),
            F.lead("first").over(key_window).alias("after_slice"),
            (F.sum("rows").over(key_window) - F.col("rows")).alias("rows_before"),
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(order_col)
    return sliced.join(boundaries, [*keys, "slice"], "left").select(
        *sliced.columns,
        (F.zeroifnull("rows_before") + F.row_number().over(slice_window)).alias(
            "position"
        ),
        F.coalesce(F.lag(value_col).over(slice_window), "before_slice").alias(
            "previous"
        ),
        F.coalesce(F.lead(value_col).over(slice_window), "after_slice").alias("next"),
    )


def find_consecutive_runs(
    sliced: DataFrame, keys: list[str], order_col: str, state: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``state`` (gaps and islands).

    The output has the keys, the run's 1-based ``number``, its ``length``, and four row structs: its
    ``first`` and ``last`` rows, and the rows just ``before`` and ``after`` it (null if none).
    """
    payload_cols = [name for name in sliced.columns if name not in (*keys, "slice")]
    packed = sliced.withColumn("row", F.struct(*payload_cols, state.alias("state")))
    is_run_start = F.isnull("previous") | ~F.col("row.state").eqNullSafe(
        F.col("previous.state")
    )
    boundaries = (
        with_lag_and_lead(packed, keys, order_col, "row")
        .filter(is_run_start | F.isnull("next"))
        .withColumn(
            "mark", F.struct(is_run_start.alias("opens"), "position", "row", "previous")
        )
        .select(*keys, "slice", order_col, "mark")
    )
    # The boundary after a run's start is either the start of the next run or the key's last row.
    end = F.coalesce("next", "mark")
    has_next_run = F.col("next.opens")
    end_position = F.when(has_next_run, end["position"]).otherwise(end["position"] + 1)
    return (
        with_lag_and_lead(boundaries, keys, order_col, "mark")
        .filter("mark.opens")
        .select(
            *keys,
            F.col("position").alias("number"),
            (end_position - F.col("mark.position")).alias("length"),
            F.col("mark.row").alias("first"),
            F.when(has_next_run, end["previous"]).otherwise(end["row"]).alias("last"),
            F.col("mark.previous").alias("before"),
            F.when(has_next_run, end["row"]).alias("after"),
        )
    )
