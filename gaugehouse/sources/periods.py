"""Table partitioning by day or month."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.times import HOUR, floor_to, utc_date
from gaugehouse.tables import Table

_SKEWED_DAY_SLOT = 4 * HOUR


def day_of(table: Table) -> Column:
    """Return the table's date column, or the UTC date of its timestamp column."""
    return F.col(table.time_column) if table.is_dated else utc_date(table.time_column)


def partition_day(day: Column) -> Column:
    """Clamp a date to the range supported by partition folder names (years 1 to 9999)."""
    min_date, max_date = (
        F.lit(str(bound)).cast("date") for bound in (date.min, date.max)
    )
    return F.least(F.greatest(day, min_date), max_date)


def write_partitioned(table: Table, df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder, partitioned as ``period=2025-07-18`` or ``period=2025-07``."""
    day = partition_day(day_of(table)).cast("string")
    month = F.substring(day, 1, len("yyyy-mm"))
    period = day if table.period == "day" else month
    time_bucket = F.lit(0)
    if table.stragglers:
        use_monthly_partition = F.expr(table.stragglers)
        period = F.when(use_monthly_partition, month).otherwise(period)
        time_bucket = F.when(
            ~use_monthly_partition, floor_to(table.time_column, _SKEWED_DAY_SLOT)
        )
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    (
        df.withColumns({"period": period, "slot": time_bucket})
        .hint("rebalance", "period", "slot")
        .drop("slot")
        .sortWithinPartitions("period", *table.key)
        .write.partitionBy("period")
        .parquet(folder)
    )


def period_bounds(period: str) -> tuple[date, date]:
    """Return the first and last day of a period such as ``2025-07-18`` or ``2025-07``."""
    if len(period) > len("yyyy-mm"):
        return date.fromisoformat(period), date.fromisoformat(period)
    first_day = date.fromisoformat(f"{period}-01")
    return first_day, first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )
