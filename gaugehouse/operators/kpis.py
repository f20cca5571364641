"""Dashboard KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import ACTIVE


def compute_kpis(latest_view: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the six KPIs from the latest view, optionally grouped by ``group_cols``.

    "Latest" means the rows at a measure's maximum timestamp within the group, including faulty
    ones: if all of them are faulty, the KPI is null and does not fall back to an older value.
    Metrics are aggregated per timestamp before selecting the latest, which needs one scan and no
    join.
    """
    parameter = F.col("parameter")
    value = F.col("value")
    time = F.when(
        parameter.isin("temperature", "rainfall"), F.col("observed_at")
    ).alias("time")
    has_temperature = (parameter == "temperature") & value.isNotNull()
    hottest_sort_key = F.struct(-value, F.lower("site_name"), "site_name")
    metrics_by_time = latest_view.groupBy(*group_cols, "parameter", time).agg(
        F.avg(value.cast("double")).alias("mean"),
        F.min(F.when(has_temperature, hottest_sort_key)).alias("hottest"),
        F.max("observed_at_manila").alias("local_time"),
        F.count_if(F.col("station_status") == ACTIVE).alias("active"),
        F.count_if(F.col("station_status") != ACTIVE).alias("offline"),
    )

    def get_latest_metric(metric: str, code: str) -> Column:
        return F.max_by(metric, F.when(parameter == code, F.col("time")))

    def count_temperature_stations(count_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(parameter == "temperature", F.col(count_col))))

    return metrics_by_time.groupBy(*group_cols).agg(
        get_latest_metric("mean", "temperature").alias("latest_temperature"),
        count_temperature_stations("active").alias("active_stations"),
        count_temperature_stations("offline").alias("offline_stations"),
        get_latest_metric("hottest.site_name", "temperature").alias("hottest_location"),
        get_latest_metric("local_time", "temperature").alias("last_observation_manila"),
        get_latest_metric("mean", "rainfall").alias("latest_rainfall"),
    )
