"""Forecast hourly temperature from the previous hour and the median change by hour of day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.measures import to_thousandths
from gaugehouse.functions.times import (
    HOUR,
    to_timestamp_column,
    to_micros,
    floor_div_duration,
)
from gaugehouse.operators.quantiles import exact_medians


def predict_next_hour(hourly: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on hours before ``train_cutoff`` and predict the rest where the previous hour has data.

    The model is the network-wide median change for each hour of the day. The median is robust to
    outliers, and modeling the change generalizes to stations not seen in training.
    """
    previous_hour_window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-to_micros(HOUR), -to_micros(HOUR))
    )
    lagged = (
        hourly.filter((F.col("parameter") == "temperature") & F.isnotnull("avg_value"))
        .select(
            "site_id",
            "hour_start",
            F.col("avg_value").alias("actual"),
            F.max("avg_value").over(previous_hour_window).alias("previous"),
        )
        .filter(F.isnotnull("previous"))
        .withColumn(
            "hour_of_day",
            F.pmod(floor_div_duration(F.unix_micros("hour_start"), HOUR), 24),
        )
    )
    is_training = F.col("hour_start") < to_timestamp_column(train_cutoff)
    change = to_thousandths(F.col("actual") - F.col("previous"))
    medians = exact_medians(lagged.filter(is_training), ["hour_of_day"], change)
    change_by_hour_of_day = medians.select(
        "hour_of_day", (F.col("median") / 1000).alias("change")
    )
    return (
        lagged.filter(~is_training)
        .join(F.broadcast(change_by_hour_of_day), "hour_of_day", "left")
        .withColumn(
            "predicted", F.col("previous").cast("double") + F.zeroifnull("change")
        )
        .drop("hour_of_day", "change")
    )
