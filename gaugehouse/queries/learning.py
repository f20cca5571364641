"""Jobs that fit statistical and machine learning models to the stored readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.models.anomalies import find_sensor_anomalies
from gaugehouse.models.baselines import compute_clipped_baselines
from gaugehouse.models.climates import cluster_climates
from gaugehouse.models.heat_index import estimate_heat_index
from gaugehouse.models.hourly_temperature import predict_next_hour
from gaugehouse.queries.context import read, read_each
from gaugehouse.tables import AGG_HOURLY, DIM_STATION, FACT_TELEMETRY

# Default training cutoffs: the models train on earlier data and predict the rest.
HEAT_INDEX_TRAINING_END = datetime(2025, 7, 17, 16, tzinfo=UTC)
TEMPERATURE_TRAINING_END = datetime(2025, 7, 10, tzinfo=UTC)


def clipped_series_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and range by iteratively removing outliers."""
    return compute_clipped_baselines(read(spark, data_dir, FACT_TELEMETRY))


def learn_heat_index(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = HEAT_INDEX_TRAINING_END
) -> DataFrame:
    """Estimate the heat index from temperature and humidity to impute faulty sensor values."""
    return estimate_heat_index(read(spark, data_dir, FACT_TELEMETRY), learn_before)


def predict_hourly_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = TEMPERATURE_TRAINING_END
) -> DataFrame:
    """Predict each hour's temperature from the previous hour, to fill gaps or validate readings."""
    return predict_next_hour(read(spark, data_dir, AGG_HOURLY), learn_before)


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into three climate classes, with no need for a manual region mapping."""
    return cluster_climates(read(spark, data_dir, FACT_TELEMETRY))


def detect_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stuck values and spikes based on each sensor's history and its neighbours."""
    return find_sensor_anomalies(
        *read_each(spark, data_dir, FACT_TELEMETRY, AGG_HOURLY, DIM_STATION)
    )
