"""Cluster stations into climate groups by median temperature and humidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import to_thousandths
from gaugehouse.operators.quantiles import exact_medians
from gaugehouse.sources.scratch import materialize
from gaugehouse.tables import SERIES_KEY

_MEDIAN_COLUMNS = {"temperature": "median_temperature", "humidity": "median_humidity"}
NUM_PARTITIONS = 16
_NUM_INITS = 8
# Retry with a new seed while the fraction of unexplained variance exceeds this threshold.
_ACCEPTABLE_REST = 1 / 3


def _station_medians(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(
        F.col("parameter").isin(*_MEDIAN_COLUMNS) & F.isnotnull("value")
    )
    median_exprs = (
        F.max(F.when(F.col("parameter") == code, F.col("median") / 1000)).alias(name)
        for code, name in _MEDIAN_COLUMNS.items()
    )
    series_medians = exact_medians(
        valid_readings, SERIES_KEY, to_thousandths(F.col("value"))
    )
    return series_medians.groupBy("site_id").agg(*median_exprs).dropna()


def _fit_best_kmeans(
    features: DataFrame, num_stations: int, num_clusters: int, num_partitions: int
) -> KMeansModel:
    """Return the lowest-cost model of the seeds tried, partitioning deterministically for reproducibility."""
    partitioned = features.repartition(num_partitions, "site_id").sortWithinPartitions(
        "site_id"
    )
    models = []
    for seed in range(_NUM_INITS):
        models.append(
            KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=300).fit(partitioned)
        )
        if models[-1].summary.trainingCost <= _ACCEPTABLE_REST * num_stations * len(
            _MEDIAN_COLUMNS
        ):
            break
    return min(
        models, key=lambda model: round(model.summary.trainingCost / num_stations, 9)
    )


def cluster_climates(
    readings: DataFrame, num_clusters: int = 3, num_partitions: int = NUM_PARTITIONS
) -> DataFrame:
    """Return each station's exact medians and k-means ``cluster``, numbered coolest first."""
    medians = materialize(_station_medians(readings), "medians")
    feature_cols = list(_MEDIAN_COLUMNS.values())
    stat_exprs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    num_stations, *feature_stats = medians.agg(F.count("*"), *stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return medians.withColumn("cluster", F.lit(0))
    standardized = {
        f"standard_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
    }
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    features = assembler.transform(medians.withColumns(standardized))
    model = _fit_best_kmeans(features, num_stations, num_clusters, num_partitions)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit(
        [sorted(set(centroids)).index(centroid) for centroid in centroids]
    )
    return model.transform(features).select(
        *medians.columns, F.get(cluster_ids, "prediction").alias("cluster")
    )
