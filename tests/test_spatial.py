"""Test neighbour searches against all-pairs SQL on dense clusters, chains, poles and the antimeridian."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gaugehouse.operators import spatial
from gaugehouse.operators.components import connected_components
from gaugehouse.sources.store import Folder
from gaugehouse.tables import DIM_STATION, FACT_LATEST
from tests.support import NOW, ago, assert_matches_sql, build_df, collect_sorted_rows


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    rng = random.Random(4)

    def generate_cluster(
        count: int, latitude: float, longitude: float, stddev: float
    ) -> list:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    positions = [
        *generate_cluster(150, 14.5, 121, 0.004),
        *generate_cluster(40, 14.6, 121, 1e-7),
        *generate_cluster(150, 14.5, 121, 0.3),
        *[(14.5, 121.2)] * 60,
        *((-0.1 + 0.0044 * step, 0.0) for step in range(60)),
        *((89.999, rng.uniform(-180, 180)) for _ in range(10)),
        *[
            (90.0, 0.0),
            (90.0, 77.0),
            (5.0, 180.0),
            (5.0, -180.0),
            (5.0, -179.999),
            (5.0, 179.9),
        ],
        *[
            (math.nan, 121.0),
            (math.nan, 121.0),
            (14.5, 481.0),
            (91.0, 0.0),
            (-0.0, -0.0),
        ],
    ]
    rng.shuffle(positions)
    stations = [
        {"site_id": n, "latitude": p[0], "longitude": p[1]}
        for n, p in enumerate(positions)
    ]
    overrides = [
        {},
        {},
        {"value": None},
        {"observed_at": ago(hours=2)},
        {"parameter": "humidity"},
    ]
    snapshot = [
        {"site_id": n, "value": n} | rng.choice(overrides)
        for n in range(len(positions))
    ]
    data_dir = str(tmp_path_factory.mktemp("network"))
    for table, rows in ((DIM_STATION, stations), (FACT_LATEST, snapshot)):
        build_df(spark, table, *rows).write.parquet(Folder(spark, data_dir).path(table))
    return data_dir


@pytest.mark.parametrize("capacity", [24, 1000])
def test_nearest_active_station(spark, network, capacity):
    input_dfs = map(Folder(spark, network).read, (DIM_STATION, FACT_LATEST))
    nearest_df = spatial.find_nearest_active(*input_dfs, NOW, capacity=capacity)
    assert_matches_sql(nearest_df, "nearest_active_station", network)


@pytest.mark.parametrize("capacity", [3, 1000])
def test_colocated_groups(spark, network, capacity):
    groups_df = spatial.cluster_colocated_stations(
        Folder(spark, network).read(DIM_STATION), capacity=capacity
    )
    assert_matches_sql(groups_df, "colocated_station_groups", network)


def test_multilevel_nearest_search_without_broadcast_joins(
    spark, network, nothing_is_small
):
    input_dfs = map(Folder(spark, network).read, (DIM_STATION, FACT_LATEST))
    nearest_df = spatial.find_nearest_active(*input_dfs, NOW, capacity=24)
    assert_matches_sql(nearest_df, "nearest_active_station", network)


def test_connected_components_merges_long_chains_of_hashed_ids_across_tasks(spark):
    source_ids_df = spark.range(60_000).filter("id % 20000 != 19999")
    edges_df = source_ids_df.select(
        F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b")
    )
    nodes_df = spark.range(60_000).select(
        F.xxhash64("id").alias("node"), F.expr("id DIV 20000 AS chain")
    )
    components_df = connected_components(edges_df, edges_per_task=10_000)
    nodes_by_component = components_df.join(nodes_df, "node").groupBy("component")
    sizes_df = nodes_by_component.agg(F.count("*"), F.count_distinct("chain")).drop(
        "component"
    )
    assert collect_sorted_rows(sizes_df) == [(20_000, 1)] * 3
