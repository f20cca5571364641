"""Spatial operators: nearest-neighbour search, station clustering and grid interpolation."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km,
    great_circle_km,
    is_valid_coordinate,
)
from gaugehouse.functions.measures import ACTIVE, reading_status
from gaugehouse.operators.components import connected_components
from gaugehouse.operators.dedupe import keep_last
from gaugehouse.operators.joins import join_lookup
from gaugehouse.operators.neighbours import (
    CELL_CAPACITY,
    POSITION,
    TOLERANCE_KM,
    box_diagonal,
    distinct_positions,
    radius_search,
    max_distance_to_box,
    distance_to_target,
)
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.sources.scratch import materialize
from gaugehouse.tables import DEFAULT_REGION


def find_nearest_known(
    stations: DataFrame, value_col: str, radius_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """For each station with a null ``value_col``, find the nearest station that has a value.

    Returns ``neighbour_id``, ``distance_km`` and ``neighbour_<value_col>``, all null if there is no
    match within the radius. Distances are rounded to the millimetre, and ties go to the lowest id.
    """

    def tighten_search_radius(candidates: DataFrame) -> DataFrame:
        upper_bound = (
            F.min(distance_to_target()).over(Window.partitionBy("probe_id"))
            + TOLERANCE_KM
        )
        return candidates.withColumns(
            {"reach": F.least("reach", upper_bound), "whole": F.lit(False)}
        )

    missing = stations.filter(F.isnull(value_col)).select("site_id", *POSITION)
    known = stations.filter(F.isnotnull(value_col))
    targets = distinct_positions(known, F.min_by(value_col, "site_id").alias(value_col))
    pairs = radius_search(
        distinct_positions(missing), targets, radius_km, tighten_search_radius, capacity
    )
    distances = pairs.select(
        "probe.latitude",
        "probe.longitude",
        F.col("target.site_id").alias("neighbour_id"),
        F.round(great_circle_km(F.col("probe"), F.col("target")), 6).alias(
            "distance_km"
        ),
        F.col("target")[value_col].alias(f"neighbour_{value_col}"),
    )
    in_radius = distances.filter(F.col("distance_km") <= radius_km)
    nearest = keep_last(
        in_radius, POSITION, -F.col("distance_km"), F.bitwise_not("neighbour_id")
    )
    return join_lookup(missing, materialize(nearest, "nearest"), POSITION, "left").drop(
        *POSITION
    )


def find_nearest_active(
    stations: DataFrame,
    snapshot: DataFrame,
    as_of: datetime,
    radius_km: float = 25.0,
    policy: Policy = DEFAULT_POLICY,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """For each station without an active temperature reading, find the nearest station with one."""
    status = reading_status(
        F.col("value"), F.col("observed_at"), as_of, policy.stale_after
    )
    active = snapshot.filter((F.col("parameter") == "temperature") & (status == ACTIVE))
    return find_nearest_known(
        stations.join(active, "site_id", "left"), "value", radius_km, capacity
    )


def infer_regions(stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Infer each unassigned station's region from the nearest station with an assigned region."""
    default_as_null = stations.withColumn(
        "region", F.nullif("region", F.lit(DEFAULT_REGION))
    )
    return find_nearest_known(default_as_null, "region", radius_km)


def cluster_colocated_stations(
    stations: DataFrame, radius_km: float = 0.5, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Cluster stations into connected components, linking any two within the radius of each other.

    All positions in a cube with a side of half the radius are linked, so these blocks serve as the
    graph's nodes. This limits each node to 124 edges regardless of station density.
    """
    if radius_km < 0.02:
        raise ValueError("Blocks for a radius under 20 m cannot be numbered in 64 bits")
    safe_chord_km = chord_km(radius_km) - TOLERANCE_KM

    def flag_fully_linked_cells(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn(
            "whole", F.greatest(max_distance_to_box(), box_diagonal()) <= safe_chord_km
        )

    indices = (F.floor(F.col(axis) / (safe_chord_km / 2)) for axis in "xyz")
    block_id = sum(index * 2 ** (21 * dim) for dim, index in enumerate(indices))
    positions = materialize(
        distinct_positions(stations).withColumn("block", block_id), "positions"
    )
    in_radius = great_circle_km(F.col("probe"), F.col("target")) <= radius_km
    links = (
        radius_search(
            positions, positions, radius_km, flag_fully_linked_cells, capacity
        )
        .filter((distance_to_target() <= safe_chord_km) | in_radius)
        .selectExpr(
            "probe.site_id", "probe.block AS a", "target.block AS b", "stations"
        )
        .groupBy("site_id", "a", "b")
        .agg(F.sum("stations").alias("linked"))
    )
    edges = materialize(links, "links")
    neighbour_counts = edges.groupBy("site_id").agg(
        (F.sum("linked") - 1).alias("neighbours")
    )
    with_counts = positions.join(neighbour_counts, "site_id")
    components = connected_components(edges).withColumnRenamed("node", "block")
    component = F.coalesce("component", "block")
    labelled = with_counts.join(components, "block", "left").withColumn(
        "component", component
    )
    clusters = labelled.groupBy("component").agg(
        F.min("site_id").alias("group_id"), F.sum("stations").alias("group_size")
    )
    assignments = join_lookup(
        labelled.select(*POSITION, "component", "neighbours"), clusters, ["component"]
    )
    return join_lookup(
        stations.select("site_id", *POSITION), assignments, POSITION, "left"
    ).select(
        "site_id",
        F.coalesce("group_id", "site_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.zeroifnull("neighbours").alias("neighbours"),
    )


def _grid_indices_around(centre_deg: Column, radius_deg: Column | float) -> Column:
    bounds = (
        F.floor((centre_deg - radius_deg) * 10),
        F.ceil((centre_deg + radius_deg) * 10),
    )
    return F.sequence(*(bound.cast("int") for bound in bounds))


def interpolate_to_grid(latest: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Interpolate each parameter onto a 0.1-degree grid from the active readings within the radius.

    Uses inverse distance weighting with power 2 and a minimum distance of 1 km. Each position is
    exploded into its few nearby grid points, which avoids joining stations to a full grid. Wind
    direction is excluded because bearings cannot be averaged linearly.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    radius_rad = radius_km / EARTH_RADIUS_KM
    is_usable = (F.col("station_status") == ACTIVE) & (
        F.col("parameter") != "wind-direction"
    )
    sources = (
        latest.filter(is_usable & is_valid_coordinate(latitude, longitude))
        .groupBy("parameter", *POSITION)
        .agg(F.count("*").alias("stations"), F.sum("value").alias("total"))
    )
    covers_pole = F.abs(latitude) + math.degrees(radius_rad) >= 90
    lon_radius_deg = F.degrees(
        F.asin(F.least(math.sin(radius_rad) / F.cos(F.radians(latitude)), F.lit(1.0)))
    )
    lon_indices = F.when(covers_pole, F.sequence(F.lit(-1800), F.lit(1799)))
    grid_point = F.struct(
        (F.col("lat_tenths") / 10).alias("latitude"),
        (F.col("lon_tenths") / 10).alias("longitude"),
    )
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    return (
        sources.withColumn(
            "lat_tenths",
            F.explode(_grid_indices_around(latitude, math.degrees(radius_rad))),
        )
        .filter(F.col("lat_tenths").between(-900, 900))
        .withColumn(
            "lon_tenths",
            F.explode(
                lon_indices.otherwise(_grid_indices_around(longitude, lon_radius_deg))
            ),
        )
        .withColumn("lon_tenths", F.pmod(F.col("lon_tenths") + 1800, 3600) - 1800)
        .withColumn("km", great_circle_km(F.struct(*POSITION), grid_point))
        .filter(F.round("km", 6) <= radius_km)
        .groupBy("parameter", "lat_tenths", "lon_tenths")
        .agg(
            F.sum("stations").alias("stations"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("stations"))).alias(
                "value"
            ),
        )
    )
