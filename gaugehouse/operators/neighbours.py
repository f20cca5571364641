"""Exact radius search that avoids all-pairs comparisons in dense clusters.

Positions are joined on a hierarchical 3D grid. A cell over capacity is evaluated by its bounding
box and is either pruned, accepted as a whole, or replaced by its child cells. A probe is therefore
only compared with individual positions in cells of bounded size.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.geo import cartesian_km, chord_km, is_valid_coordinate
from gaugehouse.operators.joins import join_lookup
from gaugehouse.sources.scratch import materialize

POSITION = ["latitude", "longitude"]
CELL_CAPACITY = 64
# Distances are compared in whole millimetres, so bounding box checks use a slightly larger margin.
TOLERANCE_KM = 2e-6

_AXES = "xyz"
_SPLITS_PER_LEVEL = 4
# Grid depths to try until no cell is overfull. The last is at the limit of coordinate precision.
_LEVELS_TO_TRY = (7, 14, 22)

CandidateEvaluator = Callable[[DataFrame], DataFrame]


def distinct_positions(stations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per valid position, with its lowest ``site_id`` and ``stations`` count."""
    return (
        stations.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .groupBy(POSITION)
        .agg(
            F.min("site_id").alias("site_id"),
            F.count("*").alias("stations"),
            *extra_aggs,
        )
        .select("*", *cartesian_km(F.col("latitude"), F.col("longitude")))
    )


def _vector_length(component: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on axis ``{0}``."""
    return F.sqrt(
        F.expr(
            " + ".join(f"({component}) * ({component})".format(axis) for axis in _AXES)
        )
    )


def distance_to_target() -> Column:
    """Return the Euclidean distance from a probe to a target, or to a cell's lowest-id station."""
    return _vector_length("probe.{0} - target.{0}")


def max_distance_to_box() -> Column:
    """Return the maximum distance from a probe to any point in a cell's bounding box."""
    return _vector_length("greatest(probe.{0} - box.low_{0}, box.high_{0} - probe.{0})")


def box_diagonal() -> Column:
    """Return the bounding box diagonal, an upper bound on distances between a cell's positions."""
    return _vector_length("box.high_{0} - box.low_{0}")


def _min_distance_to_box() -> Column:
    return _vector_length(
        "greatest(box.low_{0} - probe.{0}, probe.{0} - box.high_{0}, 0)"
    )


def _cell_id(
    top_width: float, level: int, shift: float = 0, offsets: tuple = (0, 0, 0)
) -> Column:
    """Return the cell id at ``level`` for a row's ``x``, ``y`` and ``z``, plus cell ``offsets``."""
    width = top_width / _SPLITS_PER_LEVEL**level
    indices = (
        f"floor(({axis} + {shift}D) / {width}D) + {offset} AS {axis}"
        for axis, offset in zip(_AXES, offsets, strict=True)
    )
    return F.expr(f"struct({', '.join(indices)}, {level} AS level)")


def _overfull_cells(members: DataFrame, capacity: int) -> DataFrame:
    return (
        members.groupBy("cell").count().filter(F.col("count") > capacity).select("cell")
    )


def _assign_to_cells(
    targets: DataFrame, width: float, capacity: int
) -> tuple[DataFrame, int]:
    """Assign each ``target`` to a ``cell`` per level, down to the first one within capacity.

    Returns the assignments and the deepest level. ``parent`` is the enclosing cell; a top-level
    cell is its own parent.
    """

    def assign_at(*levels: int) -> DataFrame:
        cell_structs = (
            F.struct(
                _cell_id(width, max(n - 1, 0)).alias("parent"),
                _cell_id(width, n).alias("cell"),
            )
            for n in levels
        )
        return targets.select(
            F.struct("*").alias("target"), F.inline(F.array(*cell_structs))
        )

    if _overfull_cells(assign_at(0), capacity).isEmpty():
        return assign_at(0), 0
    for num_levels in _LEVELS_TO_TRY:
        overfull = materialize(
            _overfull_cells(assign_at(*range(num_levels)), capacity).toDF("parent"),
            "crowded",
        )
        depth = overfull.agg(F.max("parent.level")).first()[0] + 1
        if depth < num_levels:
            break
    child_members = join_lookup(assign_at(*range(1, depth + 1)), overfull, ["parent"])
    return materialize(assign_at(0).unionByName(child_members), "members"), depth


def _summarize_cells(members: DataFrame, capacity: int, depth: int) -> DataFrame:
    """Compute each cell's bounding ``box``, ``stations`` count and lowest-id ``target``.

    ``cut`` flags the cells that are subdivided.
    """
    bounds = (
        f"min(target.{axis}) AS low_{axis}, max(target.{axis}) AS high_{axis}"
        for axis in _AXES
    )
    return members.groupBy("parent", "cell").agg(
        F.expr(f"struct({', '.join(bounds)})").alias("box"),
        F.sum("target.stations").alias("stations"),
        F.min_by("target", "target.site_id").alias("target"),
        ((F.count("*") > capacity) & (F.col("cell.level") < depth)).alias("cut"),
    )


def _descend(
    candidates: DataFrame, cells: DataFrame, depth: int, evaluator: CandidateEvaluator
) -> DataFrame:
    """At each level, replace candidate cells that are ``cut`` but not ``whole`` with child cells."""
    cell_cols = cells.drop("parent").columns

    def evaluate_and_prune(df: DataFrame) -> DataFrame:
        return evaluator(df).filter(_min_distance_to_box() <= F.col("reach"))

    top_cells = cells.filter(F.col("cell.level") == 0).select(cell_cols)
    candidates = evaluate_and_prune(join_lookup(candidates, top_cells, ["cell"]))
    for level in range(1, depth + 1):
        child_cells = cells.filter(F.col("cell.level") == level).select(
            F.col("parent").alias("cell"),
            F.lit(False).alias("whole"),
            F.struct(*cell_cols).alias("inner"),
        )
        resolved_cols = (
            F.coalesce(f"inner.{name}", name).alias(name) for name in cell_cols
        )
        joined = join_lookup(candidates, child_cells, ["cell", "whole"], "left")
        candidates = evaluate_and_prune(
            joined.select("probe_id", "probe", "reach", *resolved_cols)
        )
    return candidates.drop("box", "cut")


def _expand_cells(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each probe with the positions in its candidate cells that are within ``reach``."""
    pairs = join_lookup(candidates.select("probe", "reach", "cell"), members, ["cell"])
    return pairs.filter(distance_to_target() <= F.col("reach")).select(
        "probe", "target", "target.stations"
    )


def radius_search(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    evaluator: CandidateEvaluator,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the ``probe`` and ``target`` pairs that may be within ``radius_km``.

    Both inputs come from ``distinct_positions``. In the result, ``stations`` is the number of
    stations that the target represents.

    ``evaluator`` receives each probe paired with its candidate cells. It may reduce the search
    radius (``reach``) of a ``probe_id``, and sets ``whole`` where a cell's lowest-id station can
    represent the entire cell.
    """
    search_radius = chord_km(radius_km) + TOLERANCE_KM
    width = 2 * search_radius
    members, depth = _assign_to_cells(targets, width, capacity)
    nearby_cells = F.array(
        *(
            _cell_id(width, 0, -search_radius, offsets)
            for offsets in product((0, 1), repeat=3)
        )
    )
    # Probes are small but fan out, so fix the partition count to prevent coalescing.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = probes.repartition(num_partitions, "site_id").select(
        F.col("site_id").alias("probe_id"),
        F.struct("*").alias("probe"),
        F.lit(search_radius).alias("reach"),
        F.explode(nearby_cells).alias("cell"),
    )
    if depth == 0:
        return _expand_cells(candidates, members)
    cells = materialize(_summarize_cells(members, capacity, depth), "cells")
    candidates = materialize(
        _descend(candidates, cells, depth, evaluator), "candidates"
    )
    whole_cell_matches = candidates.filter("whole").select(
        "probe", "target", "stations"
    )
    leaf_members = join_lookup(
        members, cells.filter("NOT cut").select("cell"), ["cell"]
    )
    return whole_cell_matches.union(
        _expand_cells(candidates.filter("NOT whole"), leaf_members)
    )
