"""Exact k-nearest-neighbour search over points in the unit cube, without a cross join.

Adjacent points on a Z-order curve give each point a search radius that is guaranteed to contain its neighbours. Each
point then probes the few cells that this radius overlaps, on a grid with cells of about that size, so the resolution
adapts to the local density. Identical points are deduplicated before the search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from feltwork.operators.joins import skew_join
from feltwork.operators.ordered import SLICE_COLUMN, OrderedSequences
from feltwork.operators.ranking import top_per_key
from feltwork.sources.scratch import materialize

_FINEST_LEVEL = 20


def _euclidean_distance(left: Column, right: Column, axes: Sequence[str]) -> Column:
    return sqrt(
        sum((left[axis] - right[axis]) * (left[axis] - right[axis]) for axis in axes)
    )


def _z_order(axes: Sequence[str]) -> Column:
    bits_per_axis = 62 // len(axes)
    interleaved = (
        f"shiftleft(CAST(getbit(floor(point.`{axis}` * {2**bits_per_axis - 1}), {bit}) AS BIGINT), {bit * len(axes) + axis_index})"
        for axis_index, axis in enumerate(axes)
        for bit in range(bits_per_axis)
    )
    return expr(" + ".join(interleaved))


def _with_search_radius(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add ``reach``, a search radius containing ``k`` other points if that many exist, and its grid ``level``."""
    point = col("point")
    z_partitioned = OrderedSequences([], ["z"]).spread(
        points.withColumn("z", _z_order(axes))
    )
    z_window = Window.partitionBy(SLICE_COLUMN).orderBy("z").rowsBetween(-2 * k, 2 * k)
    nearby = z_partitioned.withColumn("nearby", collect_list(point).over(z_window))
    distances = array_sort(
        transform("nearby", lambda other: _euclidean_distance(point, other, axes))
    )
    radius = coalesce(get(distances, k), lit(len(axes) ** 0.5)) + 1e-12
    level = greatest(lit(0), least(lit(_FINEST_LEVEL), floor(-log2("reach"))))
    return nearby.select("point", radius.alias("reach")).withColumn("level", level)


def _grid_cell(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(2, "level"))


def _find_neighbours_within_radius(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return ``(point, other, distance)`` for every point within each point's search radius, including itself."""
    point = col("point")
    other = col("other")
    radius = col("reach")
    cell_cols = [f"cell_{axis}" for axis in axes]
    probes = points
    for axis, name in zip(axes, cell_cols):
        probes = probes.withColumn(
            name,
            explode(
                sequence(
                    _grid_cell(point[axis] - radius), _grid_cell(point[axis] + radius)
                )
            ),
        )
    levels = points.agg(collect_set("level")).first()[0]
    grid = points.select(
        point.alias("other"), explode(lit(levels).cast("array<bigint>")).alias("level")
    )
    grid = grid.withColumns(
        {name: _grid_cell(other[axis]) for axis, name in zip(axes, cell_cols)}
    )
    candidates = probes.join(grid, ["level", *cell_cols]).withColumn(
        "distance", _euclidean_distance(point, other, axes)
    )
    return candidates.filter(col("distance") <= radius).select(
        "point", "other", "distance"
    )


def similar_players(points: DataFrame, axes: Sequence[str], k: int = 5) -> DataFrame:
    """Return each player's ``k`` nearest other players by Euclidean distance over ``axes``, with values in [0, 1]."""
    players = materialize(points.select("player", struct(*axes).alias("point")))
    distinct_points = materialize(
        _with_search_radius(players.select("point").distinct(), axes, k)
    )
    # Players at the same point tie on distance, so k + 1 per point is enough. One of them may be the query player.
    representatives = (
        top_per_key(players, ["point"], ["player"], k + 1, "nth")
        .drop("nth")
        .toDF("neighbour", "other")
    )
    order_by = ["distance", "neighbour"]
    nearest = top_per_key(
        _find_neighbours_within_radius(distinct_points, axes).join(
            representatives, "other"
        ),
        ["point"],
        order_by,
        k + 1,
        "nth",
    )
    candidate_lists = nearest.groupBy("point").agg(
        sort_array(collect_list(struct(*order_by))).alias("shortlist")
    )
    neighbours = F.slice(
        F.filter(
            "shortlist", lambda candidate: candidate["neighbour"] != col("player")
        ),
        1,
        k,
    )
    ranked = skew_join(players, candidate_lists, ["point"]).select(
        "player", posexplode(neighbours).alias("place", "found")
    )
    return ranked.select(
        "player",
        (col("place") + 1).alias("neighbour_no"),
        "found.neighbour",
        "found.distance",
    )
