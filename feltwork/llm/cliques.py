"""Find cliques of similar vectors without pairwise comparisons.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of each other. A
group of near-duplicates therefore needs only one cosine similarity per member, against the group's mean direction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from feltwork.llm.columns import let
from feltwork.operators.joins import skew_join
from feltwork.sources.scratch import materialize


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda bound_divisor: transform(
                values, lambda x: try_divide(x, bound_divisor)
            ),
        )

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _assign_canopies(members: DataFrame) -> DataFrame:
    """Assign each node a canopy (``crowd``): the largest cell of any node sharing a cell, so near-duplicates agree."""
    largest_by_node = members.groupBy("node").agg(
        F.max(struct("size", "cell")).alias("fullest")
    )
    largest_by_cell = (
        members.join(largest_by_node, "node")
        .groupBy("cell")
        .agg(F.max("fullest").alias("fullest"))
    )
    return (
        skew_join(members, largest_by_cell, ["cell"])
        .groupBy("node")
        .agg(F.max("fullest")["cell"].alias("crowd"))
    )


def find_cliques(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, class_id, clique_size)`` for clique nodes in dense cells. ``class_id`` is the smallest node.

    ``members`` has ``(cell, size, node)`` for those cells, and ``nodes`` has each node's ``embedding`` and ``copies``.
    """
    unit_vectors = (
        _assign_canopies(members)
        .join(nodes, "node")
        .withColumn("unit", _l2_normalize(col("embedding")))
    )
    unit_vectors = materialize(unit_vectors.select("crowd", "node", "copies", "unit"))
    by_axis = unit_vectors.select(
        "crowd", posexplode("unit").alias("axis", "x")
    ).groupBy("crowd", "axis")
    axis_sums = (
        by_axis.agg(F.sum("x").alias("x"))
        .groupBy("crowd")
        .agg(collect_list(struct("axis", "x")).alias("axes"))
    )
    centroids = axis_sums.select(
        "crowd", _l2_normalize(sort_array("axes")["x"]).alias("centre")
    )
    within_half_angle = (
        _dot(col("unit"), col("centre")) > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    clique_members = materialize(
        skew_join(unit_vectors, centroids, ["crowd"])
        .filter(within_half_angle)
        .drop("unit", "centre")
    )
    cliques = clique_members.groupBy("crowd").agg(
        F.min("node").alias("class_id"), F.sum("copies").alias("clique_size")
    )
    return skew_join(clique_members, cliques, ["crowd"]).select(
        "node", "class_id", "clique_size"
    )
