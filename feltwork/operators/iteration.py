"""Iterative algorithms that repeat a join and an aggregation until convergence. Materialization truncates lineage."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    least,
    struct,
    when,
)

from feltwork.errors import ConvergenceError
from feltwork.operators.joins import skew_join
from feltwork.sources.scratch import materialize


def _change_statistics(
    iterates: DataFrame, iterate_columns: list[str]
) -> tuple[np.ndarray, float]:
    """Return the Gram matrix of the deltas between successive iterates, and the max absolute delta of the last step."""
    deltas = [
        f"({current} - {previous})"
        for previous, current in zip(iterate_columns, iterate_columns[1:])
    ]
    upper_indices = np.triu_indices(len(deltas))
    product_exprs = [
        f"sum({deltas[row]} * {deltas[column]})" for row, column in zip(*upper_indices)
    ]
    max_delta_expr = f"max(coalesce(abs({deltas[-1]}), double('inf')))"
    *inner_products, max_delta = (
        value or 0.0
        for value in iterates.selectExpr(*product_exprs, max_delta_expr).first()
    )
    gram = np.zeros((len(deltas), len(deltas)))
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    return gram, max_delta


def _extrapolate(gram: np.ndarray, iterate_columns: list[str]) -> Column:
    """Apply reduced-rank extrapolation: return the weighted combination of iterates that minimizes the residual."""
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-13 * np.eye(len(gram)), np.ones(len(gram))
    )
    return sum(
        col(name) * float(weight)
        for name, weight in zip(iterate_columns[1:], weights / weights.sum())
    )


def solve_fixed_point(
    initial_values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    depth: int,
    max_sweeps: int = 200,
) -> DataFrame:
    """Iterate on a ``(player, value)`` DataFrame until ``step`` changes no value by more than ``tolerance``.

    ``step`` must converge when repeated, read its input once and pass extra columns through. Each sweep chains
    ``depth`` steps in one query and then extrapolates, which saves more than half of the steps. An extrapolation
    that fails to reduce the residual is rolled back. Only a ``depth`` by ``depth`` matrix is collected to the driver.
    """
    iterate_columns = [*(f"trail_{index}" for index in range(depth)), "value"]
    values = initial_values
    rollback_values = None
    best_residual = np.inf
    for _ in range(max_sweeps):
        for name in iterate_columns[:-1]:
            values = step(values.withColumn(name, col("value")))
        iterates = materialize(values)
        gram, max_delta = _change_statistics(iterates, iterate_columns)
        if max_delta <= tolerance:
            return iterates.select("player", col(iterate_columns[-2]).alias("value"))
        if rollback_values is not None and not (
            np.isfinite(max_delta) and gram[-1, -1] < best_residual
        ):
            values, rollback_values = rollback_values, None
        else:
            rollback_values = iterates.select("player", "value")
            best_residual = gram[-1, -1]
            values = iterates.select(
                "player", _extrapolate(gram, iterate_columns).alias("value")
            )
    raise ConvergenceError(
        f"no fixed point within {tolerance} after {max_sweeps * depth} steps"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = ("high", "low"), ("low", "high")
    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in directions
    )
    return edges.select(inline(array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    neighbors = _symmetrize_edges(edges)
    min_neighbors = neighbors.groupBy("node").agg(
        F.min(least("node", "other")).alias("low")
    )
    larger_neighbors = skew_join(
        neighbors.filter(col("other") > col("node")), min_neighbors, ["node"]
    )
    return larger_neighbors.select(col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbors, ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("degree"),
        bool_or(col("other") < col("node")).alias("is_child"),
    )
    return degrees.filter(col("is_child") & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """Reduce ``(high, low)`` edges to one edge from each non-root node to its root, the component's smallest node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Even a long chain converges in a logarithmic number of steps, and no step collects a node's adjacency list.
    """
    for _ in range(max_steps):
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges
    raise ConvergenceError(f"components were still merging after {max_steps} steps")
