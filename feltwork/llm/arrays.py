"""NumPy and Arrow helpers for vectorized batch processing on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feltwork.operators.workers import register_helpers_by_value

# The increment of the SplitMix64 generator, whose multipliers are in ``mix64``.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MAX_CHUNK_ROWS = 1024

T = TypeVar("T")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the item count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pieces(
    lengths: np.ndarray, max_size: int, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows and ``max_size`` total length. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, chunk_size: int
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to strings or lists in chunks of about ``chunk_size`` bytes or items.

    Working memory depends on ``chunk_size`` and the longest row, not on the session's Arrow batch size.
    """

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in pieces(get_lengths(values), chunk_size)]
        )

    register_helpers_by_value()
    return arrow_udf(run, result_type)


def broadcast_cached(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object from this package. Each Python worker deserializes it once and caches it across tasks."""
    register_helpers_by_value()
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def load() -> T:
        if "loaded" not in broadcast_var.value:
            broadcast_var.value["loaded"] = cloudpickle.loads(
                broadcast_var.value["pickled"]
            )
        return broadcast_var.value["loaded"]

    return load


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one ``(high, low)`` edge from each non-root id to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, root = endpoints[: len(src)], endpoints[len(src) :], np.arange(len(ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_non_root = root != np.arange(len(ids))
    return ids[is_non_root], ids[root[is_non_root]]
