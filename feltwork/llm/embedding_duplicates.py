"""Find connected components of near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated, and each distinct vector is assigned to its home lattice cell and the neighbouring
cells in every hash table. Dense clusters of near-duplicates are resolved as ``cliques`` in linear time. For all other
pairs, vectors are shuffled to the cells they share with other vectors, and each cell, whatever its size, is split into
tiles whose cosine similarities take one matrix product. A pair that shares several cells is counted only in the first,
which can be computed from the two vectors alone, so each tile returns link counts and a spanning forest and the full
list of pairs is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from feltwork.llm.arrays import (
    to_list_array,
    make_batched_udf,
    get_lengths,
    pieces,
    compute_spanning_edges,
)
from feltwork.llm.cliques import find_cliques
from feltwork.llm.columns import set_aside
from feltwork.llm.lattice import LatticeHash
from feltwork.llm.tiles import TILE_KEY, assign_blocks, into_tiles
from feltwork.operators.iteration import connected_components
from feltwork.operators.joins import skew_join
from feltwork.sources.scratch import materialize, materialize_with_cleanup

_TILE_KEY = ("cell", *TILE_KEY)
_TILE_RESULT_SCHEMA = "node long, low long, n_links long"
_CHUNK_ELEMENTS = 1 << 13
_BATCH_ROWS = 96


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: LatticeHash | None = None,
    block_rows: int = 256,
    sample_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each vector.

    Candidate pairs from ``index`` are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked, nor are vectors of different lengths. Rows that share an id are deduplicated by keeping the
    greatest vector. Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.

    A tile holds about twice ``block_rows`` vectors. All members of a clique are linked, even if they share no cell.
    If ``index`` is omitted, one is tuned from the number of distinct vectors and a sample of ``sample_rows`` of them.
    """

    def compute() -> DataFrame:
        vectors_df = materialize(_with_vector_digests(embeddings))
        search = _VectorSearch(
            threshold,
            index or _tune_index(vectors_df, threshold, block_rows, sample_rows),
        )
        nodes_df = materialize(_deduplicate_and_assign_cells(vectors_df, search))
        candidates_df = materialize(_find_candidate_cells(nodes_df, search.index))
        cliques_df = materialize(
            find_cliques(
                candidates_df.filter(col("size") > block_rows), nodes_df, threshold
            )
        )
        tile_results_df = _build_tiles(
            candidates_df, cliques_df, nodes_df, block_rows
        ).mapInArrow(search.compare, _TILE_RESULT_SCHEMA)
        return _build_report(
            vectors_df, nodes_df, cliques_df, materialize(tile_results_df)
        )

    return materialize_with_cleanup(embeddings.sparkSession, compute)


def _with_vector_digests(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit ``digest``, which is null for invalid vectors."""
    with_id_df = set_aside(embeddings, "vec_id", "embedding").filter(
        col("vec_id").isNotNull()
    )
    vectors_df = with_id_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
        "embedding", lambda x: x != 0
    )
    digest = struct(xxhash64("embedding"), xxhash64(size("embedding"), "embedding"))
    return vectors_df.withColumn("digest", when(is_valid, digest))


def _cosine_to_distance(threshold: float) -> float:
    return max(np.sqrt(2 - 2 * threshold), 1e-2)


def _tune_index(
    vectors_df: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> LatticeHash:
    """Tune the index on the vectors with the lowest id hashes, so the sample does not depend on partitioning."""
    valid_df = vectors_df.filter(col("digest").isNotNull())
    sample_df = (
        valid_df.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .dropDuplicates(["digest"])
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return LatticeHash()
    n_vectors = valid_df.agg(approx_count_distinct("digest")).first()[0]
    return LatticeHash().sized_for(
        _to_unit_vectors(sample), n_vectors, _cosine_to_distance(threshold), block_rows
    )


def _deduplicate_and_assign_cells(
    vectors_df: DataFrame, search: _VectorSearch
) -> DataFrame:
    """Return each distinct valid vector with its smallest id as ``node``, its number of ``copies`` and its cells."""
    by_digest = vectors_df.filter(col("digest").isNotNull()).groupBy("digest")
    nodes_df = by_digest.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    cells_udf = make_batched_udf(search.cell_lists, "array<long>", _CHUNK_ELEMENTS)
    return nodes_df.withColumn("cells", cells_udf(col("embedding")))


def _find_candidate_cells(nodes_df: DataFrame, index: LatticeHash) -> DataFrame:
    """Return ``(cell, size, node, home)`` for cells that hold multiple vectors and are the home cell of at least one."""
    entries_df = nodes_df.select("node", posexplode("cells").alias("place", "cell"))
    entries_df = entries_df.select(
        "cell", "node", (col("place") % index.cells_per_table == 0).alias("home")
    )
    cell_stats_df = entries_df.groupBy("cell").agg(
        count("*").alias("size"), bool_or("home").alias("inhabited")
    )
    return skew_join(
        entries_df,
        cell_stats_df.filter(col("inhabited") & (col("size") > 1)).drop("inhabited"),
        ["cell"],
    )


def _build_tiles(
    candidates_df: DataFrame,
    cliques_df: DataFrame,
    nodes_df: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Assign vectors to tiles, partitioned and sorted by tile key. A node in no clique gets its own ``class_id``."""
    with_class_df = candidates_df.join(cliques_df, "node", "left").withColumn(
        "class_id", coalesce("class_id", "node")
    )
    members_df = with_class_df.select("cell", "node", "home", "class_id")
    blocks_df = assign_blocks(
        members_df, "cell", lit(1), block_rows, passive=lit(False)
    )
    tiles_df = into_tiles(
        blocks_df.join(nodes_df.select("node", "copies", "embedding"), "node")
    )
    return tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def _build_report(
    vectors_df: DataFrame,
    nodes_df: DataFrame,
    cliques_df: DataFrame,
    tile_results_df: DataFrame,
) -> DataFrame:
    edges_df = (
        tile_results_df.select("node", "low")
        .union(cliques_df.select("node", "class_id"))
        .toDF("high", "low")
    )
    components_df = connected_components(
        edges_df.filter(col("low") < col("high"))
    ).withColumnRenamed("high", "node")
    node_stats_df = (
        nodes_df.select("digest", "node", "copies")
        .join(cliques_df, "node", "left")
        .join(components_df, "node", "left")
    )
    node_stats_df = node_stats_df.join(
        tile_results_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    n_links = (
        coalesce("n_links", lit(0)) + coalesce("clique_size", "copies", lit(1)) - 1
    )
    component_id = coalesce("low", "node", "vec_id")
    return skew_join(
        vectors_df.select("digest", "vec_id"), node_stats_df, ["digest"], "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_tile_indices(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of complete tiles, so that many small tiles share one matrix product."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_sizes = np.bincount(_compute_tile_indices(rows))
        tile_starts = np.cumsum(tile_sizes) - tile_sizes
        yield from (
            rows[tile_starts[chunk.start] : tile_starts[chunk.stop]]
            for chunk in pieces(tile_sizes[:-1], _BATCH_ROWS)
        )
        remainder = rows[tile_starts[-1] :]
    if remainder is not None:
        yield remainder


@dataclass(frozen=True)
class _VectorSearch:
    """Executor-side cell assignment and vector comparison."""

    threshold: float
    index: LatticeHash

    def cells(self, vectors: pa.Array) -> np.ndarray:
        distance = _cosine_to_distance(self.threshold)
        lengths = get_lengths(vectors)
        chunks = pieces(lengths, _CHUNK_ELEMENTS, _BATCH_ROWS)
        cells = [
            self.index.cells(_to_unit_vectors(vectors[chunk]), lengths[chunk], distance)
            for chunk in chunks
        ]
        return np.concatenate(cells)

    def cell_lists(self, vectors: pa.Array) -> pa.Array:
        cells = self.cells(vectors)
        return to_list_array(cells.reshape(-1), np.full(len(cells), cells[0].size))

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked node's link count and smallest reachable node within each batch of tiles."""
        for batch in _rebatch_by_tile(batches):
            left, right = self._links(batch)
            if len(left):
                nodes = batch["node"].to_numpy()
                copies = batch["copies"].to_numpy()
                linked_nodes, endpoint_indices = np.unique(
                    nodes[np.concatenate([left, right])], return_inverse=True
                )
                link_counts = np.bincount(
                    endpoint_indices, copies[np.concatenate([right, left])]
                ).astype(np.int64)
                high, low = compute_spanning_edges(nodes[left], nodes[right])
                roots = linked_nodes.copy()
                roots[np.searchsorted(linked_nodes, high)] = low
                yield pa.record_batch(
                    {"node": linked_nodes, "low": roots, "n_links": link_counts}
                )

    def _links(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that meet the similarity threshold, excluding pairs counted elsewhere."""
        node, cell, block, low_block, high_block = (
            batch[name].to_numpy() for name in ("node", "cell", "block", *TILE_KEY)
        )
        is_home = batch["home"].to_numpy(zero_copy_only=False)
        tile = _compute_tile_indices(batch)
        unit_vectors = _to_unit_vectors(batch["embedding"])
        class_id = batch["class_id"].to_numpy()
        is_candidate = (
            (tile[:, None] == tile)
            & (node[:, None] < node)
            & (class_id[:, None] != class_id)
        )
        left, right = np.nonzero(
            is_candidate & (unit_vectors @ unit_vectors.T >= self.threshold)
        )
        belongs_to_tile = (is_home[left] | is_home[right]) & (
            (block[left] != block[right]) | (low_block == high_block)[left]
        )
        left = left[belongs_to_tile]
        right = right[belongs_to_tile]
        if not len(left):
            return left, right
        is_paired = np.isin(np.arange(len(batch)), np.concatenate([left, right]))
        filtered_index = np.cumsum(is_paired) - 1
        is_first_cell = (
            _find_first_shared_cell(
                self.cells(batch["embedding"].filter(is_paired)),
                filtered_index[left],
                filtered_index[right],
            )
            == cell[left]
        )
        return left[is_first_cell], right[is_first_cell]


def _find_first_shared_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair, return the first cell that is one vector's home cell and also contains the other vector."""
    first_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in range(cells.shape[1]):
        for home_rows, probe_rows in ((left, right), (right, left)):
            home_cells = cells[home_rows[pending], table, 0]
            is_shared = (cells[probe_rows[pending], table] == home_cells[:, None]).any(
                axis=1
            )
            first_cells[pending[is_shared]], pending = (
                home_cells[is_shared],
                pending[~is_shared],
            )
    return first_cells
