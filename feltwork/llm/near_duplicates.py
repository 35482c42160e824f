"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Identical texts are deduplicated. Each distinct text gets a BagMinHash signature, which is banded into LSH buckets.
2. Each bucket is assigned a leader, and its other members (followers) are compared with the leader exactly. This
   resolves a group of near duplicates in time linear in its size.
3. Two followers can be similar even if neither is similar to the leader. When a leader's followers still span several
   clusters, those that could reach the threshold with another cluster are compared in tiles of bounded size.

The result is the same as verifying every pair in every bucket, without capping bucket sizes or enumerating a
bucket's pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from feltwork.llm.arrays import (
    to_list_array,
    make_batched_udf,
    get_lengths,
    compute_spanning_edges,
)
from feltwork.llm.bag_minhash import (
    bag_minhash,
    compute_band_keys,
    occurrences,
    build_shingle_bags,
)
from feltwork.llm.columns import (
    WORD_PATTERN,
    apply_to_matching_keys,
    restore_columns,
    set_aside,
)
from feltwork.llm.tiles import TILE_KEY, assign_blocks, into_tiles
from feltwork.operators.iteration import connected_components
from feltwork.operators.joins import lookup_join, skew_join
from feltwork.sources.scratch import materialize, materialize_with_cleanup

_CHUNK_WORDS = 1 << 15
_BATCH_TOKENS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, a pair exactly at the threshold shares a bucket with probability 0.99994. Each block of a
    tile holds about ``block_texts`` texts, or fewer if their total shingle count exceeds ``block_tokens``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_texts: int = 512
    block_tokens: int = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each document.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true for the document with that id.

    Two texts are linked if the weighted Jaccard similarity of their shingles reaches the threshold, ignoring case and
    ASCII punctuation. Each connected component is a cluster. A text shorter than one shingle is treated as a single
    shingle. Texts with no words, including the empty string, match only identical texts, and a null text matches
    nothing. Texts are never truncated. Rows that share an id are one document, represented by the text with the
    smallest SHA-256. Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    return _compute_clusters(docs, config).drop("digest", "repeated")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON, so reruns and task
    retries are deterministic. Rows with a null id are not clustered and are all kept. All columns pass through.
    """
    df = set_aside(docs, "doc_id", "text").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    output_cols = df.columns[: len(docs.columns)]
    clusters = _compute_clusters(docs, config)
    tiebreaker = to_json(
        struct(
            *(
                alias
                for alias, name in zip(output_cols, docs.columns)
                if name.lower() != "text"
            )
        )
    )

    def deduplicate(candidates: DataFrame) -> DataFrame:
        representatives = clusters.filter("kept").select("doc_id", "digest")
        versions = candidates.dropna(subset="doc_id").withColumn(
            "digest", _text_digest()
        )
        versions = versions.groupBy("doc_id", "digest").agg(
            min_by(struct(*output_cols), tiebreaker).alias("row")
        )
        deduplicated = versions.join(
            representatives, ["doc_id", "digest"], "left_semi"
        ).select("row.*")
        return deduplicated.unionByName(
            candidates.filter(col("doc_id").isNull()).select(*output_cols)
        )

    # Most documents are kept and have a single row, so they bypass the shuffle.
    duplicates = clusters.filter(~col("kept") | col("repeated"))
    return restore_columns(
        apply_to_matching_keys(df, duplicates, "doc_id", deduplicate), docs.columns
    )


def _text_digest() -> Column:
    """Return the SHA-256 of the text. Null texts fall back to the document id, so they never match each other."""
    return coalesce(
        unhex(sha2("text", 256)), col("doc_id").cast("string").cast("binary")
    )


def _hash_words() -> Column:
    return transform(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _lsh_buckets(config: SimilarityConfig) -> Column:
    def compute_bucket_keys(word_hashes: pa.Array) -> pa.Array:
        bags = build_shingle_bags(word_hashes, config.shingle_words)
        has_words = get_lengths(word_hashes) > 0
        signatures = bag_minhash(
            bags, len(word_hashes), config.bands * config.band_rows
        )
        return to_list_array(
            compute_band_keys(signatures[has_words], config.bands).reshape(-1),
            has_words * config.bands,
        )

    return make_batched_udf(compute_bucket_keys, "array<long>", _CHUNK_WORDS)(
        _hash_words()
    )


def _token_array(config: SimilarityConfig) -> Column:
    def compute_tokens(word_hashes: pa.Array) -> pa.Array:
        row_indices, tokens = occurrences(
            build_shingle_bags(word_hashes, config.shingle_words)
        )
        return to_list_array(
            tokens, np.bincount(row_indices, minlength=len(word_hashes))
        )

    return make_batched_udf(compute_tokens, "array<long>", _CHUNK_WORDS)(_hash_words())


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``digest``, its LSH ``buckets`` and a ``repeated`` flag for duplicate ids."""
    grouped = docs.select(
        "doc_id", "digest", _lsh_buckets(config).alias("buckets")
    ).groupBy("doc_id")
    is_repeated = (count("*") > 1).alias("repeated")
    return grouped.agg(
        F.min("digest").alias("digest"),
        min_by("buckets", "digest").alias("buckets"),
        is_repeated,
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest document id as ``node``."""
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), first("buckets").alias("buckets")
    )


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    df = set_aside(docs, "doc_id", "text").filter(col("doc_id").isNotNull())
    df = df.select(col("doc_id").cast("long"), "text", _text_digest().alias("digest"))

    def compute() -> DataFrame:
        signatures = materialize(_compute_signatures(df, config))
        texts = materialize(_deduplicate_texts(signatures))
        assignments = materialize(_assign_bucket_leaders(texts))
        candidate_keys = materialize(
            texts.select("node", "digest").join(
                assignments.select("node").distinct(), "node"
            )
        )
        candidates = lookup_join(
            df.withColumnRenamed("doc_id", "node"),
            candidate_keys,
            ["node", "digest"],
            "left_semi",
        )
        bags = materialize(
            candidates.dropDuplicates(["node"]).select(
                "node", _token_array(config).alias("tokens")
            )
        )
        components = _link_similar_texts(
            assignments.filter(col("node") != col("leader")), bags, config
        )
        clusters = _with_cluster_id(texts.select("digest", "node"), components)
        clustered_docs = skew_join(signatures.drop("buckets"), clusters, ["digest"])
        is_kept = (col("doc_id") == col("class_id")).alias("kept")
        return clustered_docs.select(
            "doc_id", "class_id", is_kept, "digest", "repeated"
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _assign_bucket_leaders(texts: DataFrame) -> DataFrame:
    """Return ``(leader, node)`` pairs for the texts that share a bucket with another text.

    The leader is the member with the largest total bucket size. In a group of near duplicates this tends to be the
    original, so the bands select few distinct leaders and most comparisons produce a match.
    """
    entries = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    members = materialize(skew_join(entries, shared_buckets, ["bucket"]))
    node_scores = members.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    scored_members = node_scores.select(
        "node", "company", explode("buckets").alias("bucket")
    )
    leaders = scored_members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("leader")
    )
    return skew_join(members, leaders, ["bucket"]).select("leader", "node").distinct()


def _with_cluster_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.withColumnRenamed("high", "node"), "node", "left")
    return joined.withColumn("class_id", coalesce("low", "node")).drop("low")


def _link_similar_texts(
    followers: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(high, low)`` pairs mapping each linked text to the smallest node id in its cluster."""
    pairs = skew_join(
        followers.join(bags, "node"), bags.toDF("leader", "leader_tokens"), ["leader"]
    )
    overlap = size(array_intersect("tokens", "leader_tokens"))
    matches = pairs.filter(
        overlap >= _min_required_overlap(size("tokens") + size("leader_tokens"), config)
    )
    edges = matches.select(
        greatest("node", "leader").alias("high"), least("node", "leader").alias("low")
    )
    components = connected_components(materialize(edges))
    unresolved = materialize(
        _filter_multi_cluster_groups(_with_cluster_id(followers, components))
    )
    candidates = materialize(_prune_candidates(unresolved, bags, config))
    cluster_edges = materialize(_compare_in_tiles(candidates, bags, config))
    return (
        components
        if cluster_edges.isEmpty()
        else _merge_clusters(components, cluster_edges)
    )


def _merge_clusters(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``components`` along ``edges`` between roots. Iterates only over those edges and relabels members once."""
    merged_roots = connected_components(edges)
    root_mapping = merged_roots.select(
        col("high").alias("low"), col("low").alias("lowest")
    )
    joined = skew_join(components, root_mapping, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).unionByName(
        merged_roots
    )


def _min_required_overlap(
    combined_size: Column | np.ndarray, config: SimilarityConfig
) -> Column | np.ndarray:
    """Return the overlap two bags need to reach the threshold, minus an epsilon so rounding cannot reject a tie."""
    return combined_size * (config.threshold / (1 + config.threshold)) - 1e-6


def _filter_multi_cluster_groups(followers: DataFrame) -> DataFrame:
    mixed_groups = (
        followers.groupBy("leader")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    return skew_join(followers, mixed_groups, ["leader"], "left_semi")


def _prune_candidates(
    followers: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts whose fraction of tokens shared with other clusters is below the threshold.

    Adds ``size`` and ``passive``. A passive text shares too few tokens to be the shorter text of a matching pair, so
    two passive texts never match. Neither bound loses matches, and together they prune the large buckets that form
    when unrelated texts share a passage or template.
    """
    nodes = (
        followers.select("node", "class_id")
        .distinct()
        .join(bags, "node")
        .withColumn("size", size("tokens"))
    )
    tokens = nodes.select("node", "class_id", "size", explode("tokens").alias("token"))
    shared_tokens = (
        tokens.groupBy("token")
        .agg((F.min("class_id") < F.max("class_id")).alias("spread"))
        .filter("spread")
    )
    shared_counts = (
        skew_join(tokens, shared_tokens, ["token"], "left_semi")
        .groupBy("node", "size")
        .count()
    )
    is_passive = (col("count") < _min_required_overlap(2 * col("size"), config)).alias(
        "passive"
    )
    candidates = shared_counts.filter(col("count") / col("size") >= config.threshold)
    return followers.join(candidates.select("node", "size", is_passive), "node")


def _compare_in_tiles(
    followers: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each leader's followers pairwise, tile by tile, and return edges between matching clusters."""
    weight = greatest(col("size"), lit(config.block_tokens // config.block_texts))
    blocked = assign_blocks(
        followers, "leader", weight, config.block_tokens, col("passive")
    )
    tiles = into_tiles(blocked.join(bags, "node"))

    def compare_tile(tile: pa.Table) -> pa.Table:
        tokens = tile["tokens"].combine_chunks()
        cluster_ids = tile["class_id"].to_numpy()
        sizes = get_lengths(tokens)
        is_similar = _pairwise_overlaps(tokens) >= _min_required_overlap(
            sizes[:, None] + sizes, config
        )
        left, right = np.nonzero(is_similar & (cluster_ids[:, None] < cluster_ids))
        return pa.table(
            list(compute_spanning_edges(cluster_ids[left], cluster_ids[right])),
            ["high", "low"],
        )

    grouped = tiles.select("leader", *TILE_KEY, "class_id", "tokens").groupBy(
        "leader", *TILE_KEY
    )
    return grouped.applyInArrow(compare_tile, "high long, low long")


def _pairwise_overlaps(token_sets: pa.Array) -> np.ndarray:
    """Count the tokens shared by each pair of different sets, multiplying their incidence matrix in column batches."""
    tokens = token_sets.flatten().to_numpy()
    counts = np.unique(tokens, return_counts=True)[1]
    rows = np.repeat(np.arange(len(token_sets)), get_lengths(token_sets))[
        np.argsort(tokens)
    ][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    cols = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(token_sets), len(token_sets)))
    for start in range(0, len(counts), _BATCH_TOKENS):
        batch_slice = slice(*np.searchsorted(cols, [start, start + _BATCH_TOKENS]))
        incidence = np.zeros(
            (len(token_sets), min(_BATCH_TOKENS, len(counts) - start)), np.float32
        )
        incidence[rows[batch_slice], cols[batch_slice] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
