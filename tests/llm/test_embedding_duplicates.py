"""Test E8 lattice decoding against its definition, and duplicate links against all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from feltwork.llm import queries
from feltwork.llm.embedding_duplicates import find_embedding_components
from feltwork.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8_point
from feltwork.schemas import DOUBLE, LONG, build_schema
from feltwork.session import setting
from tests.builders import table
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    counting_tiled_rows,
    find_connected_components,
    with_extra_columns,
)


def embeddings(spark, rows):
    schema = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))
    return table(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        schema,
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    nearest = nearest_e8_point(points)
    assert (
        len(E8_ROOTS) == 240
        and not (nearest.sum(axis=1) % 2).any()
        and not np.ptp(nearest % 1, axis=1).any()
    )
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-12).all()


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(40, 32)))
    rings = [
        make_vectors_at_cosine(rng, np.repeat(centres[:1], 40, axis=0), cosine)
        for cosine in (0.997, 0.987, 0.96)
    ]
    cluster = np.concatenate(rings)
    chain = [centres[1:2]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = rng.permutation(
        np.concatenate(
            [centres, cluster, *chain, cluster[:5], cluster[:2], 3 * centres[2:6]]
        )
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        high_recall_index = LatticeHash(tables=30, probes=2)
        result = find_embedding_components(
            embeddings(spark, enumerate(vectors.tolist())),
            index=high_recall_index,
            block_rows=16,
        )
    assert_rows_equal(
        result,
        [
            (n, adjacency[n].sum(), min_id, n == min_id)
            for n, min_id in components.items()
        ],
    )


@pytest.mark.parametrize("dimensions", [64, 384])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, dimensions):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(600, dimensions)))
    vectors = np.concatenate(
        [
            originals,
            make_vectors_at_cosine(rng, originals[:500], 0.9501),
            make_vectors_at_cosine(rng, originals[500:], 0.9499),
        ]
    )
    link_counts = dict(
        find_embedding_components(embeddings(spark, enumerate(vectors.tolist())))
        .select("vec_id", "n_links")
        .collect()
    )
    assert (
        np.mean([link_counts[n] for n in range(500)]) >= 0.95
        and max(link_counts.values()) == 1
    )
    assert not any(link_counts[n] for n in range(500, 600))


def test_index_adds_lattices_for_denser_corpora_and_maintains_recall():
    rng = np.random.default_rng(4)
    distance = np.sqrt(2 - 2 * 0.95)
    isotropic = normalize_vectors(rng.normal(size=(400, 64)))
    anisotropic = make_vectors_at_cosine(
        rng, np.repeat(isotropic[:1], 400, axis=0), np.sqrt(0.7)
    )
    assert LatticeHash().sized_for(isotropic, 50_000, distance, 256) == LatticeHash()
    indexes = [
        LatticeHash().sized_for(anisotropic, count, distance, 256)
        for count in (10**5, 10**7, 10**10)
    ]
    assert indexes[0].lattices < indexes[1].lattices < indexes[2].lattices
    pairs = anisotropic, make_vectors_at_cosine(rng, anisotropic, 0.95)
    for index in indexes:
        left_cells, right_cells = (
            index.cells(side, np.full(400, 64), distance) for side in pairs
        )
        assert (
            (left_cells[:, :, :1] == right_cells)
            | (left_cells == right_cells[:, :, :1])
        ).any(axis=(1, 2)).mean() >= 0.95


def test_default_settings_find_links_among_anisotropic_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    anisotropic = make_vectors_at_cosine(
        rng,
        np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 1500, axis=0),
        np.sqrt(0.7),
    )
    vectors = np.concatenate(
        [
            anisotropic,
            *(
                make_vectors_at_cosine(rng, anisotropic[:200], cosine)
                for cosine in (0.951, 0.97, 0.99)
            ),
        ]
    )
    embeddings(spark, enumerate(vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                queries.embedding_duplicates(spark, str(tmp_path)).collect()
            )
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_dense_near_duplicate_cluster_skips_tiling(spark):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        rng, np.repeat(normalize_vectors(rng.normal(size=(1, 32))), 3000, axis=0), 0.993
    )
    with counting_tiled_rows("embedding_duplicates") as tiled_row_counts:
        result = find_embedding_components(
            embeddings(spark, enumerate(cluster.tolist()))
        )
    assert_rows_equal(result, [(n, 2999, 0, n == 0) for n in range(3000)])
    assert tiled_row_counts == [0]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        (25, [0.5] * 20_000),
        (26, [2.0] * 20_000),
    ]
    result = find_embedding_components(
        with_extra_columns(embeddings(spark, rows), "digest", "n_links", "cell")
    )
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 23, 24)]
    assert_rows_equal(
        result,
        [
            *singletons,
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
            (25, 1, 25, True),
            (26, 1, 25, False),
        ],
    )
