"""Test BagMinHash signatures against exact weighted Jaccard similarity, and clusters against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from feltwork.llm.arrays import mix64, compute_spanning_edges
from feltwork.llm.bag_minhash import Bags, bag_minhash
from feltwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    counting_tiled_rows,
    documents,
    generate_words,
    generate_text,
    find_connected_components,
    with_extra_columns,
)


def compute_minhash_signatures(*bags: dict[int, int], size: int) -> np.ndarray:
    bag_ids, elements, weights = np.array(
        [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    ).T
    return bag_minhash(
        Bags(bag_ids, mix64(elements.astype(np.uint64)), weights), len(bags), size
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    bags = [
        Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return find_connected_components(range(len(texts)), edges)


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}".replace(".", "") if n in positions else word
        for n, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 10}),
        ({1: 9}, {1: 10}),
        ({1: 3, 2: 30}, {1: 20, 2: 7}),
        ({1: 700_000, 2: 1}, {1: 1_000_000, 3: 50_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    first, second = compute_minhash_signatures(one, other, size=8192)
    assert np.mean(first == second) == pytest.approx(
        weighted_jaccard(Counter(one), Counter(other)), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [{n: n % 7 + 1 for n in range(size)} for size in range(1, 60)]
    unbatched = np.concatenate(
        [compute_minhash_signatures(bag, size=64) for bag in bags]
    )
    assert (
        np.array_equal(compute_minhash_signatures(*bags, size=64), unbatched)
        and np.isfinite(unbatched).all()
    )


def test_spanning_edges_link_long_chain_to_smallest_node():
    chain = np.random.default_rng(0).permutation(500) * 3
    nodes, roots = compute_spanning_edges(chain[1:], chain[:-1])
    assert sorted(nodes) == list(range(3, 1500, 3)) and not roots.any()


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for length in (40, 100, 160):
        original = generate_words(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(30)
        ]
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 3))
    passage = generate_words(rng, 70)
    line = generate_words(rng, 8)
    texts += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(60)]
    texts += [line * repeats for repeats in (2, 10, 11, 40)] + texts[:5]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    small_tile_config = SimilarityConfig(block_texts=4, block_tokens=512)
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), small_tile_config
    )
    assert_rows_equal(
        result,
        [(n, min_id, n == min_id) for n, min_id in brute_force_clusters(texts).items()],
    )


def test_large_groups_of_near_duplicates_and_templated_texts_skip_tiling(spark):
    rng = random.Random(3)
    original = generate_text(rng, 100)
    template = generate_text(rng, 89)
    near_duplicates = [f"{original} copy{n}" for n in range(1500)]
    templated = [
        " ".join([template, *(f"own{n}x{position}" for position in range(15))])
        for n in range(1500)
    ]
    with counting_tiled_rows("near_duplicates") as tiled_row_counts:
        result = cluster_near_duplicates(
            documents(spark, enumerate(near_duplicates + templated))
        )
    assert_rows_equal(
        result.drop("kept"), [(n, 0 if n < 1500 else n) for n in range(3000)]
    )
    assert tiled_row_counts == [0]


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    long_text = generate_text(random.Random(2), 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Two words"),
        (7, "two, WORDS."),
        (7, "two, WORDS."),
    ]
    rows += [
        (None, "Two words"),
        (8, long_text),
        (9, f"{long_text} more"),
        (10, long_text[:400_000]),
    ]
    rows += [
        (11, "a b c d e f g h"),
        (12, "a b c d e f g h i"),
        (13, "one text"),
        (13, "another text"),
        (-5, "?!"),
    ]
    result = cluster_near_duplicates(
        with_extra_columns(documents(spark, rows), "digest", "class_id", "node")
    )
    expected_clusters = {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        5: -5,
        -5: -5,
        6: 6,
        7: 6,
        8: 8,
        9: 8,
        10: 10,
        11: 11,
        12: 11,
        13: 13,
    }
    assert_rows_equal(result.drop("kept"), expected_clusters.items())


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "Same!"),
        (3, None),
        (None, "same"),
        (None, "same"),
    ]
    docs = with_extra_columns(documents(spark, rows), "digest", "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "digest"),
        [(n, "digest") for n in (1, 3, None, None)],
    )


def test_tie_break_on_other_columns_is_independent_of_row_order(spark):
    sources = ["web", "books", "news"]
    rows = [
        (n, f"text {n}", source, {source: n})
        for n, order in enumerate(permutations(sources))
        for source in order
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, tags map<string,int>"
    ).coalesce(1)
    deduplicated = sorted(map(tuple, drop_near_duplicates(docs).collect()))
    assert deduplicated == [(n, f"text {n}", "books", {"books": n}) for n in range(6)]
