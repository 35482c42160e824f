"""Test the language classifier on held-out texts, and its components against reference implementations."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from feltwork.llm import queries
from feltwork.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
    select_training_rows,
)
from feltwork.llm.ngram_model import (
    FtrlOptimizer,
    fit_temperature,
    ngram_counts,
    softmax,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
    with_extra_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(rows_per_language=30, shards=2, epochs=2)


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (n, generate_text(rng, 30, language), language)
        for n, language in enumerate(list(SYLLABLES) * 50)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        select_training_rows(documents(spark, make_labelled_rows())),
        SMALL_TRAINING_CONFIG,
    )


def test_ngram_counts_cover_full_text_and_ignore_adjacent_rows():
    long_text = "ab É" * 200_000 + "z"
    counts = ngram_counts(pa.array(["first", long_text, None, "last"]), 3, 22)
    padded = f"  {long_text.lower()}    "
    ngrams = Counter(
        padded[n : n + size] for size in (1, 2, 3) for n in range(len(padded) - 2)
    )
    assert sorted(counts.value[counts.row == 1]) == sorted(ngrams.values())
    assert np.array_equal(
        counts.column[counts.row == 3], ngram_counts(pa.array(["LAST"]), 3, 22).column
    )


def test_tf_idf_and_ftrl_steps_match_scalar_reference():
    counts = ngram_counts(pa.array(["kako ru", "éau çè", "ka ka ka"]), 2, 5)
    idf = np.linspace(1, 2, 32)
    rows, labels, optimizer = (
        [{} for _ in range(3)],
        np.array([0, 1, 0]),
        FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.05, l2=0.2),
    )
    for row, column, count in zip(*counts):
        rows[row][column] = (1 + math.log(count)) * idf[column]
    rows = [
        {column: value / math.hypot(*row.values()) for column, value in row.items()}
        for row in rows
    ]
    linear_terms = Counter()
    squared_grad_sums = Counter()
    state = np.zeros((2, 32, 2))

    def compute_weight(key: tuple) -> float:
        soft_thresholded = math.copysign(
            max(abs(linear_terms[key]) - optimizer.l1, 0), linear_terms[key]
        )
        return -soft_thresholded / (
            (optimizer.beta + math.sqrt(squared_grad_sums[key])) / optimizer.alpha
            + optimizer.l2
        )

    for _ in range(4):
        optimizer.step(state, counts.tf_idf(idf), labels)
        gradients = Counter()
        for row, label in zip(rows, labels):
            exp_logits = [
                math.exp(
                    sum(
                        compute_weight((column, k)) * value
                        for column, value in row.items()
                    )
                )
                for k in (0, 1)
            ]
            for k, column in product((0, 1), row):
                gradients[column, k] += (
                    exp_logits[k] / sum(exp_logits) - (k == label)
                ) * row[column]
        for key, gradient in gradients.items():
            sigma = (
                math.sqrt(squared_grad_sums[key] + gradient**2)
                - math.sqrt(squared_grad_sums[key])
            ) / optimizer.alpha
            linear_terms[key] += gradient - sigma * compute_weight(key)
            squared_grad_sums[key] += gradient**2
    assert np.allclose(
        optimizer.weights(state),
        [[compute_weight((column, k)) for k in (0, 1)] for column in range(32)],
    )


def test_heavily_duplicated_text_does_not_dominate_its_language_sample(spark):
    rng = random.Random(8)
    rare_rows = [(1000 + n, generate_text(rng, 30, "dd"), "dd") for n in range(20)]
    docs = documents(
        spark, [row for row in make_labelled_rows() if row[2] != "dd"] + rare_rows
    ).select("text", "lang")
    duplicates = spark.range(100_000).selectExpr("'жище' AS text", "'dd' AS lang")
    predictions = identify_languages(
        documents(spark, rare_rows),
        train_language_model(docs.union(duplicates), SMALL_TRAINING_CONFIG),
    )
    assert all(
        row.lang_pred == "dd" and row.score > 0.5 for row in predictions.collect()
    )


def test_larger_l1_penalty_gives_sparser_weights():
    texts, languages = zip(*(row[1:] for row in make_labelled_rows()[:40]))
    batch = ngram_counts(pa.array(texts), 3, 12).tf_idf(np.ones(4096))
    labels = np.unique(languages, return_inverse=True)[1]
    nonzero_counts = []
    for optimizer in (FtrlOptimizer(l1=0.0), FtrlOptimizer(l1=0.5)):
        state = np.zeros((2, 4096, 4))
        for _ in range(5):
            optimizer.step(state, batch, labels)
        assert np.array_equal(
            batch.times(optimizer.weights(state)).argmax(axis=1), labels
        )
        nonzero_counts.append(np.count_nonzero(optimizer.weights(state)))
    assert nonzero_counts[1] < nonzero_counts[0] / 3


def test_calibration_recovers_sampling_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (20_000, 4))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.05)


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, model):
    rows = [
        (n, text, "wrong" if zlib.crc32(str(n).encode()) % 5 == 0 else lang)
        for n, text, lang in make_labelled_rows()
    ]
    rows += [
        (1001, None, "no text"),
        (1002, "123", "no letter"),
        (1003, "no label", None),
    ]
    retrained = train_language_model(
        select_training_rows(
            with_extra_columns(documents(spark, rows), "label").repartition(3)
        ),
        SMALL_TRAINING_CONFIG,
    )
    assert retrained.languages == list(SYLLABLES)
    assert np.allclose(
        retrained.weights, model.weights
    ) and retrained.temperature == pytest.approx(model.temperature)


def test_edge_case_rows(spark, model):
    rng = random.Random(6)
    long_text = f"{generate_text(rng, 300, 'aa')} {generate_text(rng, 150_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, long_text),
        (None, "дану жище", "aa"),
        (None, "дану жище", "aa"),
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, (5, "漢字")]), "score", "lang_pred"
    )
    predictions = identify_languages(docs, model).filter("doc_id IS DISTINCT FROM 5")
    predictions = predictions.selectExpr("doc_id", "lang_pred", "round(score)")
    assert_rows_equal(
        predictions,
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "cc", 1),
            (None, "dd", 1),
            (None, "dd", 1),
        ],
    )
    identified = drop_unidentified(docs, model)
    assert (
        identified.dtypes == docs.dtypes
        and get_executed_plan(identified).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(
        identified.select("doc_id", "score"),
        [(4, "score"), (None, "score"), (None, "score")],
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_training_on_zero_or_one_labelled_row(spark, lang, expected):
    docs = documents(spark, [(1, "kako", lang)])
    model = train_language_model(docs, SMALL_TRAINING_CONFIG)
    assert_rows_equal(
        identify_languages(docs, model).select("lang_pred", "score"), [expected]
    )
    assert drop_unidentified(docs, model).count() == 1


def test_held_out_accuracy_on_real_table(spark, small_dir):
    joined = queries.language_id(spark, small_dir).join(
        queries.read_input(spark, small_dir, "documents"), "doc_id"
    )
    rows = joined.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.97
