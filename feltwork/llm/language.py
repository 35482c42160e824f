"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded sample: its shards run
follow-the-regularised-leader (FTRL) in parallel, and their states are averaged after each epoch. One extra shard is
held out for temperature scaling, so that scores are calibrated probabilities. Prediction is a single pass with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from feltwork.llm.arrays import make_batched_udf, get_lengths, broadcast_cached, pieces
from feltwork.llm.columns import restore_columns, set_aside
from feltwork.llm.ngram_model import (
    SparseFeatures,
    FtrlOptimizer,
    fit_temperature,
    ngram_counts,
    softmax,
)
from feltwork.operators.workers import register_helpers_by_value
from feltwork.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Feature extraction and training hyperparameters.

    ``rows_per_language`` caps the sample size. Only the model is ever collected or broadcast. It has
    ``2 ** hash_bits`` weights per language, and more than ``max_languages`` languages raises an error.
    """

    longest_ngram: int = 3
    hash_bits: int = 17
    rows_per_language: int = 4000
    max_languages: int = 256
    shards: int = 6
    epochs: int = 3
    batch_rows: int = 8
    optimizer: FtrlOptimizer = FtrlOptimizer()

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= 22:
            raise ValueError("hash_bits must lie between 1 and 22")

    def counts(self, texts: pa.Array) -> SparseFeatures:
        """Return the hashed n-gram counts for a batch of texts."""
        return ngram_counts(texts, self.longest_ngram, self.hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. It can be pickled and used on any other corpus."""

    training: TrainingConfig
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated logits for a batch of texts."""
        return (
            self.training.counts(texts).tf_idf(self.idf).times(self.weights)
            / self.temperature
        )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids in the holdout set. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def select_training_rows(docs: DataFrame) -> DataFrame:
    """Return the ``text`` and ``lang`` of the documents that are not held out."""
    return (
        set_aside(docs, "doc_id", "text", "lang")
        .filter(~is_held_out())
        .select("text", "lang")
    )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on full texts and their ``lang`` labels. Rows with no label or no letters are ignored.

    The sample and its order depend only on the texts, so training is deterministic under any partitioning. The sample
    is drawn from distinct texts, so duplicate rows count once in it and do not displace other rows.
    """
    train_df = (
        set_aside(labelled_df, "text", "lang")
        .filter(col("lang").isNotNull() & _has_letter())
        .select("text", "lang")
    )
    counts = train_df.groupBy("lang").agg(
        count("*"), approx_count_distinct(xxhash64("text"), 0.03)
    )
    counts = counts.limit(config.max_languages + 1).collect()
    distinct_counts = {language: n_distinct for language, _, n_distinct in counts}
    if len(distinct_counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    if not distinct_counts:
        return LanguageModel(config, [], np.ones(0), np.zeros((0, 0)))
    register_helpers_by_value()
    idf = 1 + np.log(
        (1 + sum(n_rows for _, n_rows, _ in counts))
        / (1 + _compute_document_frequencies(train_df, config))
    )
    with scratch_scope(labelled_df.sparkSession):
        sample_df = materialize(_sample_per_language(train_df, distinct_counts, config))
        state = np.zeros((2, 1 << config.hash_bits, len(distinct_counts)), np.float32)
        for _ in range(config.epochs):
            state = _train_epoch(
                sample_df.filter(col("shard") < config.shards), state, idf, config
            )
        model = LanguageModel(
            config, sorted(distinct_counts), idf, config.optimizer.weights(state)
        )
        return replace(
            model,
            temperature=_calibrate_temperature(
                sample_df.filter(col("shard") == config.shards), model
            ),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to ``docs``, using only the full text as input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model had no training data. Ties
    go to the first language in code point order. Each input row yields one output row, so duplicates, null ids and
    empty input need no special handling. Other columns pass through unless their names clash with the new ones.
    """
    get_model = broadcast_cached(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = softmax(get_model().logits(texts))
        top_languages = pa.array(get_model().languages).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [top_languages, pa.array(probabilities.max(axis=1))], ["lang_pred", "score"]
        )

    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        model_output = make_batched_udf(
            predict, "lang_pred string, score double", _CHUNK_BYTES
        )(col("text"))
        prediction = when(_has_letter(), model_output).otherwise(prediction)
    # The generator blocks predicate pushdown, so a later filter on the prediction cannot run the model twice.
    scored_df = set_aside(docs, "text").select("*", inline(array(prediction)))
    return restore_columns(scored_df, docs.columns, "lang_pred", "score")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose top language scores at least ``min_score``, preserving all columns and duplicates.

    Texts with no letters are always dropped. If the model had no training data, all other rows are kept.
    """
    filtered_df = set_aside(docs, "text").filter(_has_letter())
    if model.languages:
        filtered_df = identify_languages(filtered_df, model).filter(
            col("score") >= min_score
        )
    return restore_columns(filtered_df, docs.columns)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_document_frequencies(df: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << config.hash_bits, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in pieces(get_lengths(texts), _CHUNK_BYTES):
                np.add.at(doc_freqs, config.counts(texts[chunk]).column, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), 1 << config.hash_bits
    )


def _sample_per_language(
    df: DataFrame, distinct_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample each language's texts with the smallest hashes and assign them to shards round-robin.

    A pre-filter limits the shuffle to little more than the sample. ``distinct_counts`` is approximate, but the
    oversampling margin far exceeds its error, so it does not affect the result.
    """
    languages = sorted(distinct_counts)
    sample_size = config.rows_per_language
    fractions = lit(
        [
            min(1.0, (1.25 * sample_size + 32) / distinct_counts[language])
            for language in languages
        ]
    )
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    hashed_df = df.select(
        "text", label.alias("label"), (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    candidates_df = hashed_df.filter(col("draw") <= fractions[col("label")]).distinct()
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    )
    return ranked_df.filter(col("rank") < sample_size).withColumn(
        "shard", col("rank") % (config.shards + 1)
    )


def _train_epoch(
    sample_df: DataFrame, state: np.ndarray, idf: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the mean of the resulting states."""
    broadcast_params = sample_df.sparkSession.sparkContext.broadcast((state, idf))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, idf_weights = broadcast_params.value
        shard = shard.sort_by([("rank", "ascending"), ("label", "ascending")])
        local_state = initial_state.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for batch in pieces(get_lengths(texts), _CHUNK_BYTES, config.batch_rows):
            config.optimizer.step(
                local_state,
                config.counts(texts[batch]).tf_idf(idf_weights),
                labels[batch],
            )
        delta = (local_state - initial_state).reshape(-1)
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas_df = sample_df.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )
    totals = deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_params.destroy()
    total_delta = np.bincount(
        totals["cell"].to_numpy(), totals["change"].to_numpy(), state.size
    ).reshape(state.shape)
    return (state + total_delta / config.shards).astype(np.float32)


def _calibrate_temperature(sample_df: DataFrame, model: LanguageModel) -> float:
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.logits(texts)), pa.list_(pa.float64()))

    logits = make_batched_udf(compute_logits, "array<double>", _CHUNK_BYTES)(
        col("text")
    )
    scored = sample_df.select("label", logits.alias("logits")).toArrow()
    logit_matrix = (
        scored["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    return fit_temperature(logit_matrix, scored["label"].to_numpy())
