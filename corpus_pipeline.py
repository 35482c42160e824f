"""Training corpus pipeline: language filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve the input columns, whatever their names. Every stage processes texts of any length without truncation and
accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.llm.curriculum import (
    assign_schedules_round_robin,
    mix_documents,
    with_stored_positions,
)
from feltwork.llm.decontamination import drop_contaminated
from feltwork.llm.language import (
    drop_unidentified,
    train_language_model,
    select_training_rows,
)
from feltwork.llm.near_duplicates import drop_near_duplicates
from feltwork.llm.queries import SCHEDULES, read_input
from feltwork.llm.sharding import gather_shards
from feltwork.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language with probability above 0.5.

    Duplicate rows count once in training and are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(select_training_rows(docs)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. A null text never matches another text, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table in ``sf_dir``.

    Null and empty texts count as uncontaminated. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, in curriculum order.

    Null is treated as a regular source, texts with no words are excluded, and duplicate rows are separate documents.
    """
    return mix_documents(docs, assign_schedules_round_robin(docs, SCHEDULES))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the curriculum ``position``, ``shard``, ``depth`` and ``n_bytes`` columns, and sort within each shard.

    Merging the shards by position gives the training order. No rows are dropped, and a null text counts as zero bytes.
    """
    return gather_shards(with_stored_positions(docs), ordered=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
