"""Full-table queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)

from feltwork.llm.columns import set_aside
from feltwork.llm.conversations import repair_conversations, explode_repaired_turns
from feltwork.llm.curriculum import (
    assign_schedules_round_robin,
    schedule_documents,
    sort_into_training_order,
)
from feltwork.llm.decontamination import detect_contamination
from feltwork.llm.embedding_duplicates import find_embedding_components
from feltwork.llm.language import (
    identify_languages,
    is_held_out,
    train_language_model,
    select_training_rows,
)
from feltwork.llm.licenses import scan_licenses
from feltwork.llm.main_text import extract_main_text
from feltwork.llm.near_duplicates import cluster_near_duplicates
from feltwork.llm.periodic_runs import collapse_runs
from feltwork.llm.pseudonyms import pseudonymize
from feltwork.llm.sharding import write_shards
from feltwork.operators.joins import skew_join
from feltwork.sources import paths
from feltwork.sources.scratch import materialize, new_temp_path

# All sources start training with the same weight and then diverge, giving mean weights of 1, 2 and 3.
SCHEDULES = ((1, 1), (1, 3), (1, 5))
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
PSEUDONYM_KEY_SETTING = "spark.feltwork.pseudonym.secret"
# Anyone can reverse pseudonyms made with this key. It is only for trying the query before a real key is configured.
PUBLIC_DEMO_KEY = "public trial key"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table ``table`` from ``data_dir``."""
    return spark.read.parquet(paths.join(data_dir, f"{table}.parquet"))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    columns = ("doc_id", "text", *extra_columns)
    return set_aside(read_input(spark, data_dir, "documents"), *columns).select(
        *columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matching items, and whether it is contaminated."""
    report = detect_contamination(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum uses per document, with its source's target and first position."""
    docs = _read_documents(spark, data_dir, "source")
    scheduled = schedule_documents(
        docs, assign_schedules_round_robin(docs, SCHEDULES)
    ).drop("text")
    scheduled = materialize(scheduled.withColumn("row", monotonically_increasing_id()))
    ordered = materialize(
        sort_into_training_order(scheduled.select("row", "doc_id", "size", "positions"))
    )
    usage = ordered.groupBy("row").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    joined = scheduled.join(usage, "row", "left").fillna({"taken": 0})
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        docs, train_language_model(select_training_rows(docs))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards, then read back each document's shard and that shard's total text size in bytes."""
    sharded_docs = write_shards(
        read_input(spark, data_dir, "documents"), new_temp_path(spark, "shards")
    )
    assignments = sharded_docs.select("doc_id", "shard", "depth", "n_bytes")
    shard_sizes = assignments.groupBy("shard").agg(
        F.sum("n_bytes").alias("shard_bytes")
    )
    return skew_join(assignments, shard_sizes, ["shard"]).select(
        *assignments.columns, "shard_bytes"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key configured under ``PSEUDONYM_KEY_SETTING``.

    If no key is configured, fall back to the public demo key, warn, and set ``trial_key`` to true on every row.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_DEMO_KEY)
    if key == PUBLIC_DEMO_KEY:
        warnings.warn(
            f"anyone can undo these pseudonyms until {PSEUDONYM_KEY_SETTING} is set",
            stacklevel=2,
        )
    return pseudonymize(_read_documents(spark, data_dir), key).withColumn(
        "trial_key", lit(key == PUBLIC_DEMO_KEY)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether deduplication keeps it."""
    return find_embedding_components(read_input(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences (full texts or notices), comma-separated, and their strictest category."""
    csv_columns = {
        name: array_join(name, ",")
        for name in ("license_ids", "full_text_ids", "notice_ids")
    }
    return scan_licenses(_read_documents(spark, data_dir)).withColumns(csv_columns)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids using the tokenizer in ``TOKENIZER_DIR``, and summarize the decoded files."""
    # Import lazily: only this query needs the tokenizers package, and the others must load without it.
    from feltwork.llm.token_files import read_token_files, write_token_files

    output_dir = new_temp_path(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions removed."""
    return collapse_runs(_read_documents(spark, data_dir)).drop("text")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost edits that make its roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_input(spark, data_dir, "conversations"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = set_aside(
        read_input(spark, data_dir, "pages"), "page_id", "url", "html"
    ).select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


QUERIES = (
    near_duplicates,
    benchmark_contamination,
    curriculum_mix,
    language_id,
    hash_shards,
    pseudonymized_documents,
    embedding_duplicates,
    license_scan,
    token_files,
    collapsed_documents,
    repaired_conversations,
    page_texts,
)
