"""Model calls backed by a persistent response cache, so that reruns do not pay for the same reply twice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feltwork.operators.inference import OUTCOME_SCHEMA, Assistant, call_model
from feltwork.operators.joins import skew_join
from feltwork.operators.prompts import build_chat_request, render_prompt
from feltwork.schemas import build_schema
from feltwork.sources.scratch import materialize, materialize_with_count
from feltwork.sources.tables import Table


def _call_model_in_batches(
    calls: DataFrame, n_calls: int, config: Assistant, cache_table: Table
) -> None:
    """Run each distinct call once and upsert its response. ``n_calls`` is an upper bound that includes duplicates.

    A single batch is shuffled directly to the inference tasks, each of which deduplicates with one sort.
    Multiple batches are first materialized as separate partitions, each with enough files for all inference tasks.
    """
    spark = calls.sparkSession
    key = list(cache_table.key)
    n_batches = math.ceil(n_calls / config.calls_per_write)
    n_tasks = config.task_count(spark)
    if n_batches == 1:
        cache_table.upsert(
            call_model(calls.repartition(n_tasks, *key).dropDuplicates(key), config)
        )
        return
    batched_calls = calls.dropDuplicates(key).withColumn(
        "instalment", pmod(xxhash64(*key), lit(n_batches))
    )
    batched_calls = materialize(
        batched_calls,
        partition_by="instalment",
        file_rows=math.ceil(n_calls / n_batches / n_tasks),
    )
    for batch_id in range(n_batches):
        cache_table.upsert(
            call_model(
                batched_calls.filter(col("instalment") == batch_id).coalesce(n_tasks),
                config,
            )
        )


def query_model(
    df: DataFrame,
    template: str,
    config: Assistant,
    path: str,
    key: tuple[str, ...] = (),
) -> DataFrame:
    """Render ``template`` for each row, send it to the model with the row's ``data_url`` if any, and add the result.

    The result is a ``reply`` or an ``error`` (null_slot, model_failed or no_reply). Results are cached at ``path``,
    keyed by the non-null ``key`` columns and a digest of the model and request. Rows with the same cache key share one
    call, and reruns only make calls with no cached reply. Changing the prompt, image or model triggers a new call.

    Cache misses are found from digests alone. Images are read a second time only if there are calls to make.
    """
    passthrough_columns = df.drop("data_url").columns
    cache_key = [*key, "request_sha256"]
    digest = config.request_digest().alias("request_sha256")
    requests = build_chat_request(
        render_prompt(df, template), config.model_name
    ).select(*passthrough_columns, "request", digest)
    has_images = "data_url" in df.columns
    request_index, n_pending = materialize_with_count(
        requests.drop("request") if has_images else requests, "request_sha256"
    )
    cache_table = Table(
        df.sparkSession,
        path,
        build_schema(request_index.select(*cache_key).schema, OUTCOME_SCHEMA),
        cache_key,
    )
    valid_requests = request_index.dropna(subset="request_sha256")
    calls = (requests if has_images else request_index).select(
        *cache_key, *config.context, "request"
    )
    calls = calls.dropna(subset="request")
    if cache_table.exists():
        cached_replies = cache_table.read().dropna(subset="reply")
        pending_keys, n_pending = materialize_with_count(
            valid_requests.select(*cache_key)
            .distinct()
            .join(cached_replies, cache_key, "left_anti")
        )
        calls = calls.dropDuplicates(cache_key).join(
            pending_keys, cache_key, "left_semi"
        )
    if n_pending:
        _call_model_in_batches(calls, n_pending, config, cache_table)

    responses = skew_join(
        valid_requests, cache_table.read_or_empty(), cache_key
    ).select(*passthrough_columns, "reply", "error")
    invalid_requests = request_index.filter(col("request_sha256").isNull()).select(
        *passthrough_columns, lit("null_slot").alias("error")
    )
    return responses.unionByName(invalid_requests, allowMissingColumns=True).drop(
        *config.context
    )
