"""Run language model inference on every row of a DataFrame."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2

from feltwork.models.batches import predict_all, supports_batching
from feltwork.models.chat import ChatClient, ChatModel, model_identity
from feltwork.operators.prompts import DEFAULT_MEDIA_TYPE, DEFAULT_MODEL_NAME
from feltwork.operators.workers import Record, batch_records, map_records
from feltwork.schemas import STRING, build_schema

OUTCOME_SCHEMA = build_schema(reply=STRING, error=STRING, error_detail=STRING)


@dataclass(frozen=True)
class Assistant:
    """A chat model and its inference settings.

    Clients that support batching receive up to ``batch_calls`` calls at once. At most ``tasks`` times ``threads`` calls
    or batches are in flight; ``tasks`` defaults to the cluster's core count. Jobs checkpoint responses roughly every
    ``calls_per_write`` calls, which bounds the work lost on interruption. ``context`` lists extra columns to pass to
    the client. Cached responses are scoped to a ``model_id``; set it when ``model_identity`` is ambiguous.
    """

    model: ChatModel
    model_name: str = DEFAULT_MODEL_NAME
    media_type: str = DEFAULT_MEDIA_TYPE
    tasks: int | None = None
    threads: int = 1
    calls_per_write: int = 1_000_000
    context: tuple[str, ...] = ()
    model_id: str | None = None
    batch_calls: int = 64

    @property
    def identity(self) -> str:
        """The model identifier that scopes cached responses."""
        return self.model_id or model_identity(self.model)

    def request_digest(self) -> Column:
        """Hash the model identity and the row's ``request``, for use as a cache key and idempotency key."""
        return sha2(concat(lit(f"{self.identity}\n"), "request"), 256)

    def task_count(self, spark: SparkSession) -> int:
        """Return the number of tasks that call the model concurrently."""
        return self.tasks or spark.sparkContext.defaultParallelism


def _call_with_bisection(
    client: ChatClient, calls: list[Record]
) -> list[str | Exception | None]:
    """Return a reply or exception for each call. Failed batches are bisected and retried to isolate failing calls."""
    try:
        return predict_all(client, calls)
    except Exception as exc:
        if len(calls) == 1:
            return [exc]
    midpoint = len(calls) // 2
    return _call_with_bisection(client, calls[:midpoint]) + _call_with_bisection(
        client, calls[midpoint:]
    )


def _build_outcome(call: Record, reply: object) -> Record:
    if reply is None or isinstance(reply, str):
        return {
            **call,
            "request": None,
            "reply": reply,
            "error": "no_reply" if reply is None else None,
        }
    return {
        **call,
        "request": None,
        "error": "model_failed",
        "error_detail": f"{type(reply).__name__}: {reply}",
    }


def _run_concurrent_calls(
    client: ChatClient, calls: Iterator[Record], threads: int, batch_calls: int
) -> Iterator[Record]:
    def process_batch(batch: list[Record]) -> list[Record]:
        return list(map(_build_outcome, batch, _call_with_bisection(client, batch)))

    batches = (
        batch_records(calls, batch_calls)
        if supports_batching(client)
        else ([call] for call in calls)
    )
    if threads == 1:
        yield from chain.from_iterable(map(process_batch, batches))
        return
    with ThreadPoolExecutor(threads) as pool:
        pending = deque()
        for batch in batches:
            pending.append(pool.submit(process_batch, batch))
            if len(pending) > 2 * threads:
                yield from pending.popleft().result()
        yield from chain.from_iterable(future.result() for future in pending)


def call_model(requests: DataFrame, assistant: Assistant) -> DataFrame:
    """Like ``complete_requests``, for input that already has ``request_sha256`` and one partition per inference task."""
    model = assistant.model
    threads = assistant.threads
    batch_calls = assistant.batch_calls
    schema = build_schema(
        requests.drop("request", *assistant.context).schema, OUTCOME_SCHEMA
    )
    return map_records(
        requests,
        lambda calls: _run_concurrent_calls(model(), calls, threads, batch_calls),
        schema,
    )


def complete_requests(requests: DataFrame, assistant: Assistant) -> DataFrame:
    """Replace each row's ``request`` with the model's ``reply``, or with an ``error`` and ``error_detail``.

    Spark may evaluate a DataFrame more than once, so materialize the result before reusing it.
    """
    repartitioned = requests.repartition(assistant.task_count(requests.sparkSession))
    return call_model(
        repartitioned.withColumn("request_sha256", assistant.request_digest()),
        assistant,
    ).drop("request_sha256")
