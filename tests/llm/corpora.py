"""Builders for small test corpora. All texts, names, numbers and credentials in this folder are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feltwork.llm.tiles import into_tiles
from feltwork.schemas import LONG, STRING, build_schema
from tests.builders import table

DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)
BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=STRING)
SYLLABLES = {
    "aa": "ka ko ru mi ta ne so",
    "bb": "éau çè oi eux ell qu",
    "cc": "sch ung ö ei ß tz",
    "dd": "да ну жи ще",
}


def documents(spark, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows. Omitted trailing fields are null."""
    return table(
        spark,
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def benchmark(spark, rows: Iterable[Sequence]) -> DataFrame:
    return table(
        spark,
        [dict(zip(BENCHMARK_SCHEMA.names, row)) for row in rows],
        BENCHMARK_SCHEMA,
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns that each contain their own name, including one whose name needs escaping."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*names, "_carried_0", "a.b c"))
    )


def generate_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(generate_words(rng, count, language))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def counting_tiled_rows(module: str) -> Iterator[list[int]]:
    """Record the input row count of each ``into_tiles`` call made by the operator in ``module``."""

    def into_tiles_spy(blocked_df: DataFrame) -> DataFrame:
        row_counts.append(blocked_df.count())
        return into_tiles(blocked_df)

    row_counts = []
    with mock.patch(f"feltwork.llm.{module}.into_tiles", into_tiles_spy):
        yield row_counts


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
