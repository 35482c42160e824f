"""Test the pipeline on synthetic cases and under shuffle file loss, and every corpus query on empty and edge-case tables."""

import random
from collections import Counter
from functools import partial
from itertools import groupby
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feltwork.llm import queries
from feltwork.llm.__main__ import main
from feltwork.llm.sharding import gather_shards
from feltwork.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    benchmark,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.llm.losses import losing_shuffle_files

INPUT_TABLES = ("documents", "benchmark", "embeddings", "conversations", "pages")

pytestmark = pytest.mark.filterwarnings("ignore:anyone can undo")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name in INPUT_TABLES:
        queries.read_input(spark, small_dir, name).limit(0).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Write a sample of each table, plus a few duplicates and, for each column, a row with that column set to null."""
    data_dir = tmp_path_factory.mktemp("odd corpus")
    for name in INPUT_TABLES:
        sample = pq.read_table(f"{small_dir}/{name}.parquet")[:30]
        rows = sample.to_pylist()
        rows += rows[:3] + [
            {**row, column: None} for row, column in zip(rows[3:], sample.column_names)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", queries.QUERIES, ids=lambda query: query.__name__)
def test_non_null_keys_are_preserved_with_edge_case_rows(spark, odd_dir, query):
    result = query(spark, odd_dir)
    key = result.columns[0]
    tables = [pq.read_table(f"{odd_dir}/{name}.parquet") for name in INPUT_TABLES]
    input_keys = next(
        table[key].to_pylist() for table in tables if key in table.column_names
    )
    assert {row[0] for row in result.collect()} | {None} == set(input_keys)


def test_query_runs_from_command_line(spark, tmp_path):
    with_extra_columns(documents(spark, [(1, "text")]), "shard_bytes").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["hash_shards", str(tmp_path), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(1, "h", 0, 4, 4)]


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = random.Random(10)
    clean = [
        (n, generate_text(rng, 100, lang), lang, "rare" if n < 4 else None)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    question = generate_text(rng, 20)
    very_long = [(121, f"{question} " * 10_000)]
    unidentifiable = [(100, None), (101, ""), (102, "1234 ?!")]
    duplicates = [clean[5], (110, clean[6][1]), (111, clean[7][1] + " more")]
    contaminated = [(120, f"{generate_text(rng, 100)} {question}"), *very_long]
    benchmark(spark, [(1, question)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = with_extra_columns(
        documents(spark, clean + unidentifiable + duplicates + contaminated),
        "score",
        "digest",
        "size",
        "position",
        "hash",
    )

    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_by_stage[:3] == [
        sorted(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert (
        ids_by_stage[3][:12] == sorted([0, 1, 2, 3] * 3)
        and len(ids_by_stage[3]) == 80
        and len(set(ids_by_stage[3])) == 72
    )
    assert ids_by_stage[4] == ids_by_stage[3]
    added_dtypes = [
        ("position", "bigint"),
        ("shard", "string"),
        ("depth", "int"),
        ("n_bytes", "bigint"),
    ]
    assert docs.dtypes == [
        *(column for column in input_dtypes if column[0] != "position"),
        *added_dtypes,
    ]


def test_each_shard_preserves_curriculum_order_and_source_mix(spark, many_slices):
    docs = documents(spark, [(n, "word", None, "abc"[n % 3]) for n in range(9000)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    with mock.patch(
        "corpus_pipeline.gather_shards", partial(gather_shards, max_bytes=10_000)
    ):
        rows = corpus_pipeline.cut_into_shards(spark, materialize(mixed), "").collect()
    assert [
        row[:4] for row in sorted(rows, key=lambda row: row.position)
    ] == mixed.collect()
    shards = [list(shard) for _, shard in groupby(rows, lambda row: row.shard)]
    assert len(shards) == 4
    for shard in shards:
        early_counts, late_counts = (
            Counter(row.source for row in part) for part in (shard[:300], shard[-300:])
        )
        assert shard == sorted(shard, key=lambda row: row.position)
        assert (
            early_counts["c"] < 2.5 * early_counts["a"]
            and late_counts["c"] > 3 * late_counts["a"]
        )


def test_output_is_unchanged_by_shuffle_file_loss(spark, small_dir):
    expected = corpus_pipeline.run(spark, small_dir).collect()
    with losing_shuffle_files(spark):
        actual = corpus_pipeline.run(spark, small_dir).collect()
    assert expected
    assert_rows_equal(actual, expected)
