"""Test shard assignment against a reference implementation that recursively splits oversized buckets."""

import random
import re
from collections import Counter

import pytest

from feltwork.llm.sharding import HASH_BITS, assign_shards, shard_hash, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, get_executed_plan, with_extra_columns


def split_shards_recursively(
    rows: list[tuple], limit: int, prefix: str = ""
) -> list[tuple]:
    if sum(size for _, _, size in rows) <= limit or len(rows) == 1:
        return [(doc_id, f"h{prefix}", len(prefix), size) for doc_id, _, size in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in split_shards_recursively(bucket, limit, prefix + bit)
    ]


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    rng = random.Random(7)
    docs = documents(
        spark, [(n, "é" * rng.choice([0, 5, 40, 250, 500, 600])) for n in range(400)]
    )
    hashed_rows = docs.select("doc_id", shard_hash(), "text").collect()
    rows = [
        (doc_id, f"{hash_value:0{HASH_BITS}b}", len(text.encode()))
        for doc_id, hash_value, text in hashed_rows
    ]
    sharded_df = assign_shards(docs, limit)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))
    assert_rows_equal(
        sharded_df.select("doc_id", "shard", "depth", "n_bytes"),
        split_shards_recursively(rows, limit),
    )


def test_handles_edge_case_rows_and_duplicates_exceeding_size_limit(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "x" * 2_000_000),
        *[(4, "x" * 30)] * 100,
    ]
    rows += [(n, "one text under many ids") for n in range(10, 60)]
    sharded_rows = assign_shards(
        with_extra_columns(documents(spark, rows), "hash", "slot", "SHARD", "part"), 100
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {(row.hash, row.part) for row in sharded_rows} == {("hash", "part")}
    for shard in {row.shard for row in sharded_rows}:
        sizes = [row.n_bytes for row in sharded_rows if row.shard == shard]
        assert sum(sizes) <= 100 or sizes == [2_000_000]


def test_writes_one_file_per_shard(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(60)]
    written_df = write_shards(documents(spark, rows), str(tmp_path / "shards"), 100)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert (
        len(written_df.inputFiles())
        == written_df.select("shard").distinct().count()
        > 4
    )
