"""Tests for table storage and scratch space."""

import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, rpad

from feltwork.errors import FeltworkError, MissingInputError, SchemaError
from feltwork.schemas import LONG, STRING, build_schema
from feltwork.session import setting
from feltwork.sources import paths
from feltwork.sources.exports import export_parquet
from feltwork.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from feltwork.sources.tables import Table, batch_label, read_table, write_table
from tests.builders import table
from tests.compare import assert_rows_equal

SCORES_SCHEMA = build_schema(name=STRING, score=LONG)


def scores(spark, *rows):
    return table(
        spark, [{"name": name, "score": score} for name, score in rows], SCORES_SCHEMA
    ).coalesce(1)


@pytest.fixture
def stored(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "my scores"), SCORES_SCHEMA, key=["name"], gather_after=3
    )


def test_read_missing_table(stored):
    assert stored.read_or_empty().dtypes == [("name", "string"), ("score", "bigint")]
    with pytest.raises(MissingInputError):
        stored.read()


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        write_table(scores(spark), tmp_path / "scores[1]")


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, stored):
    stored.replace(scores(spark, ("ash", 1)))
    failing_df = spark.range(1).select(
        raise_error("lost").cast("string").alias("name"), col("id").alias("score")
    )
    for write in (stored.replace, stored.append, stored.upsert):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df, "second")
    assert_rows_equal(stored.read(), [("ash", 1)])
    assert_rows_equal(
        stored.append(scores(spark, ("elm", 2)), "second").read(),
        [("ash", 1), ("elm", 2)],
    )


def test_append_is_idempotent_per_label(spark, stored):
    for _ in range(2):
        stored.append(scores(spark, ("ash", 1)), "week 1/2: [a]")
    assert_rows_equal(stored.read(), [("ash", 1)])
    assert stored.labels() == ["week 1/2: [a]"]


def test_upserts_replace_and_delete_keys_across_compaction(spark, stored):
    stored.replace(
        scores(spark, ("ash", 1), ("ash", 1), ("elm", 2), ("fir", 3), (None, 4))
    )
    stored.upsert(
        scores(spark, ("ash", 5), (None, 6)), "one", cleared=scores(spark, ("elm", 0))
    )
    stored.append(scores(spark, ("ash", 7), ("elm", 8)), "more")
    stored.upsert(scores(spark, ("oak", 9)), "two")
    rows_before = [
        ("ash", 5),
        ("ash", 7),
        ("elm", 8),
        ("fir", 3),
        ("oak", 9),
        (None, 6),
    ]
    assert_rows_equal(stored.read(), rows_before)
    assert not stored.superseded()
    stored.upsert(scores(spark, ("ash", 10)), "three")
    assert_rows_equal(stored.read(), [("ash", 10), *rows_before[2:]])
    assert_rows_equal(stored.read_or_empty(before="three"), rows_before)
    assert len(stored.superseded()) == 4
    assert all(Path(directory).is_dir() for directory in stored.superseded())


def test_small_writes_are_compacted_without_rewriting_large_base(spark, stored):
    base_df = spark.range(30_000).selectExpr("md5(string(id)) AS name", "id AS score")
    stored.replace(base_df.unionByName(scores(spark, ("a", -1))))
    rng, expected = random.Random(0), [("a", -1)]
    for i in range(11):
        name, deleted_name = rng.sample(["a", "b", "c", "d", None], 2)
        if i % 3 == 1:
            stored.upsert(
                scores(spark, (name, i)),
                str(i),
                cleared=scores(spark, (deleted_name, 0)),
            )
            expected = [row for row in expected if row[0] not in (name, deleted_name)]
        else:
            stored.append(scores(spark, (name, i)), str(i))
        expected.append((name, i))
    result_df = stored.append(scores(spark, ("again", 0)), "0").read()
    assert_rows_equal(result_df.exceptAll(base_df), expected)
    dir_names = {Path(file).parent.name for file in result_df.inputFiles()}
    assert (
        result_df.count() == 30_000 + len(expected)
        and len(dir_names) <= 4
        and min(dir_names).startswith("00000001-full")
    )


def test_labels_persist_after_superseded_directories_are_deleted(spark, stored):
    labels = ["march", *(batch_label("0123abcd", batch_id) for batch_id in range(7))]
    for i, label in enumerate(labels):
        stored.append(scores(spark, ("ash", i)), label)
    for directory in stored.superseded():
        shutil.rmtree(directory)
    assert len(list(Path(stored.path).iterdir())) == 4
    for label in [
        *labels,
        "april",
        batch_label("0123abcd", 7),
        batch_label("4567abcd", 0),
    ]:
        stored.append(scores(spark, ("elm", 0)), label)
    assert_rows_equal(
        stored.read(), [*(("ash", i) for i in range(8)), *[("elm", 0)] * 3]
    )


def test_label_lookup_checks_only_recent_directories_and_ignores_uncommitted_writes(
    spark, stored
):
    Path(stored.path, "00000001-full-stopped").mkdir(parents=True)
    for batch_id in range(11):
        stored.append(
            scores(spark, ("ash", batch_id)), batch_label("0123abcd", batch_id)
        )
    with mock.patch.object(paths, "exists", wraps=paths.exists) as mock_exists:
        assert not stored.holds("stopped")
    assert mock_exists.call_count <= stored.gather_after + 2
    assert stored.read().count() == 11


def test_replace_allows_label_to_be_reapplied(spark, stored):
    for _ in range(2):
        stored.replace(scores(spark, ("ash", 1))).append(
            scores(spark, ("elm", 2)), "march"
        )
        assert_rows_equal(stored.read(), [("ash", 1), ("elm", 2)])


@pytest.mark.parametrize("column", SCORES_SCHEMA.names)
def test_append_to_partitioned_plain_parquet(spark, stored, column):
    scores(spark, ("007", 1), (None, 2)).write.parquet(stored.path, partitionBy=column)
    assert_rows_equal(
        stored.append(scores(spark, ("elm", 3)), "march").read(),
        [("007", 1), (None, 2), ("elm", 3)],
    )


def test_export_writes_plain_parquet_and_overwrites_previous_export(spark, tmp_path):
    export_dir = tmp_path / "scores.parquet"
    for rows, num_partitions in [
        ([("ash", n) for n in range(9)], 3),
        ([("elm", None)] * 2, 1),
        ([], 1),
    ]:
        assert_rows_equal(
            export_parquet(
                scores(spark, *rows).repartition(num_partitions), str(export_dir)
            ),
            rows,
        )
        assert_rows_equal(
            [tuple(row.values()) for row in pq.read_table(export_dir).to_pylist()], rows
        )
    (export_dir / "notes.txt").write_text("not from an export")
    with pytest.raises(FeltworkError, match="other than an earlier export"):
        export_parquet(scores(spark), str(export_dir))


def test_plain_parquet_supports_schema_validation_and_upsert(spark, stored):
    scores(spark, ("ash", 1), ("elm", 2)).write.parquet(stored.path)
    with pytest.raises(SchemaError, match="score should be string but is bigint"):
        read_table(spark, stored.path, build_schema(score=STRING))
    assert_rows_equal(
        stored.upsert(scores(spark, ("ash", 3))).read(), [("ash", 3), ("elm", 2)]
    )


def test_partitioned_table_preserves_null_partition(spark, tmp_path):
    rows = [("ash", 1), ("elm", None)]
    assert_rows_equal(write_table(scores(spark, *rows), tmp_path, ["score"]), rows)
    assert len(list(tmp_path.glob("*/score=*"))) == 2


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(paths.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_large_table_read_shuffles_only_rows_that_upserts_may_replace(
    spark, stored, capsys
):
    padded_df = spark.range(5000).select(
        col("id").cast("string").alias("name"), col("id").alias("score")
    )
    padded_df = padded_df.withColumn("name", rpad("name", 4000, "-"))
    with setting(spark, "spark.sql.parquet.compression.codec", "none"):
        stored.replace(
            padded_df.unionByName(
                scores(spark, ("a", -1), ("a", -1), (None, -2), ("b", -3), ("c", -4))
            )
        )
    stored.upsert(scores(spark, ("a", -5), (None, -6), ("d", -7)))
    stored.upsert(scores(spark, ("d", -8), ("d", -8)), cleared=scores(spark, ("b", 0)))
    stored.append(scores(spark, ("a", -9)), "late")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = stored.read().select("score")
        assert sorted(row.score for row in result_df.collect()) == [
            -9,
            -8,
            -8,
            -6,
            -5,
            -4,
            *range(5000),
        ]
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 100
