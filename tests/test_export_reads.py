"""Tests that an export scans the stored log once, and each output file once for column statistics. Rows are synthetic."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feltwork.errors import FeltworkError
from feltwork.operators.quality import describe_columns
from feltwork.operators.sizing import unpacked_files
from feltwork.plans import deliveries, profiles
from feltwork.queries import maintenance
from feltwork.schemas import DOUBLE, LONG, STRING, build_schema
from feltwork.session import setting
from feltwork.sources.catalog import ACTION_LOG, BY_STAGE, HAND_LOGS
from tests.builders import action, hand, logs, table
from tests.compare import assert_rows_equal
from tests.stops import stopping_before

MIXED_TYPES_SCHEMA = build_schema(
    word=STRING, blank=STRING, count=LONG, share=DOUBLE, unknown=DOUBLE
)


@pytest.fixture
def tables(spark, out) -> str:
    """Write an action log with duplicates and nulls, plus a delivery that replaces hand 1."""
    unchanged_rows = [action(2, "elm", action="calls")] * 2 + [
        action(2, None, seat=None)
    ]
    ACTION_LOG.at(spark, out).replace(
        table(
            spark,
            [action(1, "yew", action="folds"), *unchanged_rows],
            ACTION_LOG.schema,
        )
    )
    HAND_LOGS.at(spark, out).replace(logs(spark, a=hand("1", "ash: raises")))
    return out


def read_exported_rows(export_dir: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(export_dir / f"{name}.parquet").to_pylist()
    ]


def test_export_applies_upserts_once_for_log_and_both_profiles(spark, tables):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        maintenance.export_plain_tables(spark, tables)
    input_files_per_write = [
        call.args[0]._df.inputFiles() for call in write_spy.mock_calls
    ]
    assert (
        sum(
            any("-upsert-" in file for file in files) for files in input_files_per_write
        )
        == 1
    )


def test_profiles_rebuilt_by_export_match_profiles_from_stored_log(
    spark, tables, tmp_path
):
    log_table = deliveries.merge_new_hands(
        HAND_LOGS.read(spark, tables), tables, "march"
    )
    export_dir = tmp_path / "plain"
    reference_dir = str(tmp_path / "apart")
    profiles.export_plain_tables(spark, tables, str(export_dir), rebuild_profiles=True)
    profiles.publish_profiles(spark, tables, reference_dir)
    assert_rows_equal(read_exported_rows(export_dir, "historia"), log_table.read())
    for name in ("stages_reached", "by_stage"):
        assert {row[0] for row in read_exported_rows(export_dir, name)} == {
            "ash",
            "elm",
            None,
        }
        for tables_dir in (tables, reference_dir):
            assert_rows_equal(
                read_exported_rows(export_dir, name),
                profiles.EXPORTS[name].read(spark, tables_dir),
            )
    assert (
        profiles.get_source_log_version(BY_STAGE.at(spark, tables))
        == log_table.version()
    )


def test_log_is_not_published_without_its_profiles(spark, tables, tmp_path):
    export_dir = tmp_path / "plain"
    with stopping_before("by_stage"):
        profiles.export_plain_tables(
            spark, tables, str(export_dir), rebuild_profiles=True
        )
    assert not list(export_dir.iterdir())
    (export_dir / "by_stage.parquet").mkdir()
    (export_dir / "by_stage.parquet" / "notes.txt").write_text("not from an export")
    with pytest.raises(FeltworkError, match="other than an earlier export"):
        profiles.export_plain_tables(
            spark, tables, str(export_dir), rebuild_profiles=True
        )
    assert sorted(path.name for path in export_dir.rglob("*")) == [
        "by_stage.parquet",
        "notes.txt",
    ]


def test_describe_columns_scans_table_once(spark, tables):
    stats_df = describe_columns({"log": ACTION_LOG.read(spark, tables)})
    assert (
        stats_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


def test_describe_columns_handles_nulls_empty_strings_duplicates_large_integers_and_empty_tables(
    spark,
):
    rows = [
        {"word": "", "count": 2**60 + 1},
        {"count": -(2**60)},
        *[{"word": "ash", "share": 0.25}] * 2,
    ]
    stats_df = describe_columns(
        {
            "full": table(spark, rows, MIXED_TYPES_SCHEMA),
            "empty": table(spark, [], MIXED_TYPES_SCHEMA),
        }
    )
    assert_rows_equal(
        stats_df,
        [
            ("full", "word", 1, 4, 1, 2, None),
            ("full", "blank", 2, 4, 4, 0, None),
            ("full", "count", 3, 4, 2, None, 1.0),
            ("full", "share", 4, 4, 2, None, 0.5),
            ("full", "unknown", 5, 4, 4, None, 0.0),
            ("empty", "word", 1, 0, 0, 0, None),
            ("empty", "blank", 2, 0, 0, 0, None),
            ("empty", "count", 3, 0, 0, None, 0.0),
            ("empty", "share", 4, 0, 0, None, 0.0),
            ("empty", "unknown", 5, 0, 0, None, 0.0),
        ],
    )


def test_unpacked_files_reads_one_partition_per_file(spark, out):
    spark.range(6, numPartitions=6).write.parquet(out)
    with setting(spark, "spark.sql.files.minPartitionNum", 1):
        with unpacked_files(spark):
            assert spark.read.parquet(out).rdd.getNumPartitions() == 6
        assert spark.read.parquet(out).rdd.getNumPartitions() == 1
