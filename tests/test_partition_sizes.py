"""Test that aggregations, joins and sorts scale by adding tasks, not by growing partitions. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    sequence,
    sha2,
    transform,
)

from feltwork.operators import sizing
from feltwork.plans import deliveries
from feltwork.session import setting
from feltwork.sources.catalog import ACTION_LOG
from feltwork.sources.tables import Table
from tests.builders import SIMPLE_HAND, action, at, table
from tests.jobs import counting_jobs

ROWS = 4_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def make_incompressible_column():
    """Return a column with 8 KB of poorly compressible text per ``id``, so ``ROWS`` rows fill four partitions."""
    digests = transform(
        sequence(lit(1), lit(64)), lambda n: sha2(concat_ws("-", "id", n), 512)
    )
    return array_join(digests, "")


def get_min_task_count(spark, job_ids: list[int]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return min(stage.numTasks for stage in stages if stage)


@pytest.fixture
def large_log(spark, out):
    fold_df = table(spark, [action(1, "ash", action="folds")], ACTION_LOG.schema)
    actions_df = spark.range(ROWS, numPartitions=1).crossJoin(broadcast(fold_df))
    return ACTION_LOG.at(spark, out).replace(
        actions_df.withColumn("player", make_incompressible_column())
    )


def test_parquet_file_is_splittable_by_row_group(large_log):
    (file,) = Path(large_log.path).glob("*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 4


def test_profile_task_counts_scale_with_log_size(spark, large_log, out):
    with setting(spark, SHUFFLE_PARTITIONS_KEY, 2), counting_jobs(spark) as job_ids:
        profile = deliveries.sync_by_stage_profile(spark, out)
    assert get_min_task_count(spark, job_ids) >= 4
    assert profile.read().groupBy("n_hands", "n_folds").count().collect() == [
        (1, 1, ROWS)
    ]


def test_small_partitions_keeps_finer_settings_and_restores_config(spark):
    config_keys = (
        SHUFFLE_PARTITIONS_KEY,
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with setting(spark, config_keys[0], 500), setting(spark, config_keys[1], "1k"):
        original_values = [spark.conf.get(key) for key in config_keys]
        with sizing.small_partitions(spark.range(10**7)):
            assert [int(spark.conf.get(key)) for key in config_keys] == [
                500,
                1024,
                sizing.PARTITION_BYTES,
            ]
        assert [spark.conf.get(key) for key in config_keys] == original_values


def test_merge_task_counts_scale_with_batch_size(spark, out, monkeypatch):
    hand_text = replace(
        lit(SIMPLE_HAND.strip()), lit("#00000000001"), concat(lit("#"), "id")
    )
    file_columns = {
        "path": col("id").cast("string"),
        "modified": lit(at(0)),
        "text": concat_ws("\n", hand_text, make_incompressible_column()),
    }
    original_upsert, upsert_job_ids = Table.upsert, []

    def spy_upsert(*args) -> None:
        with counting_jobs(spark) as job_ids:
            original_upsert(*args)
        upsert_job_ids.extend(job_ids)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    with setting(spark, SHUFFLE_PARTITIONS_KEY, 2), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        log_table = deliveries.merge_new_hands(
            spark.range(ROWS).withColumns(file_columns).drop("id"), out, "march"
        )
    assert get_min_task_count(spark, upsert_job_ids) >= 4
    assert log_table.read().select("hand_id").distinct().count() == ROWS
