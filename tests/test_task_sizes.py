"""Tests that parsing scales with log volume by adding tasks rather than enlarging them. All hands are synthetic."""

from importlib import import_module

import pyarrow.parquet as pq
import pytest

from feltwork.operators.sizing import repartition_by_size
from feltwork.session import setting
from feltwork.sources import catalog
from tests.builders import SIMPLE_HAND, action, make_arrow_table, at
from tests.jobs import counting_jobs

MEGABYTES = 10
PARSING_QUERIES = [
    ("coaching", "review_logged_hands"),
    ("hands", "replay_decisions"),
    ("maintenance", "upsert_changed_files"),
    ("maintenance", "append_action_logs"),
    ("hands", "build_action_log"),
    ("maintenance", "union_action_logs"),
    ("maintenance", "update_by_stage"),
    ("maintenance", "merge_new_hands"),
    ("hands", "reconcile_pots"),
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """Write input tables with logs padded to ``MEGABYTES``. The padding compresses to almost nothing in a shuffle."""
    data_dir = tmp_path_factory.mktemp("archive")
    padding = "\n" + "-" * (1 << 17)
    log_texts = [
        SIMPLE_HAND.replace("#00000000001", f"#{hand_id}") + padding
        for hand_id in range(8 * MEGABYTES)
    ]
    tables = [
        (
            catalog.HAND_LOGS,
            [
                {"path": str(n), "modified": at(0), "text": text}
                for n, text in enumerate(log_texts)
            ],
        ),
        (catalog.LOG_UPDATES, []),
        (catalog.ACTION_LOG, [action(1, "ash", action="folds")]),
        (
            catalog.PROMPT_TEMPLATES,
            [{"template_name": "stats_advice", "template": "{situation}"}],
        ),
    ]
    for spec, rows in tables:
        pq.write_table(
            make_arrow_table(rows, spec.schema),
            data_dir / f"{spec.name}.parquet",
            compression="none",
        )
    return str(data_dir)


@pytest.mark.parametrize("module, name", PARSING_QUERIES)
def test_parsing_uses_at_least_one_task_per_megabyte(spark, archive, module, name):
    query = getattr(import_module(f"feltwork.queries.{module}"), name)
    tracker = spark.sparkContext.statusTracker()
    with (
        setting(spark, "spark.sql.shuffle.partitions", 2),
        setting(spark, "spark.sql.parquet.compression.codec", "none"),
        counting_jobs(spark) as job_ids,
    ):
        assert query(spark, archive).collect()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= MEGABYTES


def test_partition_count_is_capped_and_defaults_to_shuffle_partitions(spark):
    max_partitions = 64 * spark.sparkContext.defaultParallelism
    assert (
        f", {max_partitions})"
        in repartition_by_size(spark.range(10**12), ["id"], 1)
        ._jdf.queryExecution()
        .simpleString()
    )
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id long"
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert (
            repartition_by_size(unknown_size_df, ["id"], 1).rdd.getNumPartitions() == 3
        )
