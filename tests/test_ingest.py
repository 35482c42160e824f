"""Tests for the folder and delivery ingestion jobs on real files, including interruptions and reruns."""

import os

import pytest
from pyspark.errors import PySparkException

from feltwork import schemas
from feltwork.errors import MissingInputError, RejectedRecordError, SchemaError
from feltwork.operators.hands import split_hands
from feltwork.operators.profiles import by_stage
from feltwork.plans import deliveries, file_changes, ingest, profiles
from feltwork.sources import folders
from feltwork.sources.catalog import ACTION_LOG, BY_STAGE, HAND_LOGS, REJECTED_HANDS
from tests.builders import SIMPLE_HAND, EDGE_CASE_HAND, action, at, hand, logs, table
from tests.compare import assert_rows_equal
from tests.stops import stopping_before


def collect_hand_ids(actions_df) -> list[str]:
    return sorted(row.hand_id for row in actions_df.select("hand_id").collect())


def test_lists_and_reads_top_level_files_regardless_of_name(spark, raw):
    names = [
        "a.txt",
        "no extension",
        "x.gz",
        "_lead",
        ".dot",
        "1:2",
        "50%20+[a]*.log",
        "é猫",
        "b._COPYING_",
    ]
    texts = {**{name: f"\N{BYTE ORDER MARK}{name}\r\n" for name in names}, "empty": ""}
    for name, text in texts.items():
        (raw / name).write_bytes(text.encode())
    (raw / "inner").mkdir()
    (raw / "inner" / "deep.txt").write_text("not read")
    assert_rows_equal(
        folders.read_hand_logs(spark, raw).select("path", "text"), texts.items()
    )
    expected_sizes = [(name, len(text.encode())) for name, text in texts.items()]
    assert_rows_equal(
        folders.list_log_files(spark, raw).select("path", "length"), expected_sizes
    )


@pytest.mark.parametrize("piece_bytes", [3, 700])
def test_chunked_and_whole_file_reads_yield_same_hands(
    spark, scrambled_dir, raw, piece_bytes
):
    files_df = HAND_LOGS.read(spark, scrambled_dir).unionByName(
        logs(spark, far="x" * 70_000 + "\r\r\ry\r\n\r\nz")
    )
    for file in files_df.collect():
        (raw / file.path).write_bytes(file.text.encode())
    chunks_df = folders.read_log_pieces(spark, raw, piece_bytes)
    assert_rows_equal(
        split_hands(chunks_df).drop("modified", "length"),
        split_hands(files_df).drop("modified"),
    )


def test_chunked_file_has_one_manifest_row(spark, raw, out):
    file_size = (raw / "a").write_text("\n\n\n".join([SIMPLE_HAND] * 4))
    file_changes.store_sourced_log(
        folders.read_log_pieces(spark, raw, piece_bytes=500), out
    )
    assert_rows_equal(
        file_changes.SOURCED_MANIFEST.read(spark, out).select("path", "length"),
        [("a", file_size)],
    )


def test_read_fails_when_file_changes_after_listing(spark, raw):
    (raw / "a").write_text("one")
    files_df = folders.read_hand_logs(spark, raw)
    (raw / "a").write_text("another")
    with pytest.raises(PySparkException, match="no longer the file that was listed"):
        files_df.collect()


def test_read_screenshots_requires_lowercase_png_extension(spark, raw):
    screenshots = {
        "shot_2024-01-01:12-00-00.png": b"\x89PNG",
        "_b.png": b"\xff",
        "empty.png": b"",
    }
    for name, content in {
        **screenshots,
        "x.PNG": b"1",
        "x.jpg": b"",
        "x.png.tmp": b"1",
    }.items():
        (raw / name).write_bytes(content)
    assert_rows_equal(folders.read_screenshots(spark, raw), screenshots.items())


def test_ingest_rejects_missing_folder_and_accepts_empty_folder(spark, raw, out):
    with pytest.raises(MissingInputError):
        ingest.ingest_hand_logs(spark, raw / "absent", out)
    actions_df = ingest.ingest_hand_logs(spark, raw, out)
    assert (actions_df.schema, actions_df.count()) == (schemas.ACTION_LOG, 0)


def test_strict_ingest_quarantines_invalid_hands_and_raises(spark, raw, out):
    (raw / "a").write_text(f"{SIMPLE_HAND}\n\n\na note")
    with pytest.raises(RejectedRecordError, match="hand 1 of a: no_hand_id"):
        ingest.ingest_hand_logs(spark, raw, out, strict=True)
    assert_rows_equal(
        REJECTED_HANDS.read(spark, out), [("a", 1, "no_hand_id", "a note")]
    )
    assert not ACTION_LOG.at(spark, out).exists()


def test_refresh_detects_edit_with_unchanged_file_size(spark, raw, out):
    (raw / "a").write_text(hand("1", "ash: folds"))
    assert [ingest.refresh_history(spark, raw, out) for _ in range(2)] == [True, False]
    ingest.update_manifest(spark, raw, out)
    assert not ingest.refresh_history(spark, raw, out)
    assert not ACTION_LOG.at(spark, out).superseded()
    (raw / "a").write_text(hand("2", "ash: folds"))
    assert ingest.refresh_history(spark, raw, out)
    assert collect_hand_ids(ACTION_LOG.read(spark, out)) == ["2"]


def test_interrupted_refresh_reruns_even_if_folder_is_reverted(spark, raw, out):
    ingest.refresh_history(spark, raw, out)
    (raw / "a").write_text(hand("1", "ash: folds"))
    with stopping_before(ingest.INGESTED_FILES.name):
        ingest.refresh_history(spark, raw, out)
    (raw / "a").unlink()
    assert ingest.refresh_history(spark, raw, out)
    assert ACTION_LOG.read(spark, out).isEmpty()


def test_second_manifest_update_reports_all_files_unchanged(spark, raw, out):
    (raw / "a").write_text("one")
    (raw / "empty").touch()
    for status in ("new", "unchanged"):
        files_df = ingest.update_manifest(spark, raw, out).select(
            "path", "status", "length"
        )
        assert_rows_equal(files_df, [("a", status, 3), ("empty", status, 0)])


def test_sync_reads_only_changed_files(spark, raw, out):
    for name in "123":
        (raw / name).write_text(hand(name, "ash: folds"))
    file_changes.sync_log_folder(spark, raw, out)
    mtime_ns = (raw / "1").stat().st_mtime_ns
    (raw / "1").write_text(hand("9", "ash: folds"))
    os.utime(raw / "1", ns=(mtime_ns, mtime_ns))
    (raw / "2").write_text("now a note")
    (raw / "3").unlink()
    (raw / "4").write_text(hand("4", "ash: folds"))
    assert collect_hand_ids(file_changes.sync_log_folder(spark, raw, out)) == ["1", "4"]


def test_upsert_handles_interruption_and_out_of_order_updates(spark, out):
    def make_update(update_id: int, text: str | None):
        return table(
            spark,
            [{"update_id": update_id, "path": "a", "modified": at(0), "text": text}],
            schemas.LOG_UPDATES,
        )

    latest_df = make_update(2, hand("2", "ash: folds"))
    with stopping_before(file_changes.SOURCED_MANIFEST.name):
        file_changes.upsert_changed_files(latest_df, out)
    for update_df in (latest_df, make_update(1, None), latest_df):
        assert collect_hand_ids(file_changes.upsert_changed_files(update_df, out)) == [
            "2"
        ]
    assert file_changes.SOURCED_MANIFEST.read(spark, out).count() == 1


def test_late_arriving_win_is_credited_to_stored_actions_exactly_once(spark, out):
    ACTION_LOG.at(spark, out).replace(
        table(spark, [action(1, "ash", action="raises")], schemas.ACTION_LOG)
    )
    delivery_df = logs(
        spark,
        a=hand("1", "ash: raises", "*** SHOWDOWN ***", "ash collected $1 from pot"),
    )
    with stopping_before("by_stage"):
        deliveries.update_by_stage(delivery_df, out, "march")
    for preflop_status, showdown_status in [
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ]:
        result_df = deliveries.update_by_stage(delivery_df, out, "march").select(
            "stage", "n_hands", "n_raises_won", "status"
        )
        assert_rows_equal(
            result_df,
            [("preflop", 1, 2, preflop_status), ("showdown", 1, 0, showdown_status)],
        )
    assert (
        ACTION_LOG.read(spark, out).count() == 3
        and len(BY_STAGE.at(spark, out).labels()) == 2
    )


def test_profile_stays_consistent_with_action_log_regardless_of_job_order(spark, out):
    def make_delivery(hand_id: str, verb: str = "folds"):
        return logs(spark, a=hand(hand_id, f"ash: {verb}"))

    def update_and_verify(hand_id: str, delivery_name: str, n_hands: int) -> None:
        profile = (
            deliveries.update_by_stage(make_delivery(hand_id), out, delivery_name)
            .drop("status")
            .collect()
        )
        assert (
            profile == by_stage(ACTION_LOG.read(spark, out)).collect()
            and profile[0].n_hands == n_hands
        )

    deliveries.append_hand_logs(make_delivery("1"), out, "march")
    profiles.publish_profiles(spark, out)
    update_and_verify("1", "march", n_hands=1)
    deliveries.append_hand_logs(make_delivery("2"), out, "april")
    update_and_verify("3", "may", n_hands=3)
    assert not BY_STAGE.at(spark, out).superseded()
    deliveries.merge_new_hands(make_delivery("1", "raises"), out, "corrections")
    update_and_verify("4", "june", n_hands=4)


def test_merge_deduplicates_by_completeness_then_recency_then_position(spark, out):
    def make_log_text(*hands: tuple) -> str:
        return "\n\n\n".join(
            hand(hand_id, *(f"ash: {verb}" for verb in verbs))
            for hand_id, *verbs in hands
        )

    existing_rows = [
        action(hand_id, "ash", action="stored")
        for hand_id in ("1", "1", "01", "01", "4")
    ]
    ACTION_LOG.at(spark, out).replace(table(spark, existing_rows, schemas.ACTION_LOG))
    older_log = make_log_text(("1", "full", "full"), ("2", "old"), ("4",))
    newer_log = make_log_text(("1", "cut"), ("2", "new"), ("2", "later"))
    merged_df = (
        deliveries.merge_new_hands(logs(spark, a=older_log, b=newer_log), out, "march")
        .read()
        .select("hand_id", "action")
    )
    assert_rows_equal(
        merged_df,
        [("1", "full"), ("01", "stored")] * 2 + [("2", "new"), ("4", "stored")],
    )


def test_jobs_raise_on_missing_action_log_or_schema_mismatch(spark, out):
    with pytest.raises(MissingInputError, match="action_log"):
        profiles.publish_profiles(spark, out)
    spark.range(1).write.parquet(f"{out}/action_log.parquet")
    with pytest.raises(SchemaError):
        profiles.publish_profiles(spark, out)
    with pytest.raises(SchemaError):
        deliveries.append_hand_logs(logs(spark, a=SIMPLE_HAND), out, "march")


def test_rerun_after_interruption_completes_all_three_tables(spark, raw, out):
    (raw / "a").write_text(f"{SIMPLE_HAND}\n\n\n{EDGE_CASE_HAND}")
    with stopping_before("by_stage"):
        profiles.logs_to_profiles(spark, raw, out)
    table_sizes = profiles.logs_to_profiles(spark, raw, out)
    assert_rows_equal(
        table_sizes,
        [("action_log", 31, 17), ("stages_reached", 9, 12), ("by_stage", 20, 15)],
    )
