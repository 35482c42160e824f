"""Tests for streaming ingestion of files that grow, shrink or are deleted, including restarts and table cleanup."""

import os
import shutil
import time
from dataclasses import replace
from pathlib import Path

from feltwork import schemas
from feltwork.operators.action_log import build_action_log
from feltwork.sources.catalog import ACTION_LOG, REJECTED_HANDS
from feltwork.streaming import logs
from feltwork.streaming.growing import TailingLogSource, idle_for
from feltwork.streaming.ledger import FileLedger, quarantine_table_spec
from feltwork.streaming.runner import watch_logs
from tests import builders
from tests.builders import hand
from tests.compare import assert_rows_equal
from tests.stops import delete_last_commit, stopping_before


def folds(*hand_ids: str) -> str:
    return "".join(hand(hand_id, "ash: folds") + "\n\n\n" for hand_id in hand_ids)


def append(file: Path, content: str | bytes) -> None:
    with file.open("ab") as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def read_hand_ids(spark, output_dir, spec=ACTION_LOG) -> str:
    return "".join(
        sorted(
            row.hand_id for row in spec.at(spark, output_dir).read_or_empty().collect()
        )
    )


def set_aside(spark, output_dir, spec=ACTION_LOG):
    return (
        quarantine_table_spec(spec.name)
        .at(spark, output_dir)
        .read_or_empty()
        .drop("noticed_at")
    )


def test_files_changed_after_listing_are_quarantined_and_requeued(spark, raw, out):
    source = watch_logs(spark, raw)
    size = len(folds("1"))

    def modify_then_read(listing):
        append(raw / "grown", folds("4"))
        (raw / "gone").unlink()
        return source.read(listing)

    for name, text in {
        "steady": folds("1"),
        "grown": folds("2"),
        "gone": folds("3"),
        "empty at first": "",
    }.items():
        append(raw / name, text)
    logs.ingest_stream(replace(source, read=modify_then_read), out).awaitTermination()
    quarantined = [
        ("grown", "grew", size, 2 * size, 0),
        ("gone", "vanished", size, None, 0),
    ]
    assert read_hand_ids(spark, out) == "1"
    assert_rows_equal(set_aside(spark, out), quarantined)

    append(raw / "steady", folds("5"))
    append(raw / "empty at first", folds("6"))
    for _ in range(2):
        logs.ingest_stream(source, out).awaitTermination()
    assert read_hand_ids(spark, out) == "1246"
    assert_rows_equal(
        set_aside(spark, out), [*quarantined, ("steady", "grew", size, 2 * size, size)]
    )
    assert not list(Path(out).glob("_checkpoints/*_reads/*"))


def test_replay_is_idempotent_when_source_files_change_or_are_deleted(spark, raw, out):
    def run_stream():
        logs.ingest_stream(watch_logs(spark, raw), out).awaitTermination()

    append(raw / "gone", folds("1") + "a note")
    append(raw / "grown", folds("2"))
    with stopping_before(ACTION_LOG.name):
        run_stream()
    (raw / "gone").unlink()
    run_stream()
    append(raw / "later", folds("3"))
    run_stream()
    delete_last_commit(out, ACTION_LOG.name)
    append(raw / "later", folds("4"))
    run_stream()
    assert (
        read_hand_ids(spark, out) == "123"
        and REJECTED_HANDS.read(spark, out).count() == 1
    )
    assert_rows_equal(
        set_aside(spark, out).select("path", "reason"), [("later", "grew")]
    )


def test_each_hand_is_written_in_the_round_that_completes_it(spark, raw, out):
    first = hand("1", "ash: folds")
    second = hand("2", "ash: calls $0.02", "birch: é")
    last = hand("3", "ash: bets")
    chunks = [
        f"{first}\r\n\r\n".encode(),
        b"\r",
        f"\na note\n\n\n{second}".encode()[:-1],
        f"é\n\r\r\n{last}\n\n".encode()[1:],
    ]
    for round_no, (chunk, expected_ids) in enumerate(
        zip(chunks, ["", "1", "1", "122"]), 1
    ):
        append(raw / "live", chunk)
        if round_no == 3:
            with stopping_before(f"{logs.FOLLOWED_LOG.name}_files"):
                logs.tail_log_files(spark, raw, out).awaitTermination()
        logs.tail_log_files(spark, raw, out).awaitTermination()
        assert read_hand_ids(spark, out, logs.FOLLOWED_LOG) == expected_ids
    for _ in range(2):
        logs.tail_log_files(spark, raw, out, closed=True).awaitTermination()
    tailed_df = logs.FOLLOWED_LOG.read(spark, out)
    full_log_df = builders.logs(spark, live=b"".join(chunks).decode())
    assert_rows_equal(
        tailed_df.select("hand_no", "row_no", "round_no"),
        [(0, 1, 2), (2, 1, 4), (2, 2, 4), (3, 1, 5)],
    )
    assert_rows_equal(
        tailed_df.select(*schemas.ACTION_LOG.names), build_action_log(full_log_df)
    )
    assert_rows_equal(
        REJECTED_HANDS.read(spark, out), [("live", 1, "no_hand_id", "a note")]
    )
    assert set_aside(spark, out, logs.FOLLOWED_LOG).isEmpty()


def test_deleted_truncated_or_rewritten_files_do_not_block_other_files(spark, raw, out):
    class ConcurrentAppendSource(TailingLogSource):
        def fetch(self, pending_files, known_files):
            append(raw / "busy", folds("5") + hand("6"))
            return super().fetch(pending_files, known_files)

    size = len(folds("1"))
    for name, hand_id in zip(["busy", "gone", "cut", "swapped"], "1234"):
        append(raw / name, folds(hand_id))
    logs.ingest_stream(
        ConcurrentAppendSource(spark, raw, closed=True), out
    ).awaitTermination()
    assert read_hand_ids(spark, out) == "12345"

    append(raw / "busy", "\nash: folds\n\n\n")
    (raw / "gone").unlink()
    (raw / "cut").write_text("Poker")
    (raw / "swapped").write_text(folds("8", "9"))
    for _ in range(2):
        logs.ingest_stream(TailingLogSource(spark, raw), out).awaitTermination()
    (raw / "gone").write_text(folds("2", "7"))
    logs.ingest_stream(TailingLogSource(spark, raw), out).awaitTermination()
    assert read_hand_ids(spark, out) == "1234567"
    failures = [
        ("gone", "vanished", None),
        ("cut", "shrank", 5),
        ("swapped", "rewritten", 2 * size),
    ]
    assert_rows_equal(
        set_aside(spark, out),
        [
            (name, reason, size, actual_size, size)
            for name, reason, actual_size in failures
        ],
    )
    review_df = FileLedger(
        TailingLogSource(spark, raw), out, ACTION_LOG.name
    ).review_set_aside()
    expected = [
        ("gone", 1, 2 * size, True),
        ("cut", 1, size, False),
        ("swapped", 1, size, False),
    ]
    assert_rows_equal(
        review_df.select("path", "n_times", "stored_bytes", "recovered"), expected
    )


def test_quarantine_review_distinguishes_recovered_from_unresolved_files(
    spark, raw, out
):
    def modify_then_read(listing):
        append(raw / "late", folds("4"))
        (raw / "gone").unlink()
        return source.read(listing)

    size = len(folds("1"))
    source = watch_logs(spark, raw)
    assert logs.review_set_aside(spark, out).isEmpty()
    for name, hand_id in zip(["late", "gone", "longer"], "123"):
        append(raw / name, folds(hand_id))
    logs.ingest_stream(replace(source, read=modify_then_read), out).awaitTermination()
    for hand_id in "56":
        append(raw / "longer", folds(hand_id))
        logs.ingest_stream(source, out).awaitTermination()
    review_df = logs.review_set_aside(spark, out)
    assert_rows_equal(
        review_df.filter("first_noticed < last_noticed").select("path"), [("longer",)]
    )
    assert_rows_equal(
        review_df.drop("first_noticed", "last_noticed"),
        [
            ("late", 1, "grew", 2 * size, 2 * size, True),
            ("gone", 1, "vanished", None, 0, False),
            ("longer", 2, "grew", 3 * size, size, False),
        ],
    )


def test_rotated_log_is_reread_once_and_hand_numbering_continues(spark, raw, out):
    def run_stream():
        logs.tail_log_files(spark, raw, out, rotating=True).awaitTermination()

    size = len(folds("1"))
    incomplete_hand = hand("0", "ash: folds")
    for name, text in {
        "emptied": folds("1", "2") + incomplete_hand,
        "outgrown": folds("3"),
        "grown": folds("4"),
    }.items():
        append(raw / name, text)
    run_stream()
    (raw / "emptied").write_text("")
    (raw / "outgrown").write_text(folds("5", "6"))
    append(raw / "grown", folds("7"))
    with stopping_before(f"{logs.FOLLOWED_LOG.name}_files"):
        run_stream()
    run_stream()
    append(raw / "emptied", folds("8"))
    append(raw / "outgrown", folds("9"))
    run_stream()

    ids_by_file = {"emptied": "128", "outgrown": "3569", "grown": "47"}
    expected = [
        (name, hand_no, hand_id)
        for name, ids in ids_by_file.items()
        for hand_no, hand_id in enumerate(ids)
    ]
    assert_rows_equal(
        logs.FOLLOWED_LOG.read(spark, out).select("path", "hand_no", "hand_id"),
        expected,
    )
    sizes_by_file = {
        "emptied": (2 * size + len(incomplete_hand), 0, 2 * size),
        "outgrown": (size, 2 * size, size),
    }
    assert_rows_equal(
        set_aside(spark, out, logs.FOLLOWED_LOG),
        [(name, "rotated", *sizes) for name, sizes in sizes_by_file.items()],
    )


def test_running_query_closes_idle_files(spark, raw, out):
    append(raw / "idle", hand("1", "ash: folds"))
    append(raw / "fresh", hand("2", "ash: folds"))
    query = logs.tail_log_files(spark, raw, out, idle_for(3600), "1 second")
    deadline = time.time() + 120
    try:
        os.utime(raw / "idle", (1, 1))
        while not logs.FOLLOWED_LOG.at(spark, out).exists() and time.time() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert read_hand_ids(spark, out, logs.FOLLOWED_LOG) == "1"


def test_consumed_ledger_entries_can_be_deleted(spark, raw, out):
    for hand_id in "12":
        append(raw / hand_id, folds(hand_id))
        logs.ingest_stream(watch_logs(spark, raw), out).awaitTermination()
        shutil.rmtree(f"{out}/_checkpoints/{ACTION_LOG.name}_ledger")
    assert read_hand_ids(spark, out) == "12"


def test_oversized_file_is_quarantined_once(spark, raw, out):
    append(raw / "log", folds("1"))
    append(raw / "sparse", "")
    os.truncate(raw / "sparse", 3 << 30)
    for _ in range(2):
        logs.tail_log_files(spark, raw, out).awaitTermination()
    assert read_hand_ids(spark, out, logs.FOLLOWED_LOG) == "1"
    assert_rows_equal(
        set_aside(spark, out, logs.FOLLOWED_LOG),
        [("sparse", "too_large", 3 << 30, 3 << 30, 0)],
    )


def test_closing_reads_only_files_with_unconsumed_bytes(spark, raw, out):
    class SpySource(TailingLogSource):
        def fetch(self, pending_files, known_files):
            fetched_paths.append(sorted(row.path for row in pending_files.collect()))
            return super().fetch(pending_files, known_files)

    fetched_paths = []
    append(raw / "done", folds("1"))
    append(raw / "open", folds("2") + hand("3", "ash: folds"))
    for closed in (False, True):
        logs.ingest_stream(SpySource(spark, raw, closed), out).awaitTermination()
    assert (
        fetched_paths == [["done", "open"], ["open"]]
        and read_hand_ids(spark, out) == "123"
    )
    append(raw / "done", hand("4", "ash: folds"))
    logs.ingest_stream(SpySource(spark, raw, closed=True), out).awaitTermination()
    assert read_hand_ids(spark, out) == "1234"
