"""Listing, reading and exporting through Hadoop: mount tables, pages, large files and failures."""

import random
import re
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from feltwork.operators.hands import split_hands
from feltwork.plans import ingest, profiles
from feltwork.session import setting
from feltwork.sources import folders, listing, paths
from feltwork.sources.catalog import ACTION_LOG
from feltwork.sources.exports import (
    SUPERSEDED_DIR,
    export_parquet,
    export_parquet_tables,
)
from feltwork.sources.scans import FolderReader, FileChangePolicy
from feltwork.streaming.logs import ingest_stream
from feltwork.streaming.runner import watch_logs
from tests.builders import SIMPLE_HAND, hand
from tests.compare import assert_rows_equal
from tests.jobs import counting_bytes

HAND_HEADER_PREFIX = "PokerStars Hand #"


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """The test's folder under an address that only Hadoop can open."""
    table = re.sub("[^a-z0-9]", "", tmp_path.name)
    with setting(spark, f"fs.viewfs.mounttable.{table}.link./data", tmp_path.as_uri()):
        yield f"viewfs://{table}/data"


def test_folder_jobs_work_on_a_path_that_only_hadoop_can_open(
    spark, tmp_path, raw, mounted
):
    texts = {
        name: hand(str(n), "ash: folds")
        for n, name in enumerate(["a", "_b.png", ".c", "12:00 [é].png"])
    }
    for name, text in {**texts, "empty": ""}.items():
        (raw / name).write_text(text)
    logs = f"{mounted}/{raw.name}"
    tables = f"{mounted}/tables"
    assert_rows_equal(
        folders.read_log_pieces(spark, logs, 100).select("path", "text"),
        [*texts.items(), ("empty", "")],
    )
    pictures = [
        (name, text.encode()) for name, text in texts.items() if name.endswith(".png")
    ]
    assert_rows_equal(folders.read_screenshots(spark, logs), pictures)
    profiles.logs_to_profiles(spark, logs, tables)
    assert not ingest.refresh_history(spark, logs, tables)
    for _ in range(2):
        profiles.export_plain_tables(spark, tables, f"{mounted}/plain")
    assert sorted(
        pq.read_table(tmp_path / "plain" / "historia.parquet")["hand_id"].to_pylist()
    ) == list("0123")
    ingest_stream(watch_logs(spark, logs), f"{mounted}/live").awaitTermination()
    assert_rows_equal(
        ACTION_LOG.read(spark, f"{mounted}/live"), ACTION_LOG.read(spark, tables)
    )


@pytest.mark.parametrize(
    "read", [folders.read_hand_logs, folders.read_log_pieces, folders.read_screenshots]
)
def test_files_are_read_by_a_binary_scan_without_python_or_a_shuffle(spark, raw, read):
    for name in ("12:00.png", "_hidden.png"):
        (raw / name).write_text("x")
    plan = read(spark, raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan binaryFile") == 2 and not re.search(
        "Python|Arrow|Pandas| Exchange", plan
    )


def test_a_folder_is_listed_and_read_a_page_at_a_time(spark, raw):
    texts = {f"{'_' * (n % 2)}{n}": "x" * n for n in range(8)}
    for name, text in texts.items():
        (raw / name).write_text(text)
    whole_files = mock.patch.object(
        FolderReader, "whole_files", autospec=True, side_effect=FolderReader.whole_files
    )
    with mock.patch.multiple(
        listing, PAGE_FILES=3, _FILES_PER_CALL=2
    ), whole_files as reads:
        files = folders.fetch_log_pieces(folders.list_log_files(spark, raw), raw)
    assert [len(call.args[1]) for call in reads.mock_calls] == [3, 3, 2]
    assert_rows_equal(files.select("path", "text"), texts.items())


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1 << 30])
def test_each_byte_of_a_log_is_fetched_once(spark, raw, piece_bytes):
    size = (raw / "large.gz").write_text("\r\n\r\n\r\n".join([SIMPLE_HAND] * 10_000))
    with counting_bytes(spark) as read:
        pieces = (
            folders.read_log_pieces(spark, raw, piece_bytes)
            .select(F.length("text"), "first_hand_no")
            .collect()
        )
    assert size <= read[0] < 1.25 * size
    assert sum(length for length, _ in pieces) == size and len(set(pieces)) == -(
        -size // piece_bytes
    )


@pytest.mark.parametrize("piece_bytes", [1, 25])
def test_pieces_add_up_to_their_file_and_keep_its_hands(spark, raw, piece_bytes):
    chance = random.Random(piece_bytes)
    mark = "\N{BYTE ORDER MARK}"
    parts = [HAND_HEADER_PREFIX] * 3 + [
        "\n\n\n",
        "\r\n\r\n\r\n",
        "\r\r\r",
        "\r\n",
        "\n",
        " ",
        "é",
        "P",
    ]
    texts = [
        mark * (n % 2) + "".join(chance.choices(parts, k=n // 3)) for n in range(36)
    ]
    texts += [
        HAND_HEADER_PREFIX,
        mark + HAND_HEADER_PREFIX,
        f"{mark}\n\n\n{HAND_HEADER_PREFIX}1\n\n\n{HAND_HEADER_PREFIX}2{HAND_HEADER_PREFIX}3\n\n\n{HAND_HEADER_PREFIX}",
    ]
    for number, text in enumerate(texts):
        (raw / str(number)).write_bytes(text.encode())
    pieces = folders.read_log_pieces(spark, raw, piece_bytes)
    sizes = pieces.groupBy("path").agg(F.sum(octet_length("text")))
    assert_rows_equal(
        sizes, [(str(number), len(text.encode())) for number, text in enumerate(texts)]
    )
    hands = (
        [piece.strip() for piece in re.sub("\r\n?", "\n", text).split("\n\n\n")]
        for text in texts
    )
    expected = [
        (str(number), *one)
        for number, own in enumerate(hands)
        for one in enumerate(filter(None, own))
    ]
    assert_rows_equal(
        split_hands(pieces).select("path", "hand_no", "hand_text"), expected
    )


@pytest.mark.parametrize("piece_bytes", [100, 10_000])
def test_files_that_are_no_longer_as_listed_can_be_skipped(spark, raw, piece_bytes):
    for name in ("kept", "grown", "gone", "_gone", "emptied"):
        (raw / name).write_text(hand("1"))
    listed = folders.list_log_files(spark, raw)
    (raw / "grown").write_text(hand("1", "ash: folds"))
    (raw / "emptied").write_text("")
    for name in ("gone", "_gone"):
        (raw / name).unlink()
    skipping = folders.fetch_log_pieces(listed, raw, piece_bytes, FileChangePolicy.SKIP)
    assert_rows_equal(skipping.select("path", "text"), [("kept", hand("1"))])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        folders.fetch_log_pieces(listed, raw, piece_bytes)


def ids(folder) -> list[int]:
    return sorted(pq.read_table(folder)["id"].to_pylist())


def test_a_failed_task_leaves_every_earlier_export_as_it_was(spark, tmp_path):
    one = tmp_path / "one.parquet"
    other = tmp_path / "other.parquet"
    export_parquet_tables(spark, {str(one): spark.range(2), str(other): spark.range(3)})
    failing = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        export_parquet_tables(spark, {str(one): spark.range(9), str(other): failing})
    assert (ids(one), ids(other)) == ([0, 1], [0, 1, 2])
    assert all(file.suffix == ".parquet" for file in other.iterdir())


def test_an_export_is_swapped_in_whole_and_the_one_before_is_kept(spark, tmp_path):
    folder = tmp_path / "ids.parquet"
    move = paths.move
    export_parquet(spark.range(2), str(folder))

    def refusing_drafts(session, path, target):
        if "_draft" in path:
            raise OSError("refused on purpose")
        move(session, path, target)

    with mock.patch.object(paths, "move", refusing_drafts), pytest.raises(
        OSError, match="refused on purpose"
    ):
        export_parquet(spark.range(3), str(folder))
    assert ids(folder) == [0, 1]
    export_parquet(spark.range(4), str(folder))
    assert ids(folder) == [0, 1, 2, 3] and [
        ids(kept) for kept in tmp_path.glob(f"{SUPERSEDED_DIR}/*/*")
    ] == [[0, 1]]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        SUPERSEDED_DIR,
        "ids.parquet",
    ]


@pytest.mark.parametrize("refused", range(5))
def test_whichever_rename_fails_all_folders_get_their_earlier_exports_back(
    spark, tmp_path, refused
):
    one, new, other = (tmp_path / f"{name}.parquet" for name in ("one", "new", "other"))
    export_parquet_tables(spark, {str(one): spark.range(1), str(other): spark.range(2)})
    outcomes = [
        *[mock.DEFAULT] * refused,
        OSError("refused on purpose"),
        *[mock.DEFAULT] * refused,
    ]
    with mock.patch.object(
        paths, "move", wraps=paths.move, side_effect=outcomes
    ), pytest.raises(OSError):
        export_parquet_tables(
            spark, {str(folder): spark.range(9) for folder in (one, new, other)}
        )
    assert (ids(one), new.exists(), ids(other)) == ([0], False, [0, 1]) and not list(
        tmp_path.glob("_draft*")
    )


def test_tasks_that_die_after_writing_files_and_run_again_double_no_row(tmp_path):
    folder = tmp_path / "ids.parquet"
    command = [sys.executable, "-m", "tests.retried_export", str(folder)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert ids(folder) == list(range(1000)) and set(
        pq.read_table(folder)["attempt"].to_pylist()
    ) == {1}


def test_names_that_look_like_patterns_do_not_multiply_the_list_of_files(spark, raw):
    names = ["plain", "a [1]", "b {2}", "c*", "d?", "e\\f"]
    for name in names:
        (raw / name).write_text(name)
    files = folders.read_hand_logs(spark, raw)
    scanned = re.findall(
        r"FileIndex\((\d+) paths\)",
        files._jdf.queryExecution().executedPlan().toString(),
    )
    assert sum(map(int, scanned)) == len(names)
    assert_rows_equal(files.select("path", "text"), zip(names, names))


def test_a_vanished_file_costs_no_call_to_the_jvm_for_each_of_the_others(spark, raw):
    names = [f"log {number}:é%20" for number in range(3000)]
    for name in names:
        (raw / name).write_text("x")
    page = list(listing.walk(spark, raw))
    client = spark.sparkContext._gateway._gateway_client
    (raw / names.pop()).unlink()
    with mock.patch.object(client, "send_command", wraps=client.send_command) as sent:
        files = FolderReader(spark, raw, FileChangePolicy.SKIP).whole_files(page)
    assert sum(call.args[0].startswith("c\n") for call in sent.mock_calls) < len(names)
    assert sorted(row.path for row in files.collect()) == sorted(names)
