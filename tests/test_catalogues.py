"""Tests for header validation, duplicate hands and file manifests, with manually computed results on synthetic hands."""

from feltwork import schemas
from feltwork.operators.hands import (
    parse_accepted_hands,
    parse_and_validate_hands,
    duplicate_hands,
)
from feltwork.operators.manifest import (
    describe_files,
    find_new_files,
    reconcile_manifest,
)
from tests.builders import at, hand, logs, table
from tests.compare import assert_rows_equal


def files(spark, *entries):
    rows = [
        {"path": path, "length": length, "modified": at(seconds)}
        for path, length, seconds in entries
    ]
    return table(spark, rows, schemas.LOG_MANIFEST)


def test_header_validation_reports_first_error_and_keeps_other_fields(spark):
    valid_hand = hand("007")
    texts = {
        "whole": valid_hand,
        "no such day": hand("8", time="2024/02/30 12:00:00"),
        "no id": valid_hand.replace("#007", "007"),
        "round stakes": valid_hand.replace("$0.01/$0.02", "$1/$2").replace(
            "Seat #1 is the button", ""
        ),
        "one line": valid_hand.splitlines()[0],
        "no button": valid_hand.replace("Seat #1 is the button", ""),
    }
    assert_rows_equal(
        parse_and_validate_hands(logs(spark, **texts)).select(
            "path", "hand_id", "stakes_bb", "table_name", "error"
        ),
        [
            ("whole", "007", "0.02", "Plain", None),
            ("no such day", "8", "0.02", "Plain", None),
            ("no id", None, "0.02", "Plain", "no_hand_id"),
            ("round stakes", "007", None, "Plain", "no_stakes"),
            ("one line", "007", "0.02", None, "no_table"),
            ("no button", "007", "0.02", "Plain", "no_button"),
        ],
    )


def test_duplicates_match_on_raw_id_and_ignore_line_endings_and_rejected_hands(spark):
    exports = [
        ("a", 9, [hand("1"), hand("1"), hand("01"), hand("3")]),
        ("b", 5, [hand("1").replace("\n", "\r\n"), hand("3").splitlines()[0]]),
        ("c", 5, [hand("1", "ash: folds"), hand("2"), hand("2")]),
    ]
    rows = [
        {"path": path, "modified": at(seconds), "text": "\n\n\n".join(hands)}
        for path, seconds, hands in exports
    ]
    duplicates_df = duplicate_hands(
        parse_accepted_hands(table(spark, rows, schemas.HAND_LOGS))
    )
    assert_rows_equal(duplicates_df, [("1", 4, 3, 2, "b"), ("2", 2, 1, 1, "c")])


def test_file_length_is_measured_in_bytes(spark):
    assert_rows_equal(
        describe_files(logs(spark, accent="é€", empty="")).drop("modified"),
        [("accent", 5), ("empty", 0)],
    )


def test_files_are_compared_by_exact_path_length_and_mtime_in_whole_seconds(spark):
    listing_df = files(
        spark,
        ("same", 1, 5.9),
        ("later", 1, 6),
        ("longer", 2, 5),
        ("unmeasured", 1, 5),
        ("Case", 1, 5),
    )
    manifest_df = files(
        spark,
        ("same", 1, 5.1),
        ("later", 1, 5.9),
        ("longer", 1, 5),
        ("unmeasured", None, 5),
        ("case", 1, 5),
    )
    changed = [(path, "changed") for path in ("later", "longer", "unmeasured")]
    assert_rows_equal(
        reconcile_manifest(listing_df, manifest_df).select("path", "status"),
        [("same", "unchanged"), *changed, ("Case", "new"), ("case", "removed")],
    )
    assert_rows_equal(
        find_new_files(listing_df, manifest_df).select("path"), [("Case",)]
    )
