"""Data quality checks, compaction and column profiling for the stored action log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    greatest,
    lit,
    shiftright,
    stack,
    when,
    xxhash64,
)

from feltwork import schemas
from feltwork.functions.poker import is_seated, is_win
from feltwork.functions.times import parse_header_time, utc_day

_VIOLATION_COUNT_COLUMNS = (
    "n_repeats",
    "n_broken_stages",
    "n_unseated",
    "n_negative",
    "n_double_seated",
)
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_stage_violations(actions: DataFrame) -> DataFrame:
    stage_key = ["hand_id", "stage"]
    seq_num = col("sequential_number")
    distinct_rows = actions.groupBy(*actions.columns).agg(count("*").alias("copies"))
    bucket_stats = distinct_rows.groupBy(*stage_key, shiftright(seq_num, 6)).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_distinct"),
        count_if(~is_seated()).alias("n_unseated"),
        count_if(col("chips") < 0).alias("n_negative"),
        count_if(is_win()).alias("n_wins"),
        F.min(seq_num).alias("lowest"),
        F.max(seq_num).alias("highest"),
        # A 64-bit bitmap per bucket counts distinct sequence numbers without needing a row for each.
        bit_count(
            bit_or(expr("shiftleft(1L, CAST(sequential_number & 63 AS INT))"))
        ).alias("n_numbers"),
    )
    distinct_count = F.sum("n_distinct")
    is_valid_sequence = (
        (F.min("lowest") == 1)
        & (F.max("highest") == distinct_count)
        & (F.sum("n_numbers") == distinct_count)
    )
    return bucket_stats.groupBy(*stage_key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_unseated", "n_negative", "n_wins")
        ),
        (F.sum("n_rows") - distinct_count).alias("n_repeats"),
        (~is_valid_sequence).cast("int").alias("n_broken_stages"),
    )


def audit_action_log(actions: DataFrame) -> DataFrame:
    """Return the hand ids whose rows would distort player statistics, with a count for each violation type.

    Checks for duplicate rows, conflicting headers, stages not numbered 1 to n, unseated players, negative stacks,
    players in multiple seats and a missing winner. Only aggregations are used, so it scales to hands of any size.
    """
    actions = schemas.enforce_schema(actions, schemas.ACTION_LOG, "the action log")
    headers = (
        actions.select(*schemas.HEADER.names)
        .distinct()
        .select("hand_id", lit(1).alias("n_headers"))
    )
    seat_hash = xxhash64("seat")
    has_multiple_seats = (
        (F.min(seat_hash) != F.max(seat_hash)).cast("int").alias("n_double_seated")
    )
    players = (
        actions.filter(is_seated()).groupBy("hand_id", "player").agg(has_multiple_seats)
    )
    count_cols = ("n_rows", "n_repeats", "n_headers", *_VIOLATION_COUNT_COLUMNS[1:])
    hands = (
        _union_all(
            _count_stage_violations(actions),
            headers,
            players.filter(col("n_double_seated") > 0),
        )
        .groupBy("hand_id")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.sum("n_wins").alias("n_wins"),
        )
    )
    audit_results = hands.select(
        "hand_id", *count_cols, (col("n_wins") > 0).alias("has_winner")
    )
    return audit_results.filter(
        (col("n_headers") > 1)
        | ~col("has_winner")
        | (greatest(*_VIOLATION_COUNT_COLUMNS) > 0)
    )


def with_play_time(actions: DataFrame) -> DataFrame:
    """Add ``played_at``, the parsed header timestamp, and its UTC ``day``. Both are null if there is no timestamp."""
    return actions.withColumn("played_at", parse_header_time("date_time")).withColumn(
        "day", utc_day("played_at")
    )


def compact_rows(actions: DataFrame) -> DataFrame:
    """Deduplicate rows, add ``played_at`` and ``day``, and rebalance so each day writes a few evenly sized files."""
    return with_play_time(actions.select(*schemas.ACTION_LOG.names).distinct()).hint(
        "rebalance", "day"
    )


def compaction_report(actions: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report daily row counts before and after compaction, with the hand count and time range of the output."""
    before = (
        with_play_time(actions)
        .groupBy(col("day").alias("day_in"))
        .agg(count("*").alias("rows_in"))
    )
    after = compacted.groupBy("day").agg(
        count("*").alias("rows_out"),
        count_distinct("hand_id").alias("n_hands"),
        F.min("played_at").alias("first_at"),
        F.max("played_at").alias("last_at"),
    )
    joined = before.join(after, col("day_in").eqNullSafe(col("day")))
    return joined.select("day", "rows_in", "rows_out", "n_hands", "first_at", "last_at")


def _encode_cell(column_no: int, column_name: str, dtype: str) -> list[Column]:
    """Encode a value as ``(column_no, text, whole, real)``. Numbers get an empty ``text``, and integers stay exact."""
    value, null = col(column_name), lit(None)
    text_value = value if dtype == "string" else when(value.isNotNull(), "")
    int_value = value if dtype in _INTEGER_TYPES else null
    float_value = null if dtype in ("string", *_INTEGER_TYPES) else value
    return [
        lit(column_no),
        text_value,
        int_value.cast("bigint"),
        float_value.cast("double"),
    ]


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one scan, deriving every metric from per-column value counts."""
    num_columns = len(df.columns)
    column_no = col("column_no")
    fields = (
        field
        for position, name_and_dtype in enumerate(df.dtypes, 1)
        for field in _encode_cell(position, *name_and_dtype)
    )
    unpivoted = df.select(
        stack(lit(num_columns), *fields).alias("column_no", "text", "whole", "real")
    )
    value_counts = unpivoted.groupBy(column_no, "text").agg(
        count("*").alias("n"),
        F.sum("whole").alias("whole"),
        F.sum("real").alias("real"),
    )
    # Add a placeholder row per column so that the columns of an empty table are still profiled.
    all_columns = df.sparkSession.range(1, num_columns + 1, 1, 1).select(
        col("id").cast("int").alias("column_no")
    )
    is_string = element_at(
        lit([dtype == "string" for _, dtype in df.dtypes]), column_no
    )
    metrics = {
        "n_rows": coalesce(F.sum("n"), lit(0)),
        "n_null": coalesce(F.sum(when(col("text").isNull(), col("n"))), lit(0)),
        "n_distinct": when(is_string, count("text")),
        "total": when(
            ~is_string, coalesce(F.sum("whole").cast("double"), F.sum("real"), lit(0.0))
        ),
    }
    column_stats = (
        _union_all(value_counts, all_columns)
        .groupBy(column_no)
        .agg(*(metrics[key].alias(key) for key in metrics))
    )
    column_name = element_at(lit(df.columns), column_no).alias("column_name")
    return column_stats.select(
        lit(name).alias("name"), column_name, column_no, *metrics
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts per table and column, plus the exact distinct count of strings or sum of numbers."""
    return _union_all(*(_profile_table(name, df) for name, df in tables.items()))
