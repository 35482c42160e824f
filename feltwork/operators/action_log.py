"""Build the action log: one typed row per action or showdown collection, with position, pot and stack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from feltwork import schemas
from feltwork.functions.money import (
    overflow_as_double,
    exact_difference,
    to_exact_decimal,
)
from feltwork.operators import lines
from feltwork.operators.hands import parse_accepted_hands
from feltwork.operators.lines import HAND_KEY, running_hand_window
from feltwork.operators.ranking import first_per_key
from feltwork.sources.tables import empty_table

# Entry kinds, in the order they are applied when one line produces several entries.
_ROSTER, _ACTION, _COLLECTION = range(3)
_ENTRY_ORDER = ("line_no", "kind")


def _is_kind(kind: int) -> Column:
    return col("kind") == kind


def _amount_sums(window: WindowSpec) -> tuple[Column, Column]:
    """Return the window sums of the exact decimal amounts and of the amounts that overflow the decimal type."""
    return tuple(
        coalesce(F.sum(name).over(window), lit(0)) for name in ("amount", "huge_amount")
    )


def log_entries(hands: DataFrame) -> DataFrame:
    """Explode accepted hands into one entry per roster line, action and showdown collection.

    One line can produce both an action and a collection. Each entry has a ``name`` and a ``text``, which holds the
    stack, the action or the collected amount. The header fields are packed into a single ``header`` struct because
    every sort and window copies each column separately.
    """
    packed_hands = lines.repartition_hands(
        hands.withColumn("header", struct(*schemas.HEADER.names))
    )
    staged_lines = lines.assign_stage(
        lines.explode_lines(packed_hands).filter(lines.is_candidate_line())
    )

    def make_entry(name: Column, text_col: str) -> Column:
        return struct(name.alias("name"), col(text_col).alias("text"))

    candidates = array(
        make_entry(col("occupant"), "stack"),
        make_entry(col("actor"), "action"),
        make_entry(when(lines.in_showdown(), col("collector")), "figure"),
    )
    entries = lines.extract_play_fields(
        lines.extract_roster_fields(staged_lines)
    ).select("*", posexplode(candidates).alias("kind", "entry"))
    return entries.filter(col("entry.name").isNotNull()).select(
        *HAND_KEY,
        *_ENTRY_ORDER,
        "path",
        "hand_no",
        "header",
        "stage",
        "n_flops",
        "n_stages",
        "entry.*",
        col("seat_number").try_cast("bigint").alias("seat_number"),
        to_exact_decimal(lines.extract_amount_text(col("entry.text"))).alias("amount"),
        overflow_as_double(lines.extract_amount_text(col("entry.text"))).alias(
            "huge_amount"
        ),
    )


def number_actions(entries: DataFrame) -> DataFrame:
    """Add ``row_no`` within the hand and ``sequential_number``, which resets at every marker except the hole cards."""
    row_count = count_if(~_is_kind(_ROSTER))
    return entries.withColumns(
        {
            "sequential_number": row_count.over(
                running_hand_window("n_flops", "n_stages", order=_ENTRY_ORDER)
            ),
            "row_no": row_count.over(
                running_hand_window(order=("n_flops", "n_stages", *_ENTRY_ORDER))
            ).cast("int"),
        }
    )


def running_pot(entries: DataFrame) -> DataFrame:
    """Add ``pot``, the running total of all amounts, including unseated players'. It resets only at the flop."""
    paid, overflow = _amount_sums(
        running_hand_window("n_flops", order=("n_stages", *_ENTRY_ORDER))
    )
    return entries.withColumn("pot", paid.cast("double") + overflow)


def attach_roster(entries: DataFrame) -> DataFrame:
    """Forward-fill ``seat_number``, ``stack`` and ``roster_line_no`` from the roster entries, then drop those entries.

    The values come from the player's most recent roster line, and are null if there is none.
    """

    def forward_fill(name: str) -> Column:
        return last(when(_is_kind(_ROSTER), col(name)), ignorenulls=True).over(
            running_hand_window("name", order=_ENTRY_ORDER)
        )

    roster_cols = {
        "seat_number": forward_fill("seat_number"),
        "stack": forward_fill("text"),
        "roster_line_no": forward_fill("line_no"),
    }
    return entries.withColumns(roster_cols).filter(~_is_kind(_ROSTER))


def running_stack(entries: DataFrame) -> DataFrame:
    """Add ``chips``, the starting stack minus the player's cumulative amounts. It is never clamped or credited."""
    stack, (spent, overflow) = col("stack"), _amount_sums(
        running_hand_window("roster_line_no", order=_ENTRY_ORDER)
    )
    return entries.withColumns(
        {
            "chips_inicial": stack.cast("double"),
            "chips": exact_difference(stack, spent) - overflow,
        }
    )


def sourced_log(hands: DataFrame) -> DataFrame:
    """Build the action log for accepted hands, with leading lineage columns ``path``, ``hand_no`` and ``row_no``."""
    entries = running_pot(
        number_actions(running_stack(attach_roster(log_entries(hands))))
    )
    name, text = col("name"), col("text")
    output_cols = {
        "player": when(_is_kind(_ACTION) | col("chips_inicial").isNotNull(), name),
        "hand": lit(None).cast("string"),
        "action": when(_is_kind(_ACTION), text),
        "winner": when(_is_kind(_COLLECTION), name),
        "chips_won": when(_is_kind(_COLLECTION), text).cast("double"),
    }
    return (
        lines.with_seat_position(entries.select("*", "header.*"))
        .withColumns(output_cols)
        .select(*schemas.SOURCED_LOG.names)
    )


def build_action_log(logs: DataFrame) -> DataFrame:
    """Parse ``(path, text)`` log files into the 17-column action log, with one scan, one shuffle and no Python UDFs."""
    return sourced_log(parse_accepted_hands(logs)).select(*schemas.ACTION_LOG.names)


def union_action_logs(spark: SparkSession, *logs: DataFrame) -> DataFrame:
    """Validate each log against the action log schema and union them, keeping duplicates."""
    validated_logs = (
        schemas.enforce_schema(log, schemas.ACTION_LOG, f"action log {index}")
        for index, log in enumerate(logs, 1)
    )
    return reduce(
        DataFrame.unionByName, validated_logs, empty_table(spark, schemas.ACTION_LOG)
    )


def keep_most_complete_copies(hands: DataFrame) -> DataFrame:
    """Deduplicate accepted hands by ``hand_id``, keeping the copy that produces the most action log rows.

    Copies that produce no rows are dropped. Ties are broken by latest ``modified``, then by ``path`` and ``hand_no``.
    """
    entries = log_entries(hands).filter(~_is_kind(_ROSTER))
    row_counts = (
        entries.groupBy(*HAND_KEY, "path", "hand_no")
        .agg(count("*").alias("n_rows"))
        .drop(*HAND_KEY)
    )
    order = [desc("n_rows"), desc("modified"), "path", "hand_no"]
    return first_per_key(
        hands.join(row_counts, ["path", "hand_no"]), ["hand_id"], order
    ).drop("n_rows")
