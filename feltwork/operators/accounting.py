"""Full money accounting from the raw log lines, since the action log's simplified amounts are not sufficient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    regexp_extract,
    struct,
    when,
)

from feltwork.functions import log_format
from feltwork.functions.money import (
    round_to_cents,
    exceeds_cents_precision,
    try_round_to_cents,
)
from feltwork.functions.poker import is_on_street
from feltwork.functions.text import regexp_extract_or_null
from feltwork.operators.hands import deduplicate_hands
from feltwork.operators.lines import (
    HAND_KEY,
    LINE_ID,
    in_showdown,
    extract_play_fields,
    extract_roster_fields,
    explode_staged_lines,
)


def _sum_cents(amount: Column) -> Column:
    return round_to_cents(coalesce(F.sum(amount), lit(0)))


def reconcile_pots(lines: DataFrame) -> DataFrame:
    """Check, for each copy of a hand, that the summary's pot minus the rake equals the amount collected at showdown.

    ``gap`` is the difference, and ``status`` is no_summary, balanced, no_winner or unbalanced. The status is too_large
    if an amount or a sum exceeds 16 digits, in which case that amount and the gap are null.
    """
    is_total = (col("stage") == "summary") & col("line").rlike(log_format.POT_SUMMARY)
    # Keep the first line so that hands with neither a total nor a showdown still appear in the output.
    relevant_lines = lines.filter((col("line_no") == 0) | is_total | in_showdown())
    parsed_lines = extract_play_fields(relevant_lines).withColumn(
        "total_line_no", when(is_total, col("line_no"))
    )

    def extract_summary_amount(group: int) -> Column:
        amount = regexp_extract("line", log_format.POT_SUMMARY, group)
        return min_by(when(col("total_line_no").isNotNull(), amount), "total_line_no")

    hands = parsed_lines.groupBy(*HAND_KEY, "path", "hand_no", "hand_id").agg(
        try_round_to_cents(extract_summary_amount(1)).alias("total_pot"),
        try_round_to_cents(extract_summary_amount(2)).alias("rake"),
        F.sum(when(in_showdown(), try_round_to_cents(col("figure")))).alias("paid_out"),
        bool_or(in_showdown() & exceeds_cents_precision(col("figure"))).alias(
            "oversized"
        ),
        count("total_line_no").alias("n_totals"),
    )
    collected = when(
        ~col("oversized"), try_round_to_cents(coalesce("paid_out", lit(0)))
    )
    gap = try_round_to_cents(col("total_pot") - col("rake") - collected)
    status = (
        when(collected.isNotNull() & (col("n_totals") == 0), "no_summary")
        .when(gap.isNull(), "too_large")
        .when(gap == 0, "balanced")
        .when(col("paid_out").isNull(), "no_winner")
        .otherwise("unbalanced")
    )
    reconciled = hands.withColumns(
        {"collected": collected, "gap": gap, "status": status}
    )
    return reconciled.drop(*HAND_KEY, "paid_out", "oversized", "n_totals")


def money_entries() -> Column:
    """Return a line's candidate ``(kind, player, figure)`` entries: one for a seat and one per transaction type.

    ``figure`` is the raw amount text, and is null for entries that do not apply. For a seat it is the stack.
    """

    def make_entry(kind: str, player: Column, amount: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), player.alias("player"), amount.alias("figure")
        )

    line = col("line")
    action = col("action")
    actor = col("actor")
    bet_action = when(is_on_street() & action.contains("$"), action)
    refund_line = when(line.startswith("Uncalled"), line)
    return array(
        make_entry(
            "seat", col("occupant"), when(col("occupant").isNotNull(), col("stack"))
        ),
        make_entry(
            "wager", actor, regexp_extract_or_null(bet_action, log_format.WAGER)
        ),
        make_entry(
            "raise", actor, regexp_extract_or_null(bet_action, log_format.RAISE_TO)
        ),
        make_entry(
            "returned",
            regexp_extract_or_null(refund_line, log_format.RETURNED_BET, 2),
            regexp_extract_or_null(refund_line, log_format.RETURNED_BET),
        ),
        make_entry(
            "collected",
            col("collector"),
            when(col("stage") != "summary", col("figure")),
        ),
    )


def _ledger(lines: DataFrame) -> DataFrame:
    ledger = extract_play_fields(extract_roster_fields(lines)).select(
        *HAND_KEY, *LINE_ID, "stage", inline(money_entries())
    )
    return ledger.filter(col("figure").isNotNull())


def convert_to_cents(entries: DataFrame, ignored_kind: str, strict: bool) -> DataFrame:
    """Round each entry's ``figure`` to cents, setting it to null for entries of ``ignored_kind``.

    A hand with an oversized amount is dropped entirely to avoid partial totals. If ``strict``, it fails the job.
    """
    amount = when(col("kind") != ignored_kind, col("figure"))
    if strict:
        return entries.withColumn("figure", round_to_cents(amount))
    flagged = entries.withColumn(
        "spoilt",
        bool_or(exceeds_cents_precision(amount)).over(Window.partitionBy(*HAND_KEY)),
    )
    return (
        flagged.filter(~col("spoilt"))
        .withColumn("figure", try_round_to_cents(amount))
        .drop("spoilt")
    )


def audit_amounts(hands: DataFrame) -> DataFrame:
    """Report whether each deduplicated hand with any amounts is included in the accounting, and if not, why.

    ``n_figures`` counts its stacks, wagers, raises, returned bets and collections, of which ``n_oversized`` exceed
    16 digits. ``oversized_line_no`` is the line of the first oversized amount, and ``largest`` is the largest valid one.
    ``in_results`` and ``in_replay`` indicate whether ``true_net_results`` and ``replay_decisions`` include the hand.
    """
    kind = col("kind")
    is_oversized = exceeds_cents_precision(col("figure"))
    entries_by_hand = _ledger(explode_staged_lines(deduplicate_hands(hands))).groupBy(
        *HAND_KEY, "path", "hand_no", "hand_id"
    )
    audited = entries_by_hand.agg(
        count("*").alias("n_figures"),
        F.max(try_round_to_cents(col("figure"))).alias("largest"),
        count_if(is_oversized).alias("n_oversized"),
        F.min(when(is_oversized, col("line_no"))).alias("oversized_line_no"),
        bool_and(~is_oversized | (kind == "seat")).alias("in_results"),
        bool_and(~is_oversized | (kind == "collected")).alias("in_replay"),
    )
    return audited.drop(*HAND_KEY)


def true_net_results(hands: DataFrame, strict: bool = False) -> DataFrame:
    """Compute each player's actual net profit over the deduplicated hands in which they are seated.

    Unlike the profiles, this counts whole-dollar wagers, the full size of a raise, returned bets and every side pot.
    A hand with a transaction of over 16 digits is excluded (see ``audit_amounts``), or fails the job if ``strict``.
    """
    kind, amount = col("kind"), col("figure")
    ledger = convert_to_cents(
        _ledger(explode_staged_lines(deduplicate_hands(hands))), "seat", strict
    )
    # A raise gives the player's total for the street, so only their last raise and the wagers after it count.
    street_window = Window.partitionBy(*HAND_KEY, "player", "stage")
    last_raise_line_no = coalesce(
        F.max(when(kind == "raise", col("line_no"))).over(street_window), lit(0)
    )
    per_hand = (
        ledger.withColumn(
            "stands",
            kind.isin("wager", "raise") & (col("line_no") >= last_raise_line_no),
        )
        .groupBy(*HAND_KEY, "player")
        .agg(
            bool_or(kind == "seat").alias("seated"),
            F.sum(when(col("stands"), amount)).alias("paid"),
            F.sum(when(kind == "returned", amount)).alias("returned"),
            F.sum(when(kind == "collected", amount)).alias("collected"),
        )
    )
    sums = (
        _sum_cents(col(name)).alias(name) for name in ("paid", "returned", "collected")
    )
    totals = (
        per_hand.filter("seated")
        .groupBy("player")
        .agg(count("*").alias("n_hands"), *sums)
    )
    return totals.withColumn(
        "net", round_to_cents(col("collected") + col("returned") - col("paid"))
    )
