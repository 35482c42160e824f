"""Reconstruct the table state before each move: pot, stack, amount to call and cards. No window spans multiple hands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    first,
    greatest,
    inline,
    last,
    least,
    lit,
    nullif,
    regexp_extract_all,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from feltwork.functions import log_format
from feltwork.functions.money import round_to_cents
from feltwork.functions.poker import STREETS, ACTION_VERBS, is_on_street
from feltwork.operators.accounting import convert_to_cents, money_entries
from feltwork.operators.hands import deduplicate_hands
from feltwork.operators.lines import (
    HAND_KEY,
    TARGET_PARTITION_BYTES,
    with_hand_key,
    is_candidate_line,
    extract_play_fields,
    extract_roster_fields,
    with_seat_position,
    explode_staged_lines,
)
from feltwork.operators.sizing import shuffles_by_size
from feltwork.sources.scratch import materialize

_MOVE_COLUMNS = ("hand_id", "line_no", "stage", "player", "verb")


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def _hand_window(*partition_cols: str, end: int = -1) -> WindowSpec:
    """Return a window partitioned by hand and ``partition_cols``. By default, its frame covers all preceding lines."""
    return (
        Window.partitionBy(*HAND_KEY, *partition_cols)
        .orderBy("line_no")
        .rangeBetween(Window.unboundedPreceding, end)
    )


def _blank_non_event_lines(hands: DataFrame) -> DataFrame:
    """Blank out lines that produce no event, such as the header and summary, preserving line numbers."""

    def keep_if_event(line: Column, line_no: Column) -> Column:
        is_play_line = (line_no >= log_format.HEADER_LINES) & is_candidate_line(line)
        return when(
            is_play_line
            | line.startswith("Uncalled")
            | line.startswith(log_format.DEALT_PREFIX),
            line,
        ).otherwise("")

    return hands.withColumn(
        "hand_text",
        array_join(transform(split("hand_text", "\n"), keep_if_event), "\n"),
    )


def _extract_events(lines: DataFrame) -> DataFrame:
    """Parse staged lines into money entries, plus move, board and hole-card events with their value in ``text``."""

    def event_struct(kind: str, player: Column, text: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            player.alias("player"),
            lit(None).alias("figure"),
            text.alias("text"),
        )

    def with_stack(entry: Column) -> Column:
        return entry.withField("text", when(entry.kind == "seat", col("stack")))

    def dealt_event(part: Column, index: Column) -> Column:
        name = array_join(F.slice("parts", 1, index), " [")
        has_cards = (index > 0) & part.contains("]")
        return event_struct(
            "dealt", name, when(has_cards, substring_index(part, "]", 1))
        )

    line = col("line")
    verb = substring_index("action", " ", 1)
    board = array_join(regexp_extract_all(line, lit(log_format.BRACKETS)), " ")
    play_events = array(
        event_struct(
            "move", col("actor"), when(is_on_street() & verb.isin(*ACTION_VERBS), verb)
        ),
        event_struct("board", lit(None), when(col("marker").isin(*STREETS[1:]), board)),
    )
    # Player names can contain brackets, so try every possible split between the name and the cards.
    parts = when(
        line.startswith(log_format.DEALT_PREFIX),
        split(substr(line, lit(len(log_format.DEALT_PREFIX) + 1)), r" \["),
    )
    parsed = extract_play_fields(
        with_seat_position(extract_roster_fields(lines))
    ).withColumn("parts", coalesce(parts, array()))
    money_events = transform(money_entries(), with_stack)
    entries = concat(money_events, play_events, transform("parts", dealt_event))
    events = parsed.select(
        *HAND_KEY, "hand_id", "line_no", "stage", "seat", inline(entries)
    )
    return events.filter(col("figure").isNotNull() | col("text").isNotNull())


def _with_street_totals(events: DataFrame) -> DataFrame:
    """Add the player's running street ``total`` and its ``change`` to each wager and raise.

    ``until`` is the line that supersedes the total, and ``lasting`` is true unless a later raise states a lower one.
    A returned bet has a negative change. Every event also gets ``own``, the player's total before that line.
    """
    is_bet = _is_kind("wager", "raise")
    street_key = ("player", "stage")
    with_raise_count = events.withColumn(
        "raises", count_if(_is_kind("raise")).over(_hand_window(*street_key, end=0))
    )
    sum_since_raise = F.sum(when(is_bet, col("figure"))).over(
        _hand_window(*street_key, "raises", end=0)
    )
    following_window = (
        Window.partitionBy(*HAND_KEY, *street_key)
        .orderBy(desc("line_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    total = col("total")
    previous_total = coalesce(
        last("total", ignorenulls=True).over(_hand_window(*street_key)), lit(0)
    )
    totals = with_raise_count.withColumn(
        "total", when(is_bet, sum_since_raise)
    ).withColumn("own", previous_total)
    return totals.withColumns(
        {
            "change": when(_is_kind("returned"), -col("figure")).otherwise(
                total - col("own")
            ),
            "until": F.min(when(is_bet, col("line_no"))).over(following_window),
            "lasting": coalesce(
                F.min(total).over(following_window) >= total, lit(True)
            ),
        }
    )


def replay_decisions(hands: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per move by a listed player, using the same accounting rules as ``true_net_results``.

    Only the first copy of each hand is used. A hand with a stack or bet of over 16 digits is dropped (``audit_amounts``
    reports these), or fails the job if ``strict`` is set.
    """
    return _replay_moves(deduplicate_hands(_blank_non_event_lines(hands)), strict).drop(
        *HAND_KEY, "seat"
    )


def hero_response_moves(hands: DataFrame) -> DataFrame:
    """Return the replayed moves of a ``hero`` with known hole cards that follow another player's non-fold move.

    The latest such non-fold move in the hand provides the ``opponent``, their ``play`` and their first listed ``seat``.
    A single shuffle both deduplicates and repartitions the hands. Its sizing settings must be active at execution
    time, so the result is materialized.
    """
    move = struct(col("player").alias("opponent"), "seat", col("verb").alias("play"))
    is_not_fold = col("verb") != "folds"
    latest = col("latest")
    is_other_player = latest["opponent"] != col("player")
    unique_hands = deduplicate_hands(
        with_hand_key(_blank_non_event_lines(hands)), HAND_KEY
    )
    moves = _replay_moves(unique_hands).withColumn(
        "latest", last(when(is_not_fold, move), ignorenulls=True).over(_hand_window())
    )
    # If the latest move is the player's own, fall back to the opponent move that preceded their consecutive moves.
    prior_opponent_move = last(
        when(is_not_fold & is_other_player, latest), ignorenulls=True
    ).over(_hand_window())
    with_faced_move = moves.withColumn(
        "faced", when(is_other_player, latest).otherwise(prior_opponent_move)
    )
    responses = with_faced_move.dropna(subset=["hole_cards", "faced"]).drop(
        *HAND_KEY, "seat", "latest"
    )
    with shuffles_by_size(hands, TARGET_PARTITION_BYTES):
        return materialize(
            responses.select("*", "faced.*")
            .drop("faced")
            .withColumnRenamed("player", "hero")
        )


def _replay_moves(unique_hands: DataFrame, strict: bool = False) -> DataFrame:
    def latest_text(kind: str, *partition_cols: str) -> Column:
        return last(when(_is_kind(kind), col("text")), ignorenulls=True).over(
            _hand_window(*partition_cols)
        )

    def zero_if_null(amount: Column) -> Column:
        return coalesce(amount, lit(0))

    player_window = _hand_window("player", end=Window.unboundedFollowing)
    first_seat_entry = first(
        when(_is_kind("seat"), struct("text", "seat")), ignorenulls=True
    ).over(player_window)
    lines = explode_staged_lines(unique_hands).filter(col("line") != "")
    events = convert_to_cents(_extract_events(lines), "collected", strict).withColumn(
        "listed", first_seat_entry
    )
    events = events.withColumns(
        {"first_stack": col("listed.text"), "seat": col("listed.seat")}
    )
    events = _with_street_totals(
        events.filter(col("first_stack").isNotNull() | _is_kind("board"))
    )
    temporary_totals = collect_list(
        when(~col("lasting"), struct("total", "until"))
    ).over(_hand_window("stage"))
    table_state = events.withColumns(
        {
            "pot": round_to_cents(zero_if_null(F.sum("change").over(_hand_window()))),
            "stack": round_to_cents(
                round_to_cents(col("first_stack"))
                - zero_if_null(F.sum("change").over(_hand_window("player")))
            ),
            "highest": F.max(when(col("lasting"), col("total"))).over(
                _hand_window("stage")
            ),
            "fleeting": temporary_totals,
            "board": nullif(latest_text("board"), lit("")),
            "hole_cards": latest_text("dealt", "player"),
        }
    )
    max_temporary_total = array_max(
        F.filter("fleeting", lambda bet: bet.until >= col("line_no"))["total"]
    )
    call_amount = greatest(
        least(
            zero_if_null(greatest("highest", max_temporary_total)) - col("own"), "stack"
        ),
        lit(0),
    )
    pot, to_call = col("pot"), col("to_call")
    pot_odds = when(
        (to_call > 0) & (pot > 0),
        to_call.cast("double") / (pot + to_call).cast("double"),
    )
    moves = table_state.filter(_is_kind("move")).withColumns(
        {"verb": col("text"), "to_call": round_to_cents(call_amount)}
    )
    state_cols = (
        "pot",
        "stack",
        "to_call",
        pot_odds.alias("pot_odds"),
        "board",
        "hole_cards",
    )
    return moves.select(*HAND_KEY, "seat", *_MOVE_COLUMNS, *state_cols)
