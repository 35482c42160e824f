"""Repair chat transcripts to the structure that chat templates expect, using minimum-cost edits.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. Roles are identified by
their first letter. Each row is kept (K), assigned another role (R) or deleted (D), and empty turns may be inserted (I);
the sequence of these edit codes is the *audit*. The rows and the grammar states form a lattice that is searched with
``find_shortest_path``.

Conversations are repaired in chunks of bounded size (the ``piece`` column), after one shuffle. Nearly all fit in a
single chunk. A longer one is first range-sorted and split, each chunk's cost is computed for every pair of states, and
the same search over those costs determines the states at the chunk boundaries. The result is identical to a single
search over the whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from feltwork.llm.columns import set_aside
from feltwork.llm.edit_lattice import Edge, find_shortest_path
from feltwork.operators.joins import lookup_join, skew_join
from feltwork.operators.workers import Record, map_records
from feltwork.schemas import BOOLEAN, INT, LONG, STRING, build_schema
from feltwork.sources.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3
MAX_CHUNK_ROWS = 1024

_EMPTY, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _ENDED = range(5)
# Maps each state to the expected next role and the resulting state.
_EXPECTED_TRANSITIONS = {
    _EMPTY: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}
_INSERT_EDGES = [
    Edge("I", state, next_state, INSERT_COST, advance=0)
    for state, (_, next_state) in _EXPECTED_TRANSITIONS.items()
]
_CLOSING_EDGES = [
    *_INSERT_EDGES,
    Edge("", _EMPTY, _ENDED, 0),
    Edge("", _AFTER_ASSISTANT, _ENDED, 0),
]
_WHITE_SPACE = " \t\n\v\f\r"
_PIECE = ["conversation", "piece"]
_ORDER = ["turn", "role", "text"]

TurnSignature = tuple[tuple[str, str | None], ...]


def repair_conversations(
    turns: DataFrame, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows, returning one row per chunk of at most ``max_chunk_rows`` turns.

    Each output row has ``conv_id``, an ascending chunk number ``piece``, a ``whole`` flag for unsplit conversations,
    the ``COUNT_COLUMNS``, the ``audit``, and the ``repaired`` turns as ``(role, text)``. Pass the result to
    ``build_repair_report`` or ``explode_repaired_turns``.

    Rows are ordered by turn, nulls first, with ties broken by role and text. Only a row's first fault is counted:
    blank, duplicate (same role and text as an earlier row), or truncated (not ending in ``.``, ``!`` or ``?``). Blank
    and duplicate rows are always deleted. ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role
    transitions between adjacent rows. Among equal-cost repairs, the lexicographically smallest audit is chosen.

    Null or empty text is blank, a null role is unknown and so never kept, and rows with a null id form one
    conversation. Repeated rows are duplicates. Texts and conversations may have any length. Other columns are
    ignored, and empty input produces empty output.
    """
    turns_df = set_aside(turns, "conv_id", "turn", "role", "text").select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sizes_df = turns_df.groupBy("conversation").agg(count("*").alias("n_rows"))
    oversized_df = materialize(sizes_df.filter(col("n_rows") > max_chunk_rows))
    chunked_df = turns_df.withColumn("piece", lit(0).cast("long"))
    if not oversized_df.isEmpty():
        with_size_df = lookup_join(chunked_df, oversized_df, ["conversation"], "left")
        split_df = _with_boundary_states(
            _assign_chunks(
                with_size_df.dropna(subset="n_rows").select(*turns_df.columns),
                max_chunk_rows,
            )
        )
        chunked_df = (
            with_size_df.filter(col("n_rows").isNull())
            .drop("n_rows")
            .unionByName(split_df, allowMissingColumns=True)
        )
    counts_schema = build_schema(**dict.fromkeys(COUNT_COLUMNS, LONG))
    repaired_type = ArrayType(build_schema(role=STRING, text=STRING))
    result_schema = build_schema(
        build_schema(whole=BOOLEAN), counts_schema, audit=STRING, repaired=repaired_type
    )
    return _map_sorted_groups(
        chunked_df, _PIECE, _ORDER, _repair_chunks, result_schema
    ).select("conversation.conv_id", "piece", *result_schema.names)


def build_repair_report(pieces: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate repaired chunks by ``conv_id`` into the ``COUNT_COLUMNS``, full ``audit`` and any ``extra_aggs``."""
    audit = array_join(collect_in_chunk_order(col("audit")), "").alias("audit")
    return pieces.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS), audit, *extra_aggs
    )


def collect_in_chunk_order(value: Column) -> Column:
    """Return an aggregate expression that collects ``value`` over a conversation's chunks, in chunk order."""
    return sort_array(collect_list(struct("piece", value.alias("value"))))["value"]


def explode_repaired_turns(pieces: DataFrame) -> DataFrame:
    """Explode repaired chunks into ``(conv_id, turn, role, text)`` rows, with turns numbered consecutively from 0."""
    chunks_df = materialize(
        pieces.select(struct("conv_id").alias("conversation"), "piece", "repaired")
    )
    sizes_df = chunks_df.select(*_PIECE, size("repaired").alias("size"))
    turn_offset = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("piece")
    ) - col("size")
    with_offset_df = chunks_df.join(
        sizes_df.select(*_PIECE, turn_offset.alias("before")), _PIECE
    )
    turns_df = with_offset_df.select(
        "conversation.conv_id", "before", posexplode("repaired").alias("place", "said")
    )
    return turns_df.select(
        "conv_id",
        (col("before") + col("place")).alias("turn"),
        "said.role",
        "said.text",
    )


def _map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[Iterator[list[Record]]], Iterable[Record]],
    result_schema: StructType,
) -> DataFrame:
    """Stream each partition's sorted groups through ``func``, whose output records must include the chunk key."""

    def process_partition(records: Iterator[Record]) -> Iterable[Record]:
        return func(
            list(group) for _, group in groupby(records, itemgetter(*group_keys))
        )

    schema = build_schema(df.select(*_PIECE).schema.toNullable(), result_schema)
    return map_records(
        df.repartition(*group_keys).sortWithinPartitions(*group_keys, *sort_keys),
        process_partition,
        schema,
    )


def _get_turn_signature(rows: Sequence[Record]) -> TurnSignature:
    """Return each row's role initial and first fault, which is all the search depends on."""
    signature, seen = [], set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        last_char = row["text"].rstrip(_WHITE_SPACE)[-1:]
        fault_flags = (
            not last_char,
            dedup_key in seen or row.get("said_before"),
            last_char not in ".!?",
        )
        signature.append(
            (
                row["role"][:1],
                next(
                    (fault for fault, found in zip(FAULT_TYPES, fault_flags) if found),
                    None,
                ),
            )
        )
        seen.add(dedup_key)
    return tuple(signature)


def _build_edit_edges(role_initial: str, fault: str | None) -> list[Edge]:
    """Build the lattice layer for one row."""
    edges = [
        *_INSERT_EDGES,
        *(Edge("D", state, state, DELETE_COST) for state in _EXPECTED_TRANSITIONS),
    ]
    if fault in ("blank", "duplicate"):
        return edges
    penalty = TRUNCATED_COST if fault else 0
    for state, (role, next_state) in _EXPECTED_TRANSITIONS.items():
        label, cost = ("K", 0) if role_initial == role[0] else ("R", REROLE_COST)
        edges.append(Edge(label, state, next_state, cost + penalty))
    return (
        [*edges, Edge("K", _EMPTY, _AFTER_SYSTEM, penalty)]
        if role_initial == "s"
        else edges
    )


def _find_repair_path(
    shape: TurnSignature, first_state: int, last_state: int
) -> list[Edge] | None:
    layers = {row: _build_edit_edges(*row) for row in set(shape)}
    return find_shortest_path(
        [*map(layers.get, shape), *[_CLOSING_EDGES] * (last_state == _ENDED)],
        first_state,
        last_state,
    )


def _format_audit(path: Sequence[Edge]) -> str:
    return "".join(edge.label for edge in path)


def _applied(path: Sequence[Edge], rows: Iterator[Record]) -> Iterator[tuple[str, str]]:
    for edge in (edge for edge in path if edge.label):
        row = next(rows) if edge.advance else {"text": ""}
        if edge.label != "D":
            yield (
                row["role"]
                if edge.label == "K"
                else _EXPECTED_TRANSITIONS[edge.source][0]
            ), row["text"]


def _repair_chunks(pieces: Iterator[list[Record]]) -> Iterator[Record]:
    find_path_cached = lru_cache(maxsize=1024)(_find_repair_path)
    default_boundary = {
        "first_state": _EMPTY,
        "last_state": _ENDED,
        "turn_before": None,
        "initial_before": None,
    }
    for rows in pieces:
        signature, boundary = (
            _get_turn_signature(rows),
            rows[0].get("border") or default_boundary,
        )
        path = find_path_cached(
            signature, boundary["first_state"], boundary["last_state"]
        )
        initials, faults = zip(*signature)
        role_sequence = (
            initial
            for initial in (boundary["initial_before"], *initials)
            if initial is not None
        )
        turn_numbers = (
            turn
            for turn in (boundary["turn_before"], *(row["turn"] for row in rows))
            if turn is not None
        )
        yield {
            **{name: rows[0][name] for name in _PIECE},
            **{fault: faults.count(fault) for fault in FAULT_TYPES},
            "whole": boundary is default_boundary,
            "gaps": sum(
                max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)
            ),
            "illegal": sum(
                prev + curr not in ("su", "ua", "au")
                for prev, curr in pairwise(role_sequence)
            ),
            "cost": sum(edge.cost for edge in path),
            "audit": _format_audit(path),
            "repaired": list(_applied(path, iter(rows))),
        }


def _assign_chunks(df: DataFrame, max_chunk_rows: int) -> DataFrame:
    """Add the chunk number ``piece`` and ``said_before``, which flags a role and text seen in an earlier chunk."""
    sorted_df = df.withColumn("tie", monotonically_increasing_id()).orderBy(
        "conversation", *_ORDER, "tie"
    )
    chunk_id = call_function("div", monotonically_increasing_id(), lit(max_chunk_rows))
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    chunked_df = materialize(
        sorted_df.select(
            *df.columns, chunk_id.alias("piece"), content_hash.alias("said")
        )
    )
    chunk_ranges_df = chunked_df.groupBy("conversation", "said").agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    joined_df = skew_join(
        chunked_df,
        chunk_ranges_df.filter(col("first") < col("last")),
        ["conversation", "said"],
        "left",
    )
    return joined_df.select(
        *df.columns, "piece", (col("first") < col("piece")).alias("said_before")
    )


def _with_boundary_states(df: DataFrame) -> DataFrame:
    """Add ``border``: the chunk's optimal entry and exit states, and the preceding turn number and role initial."""
    summary_schema = build_schema(
        routes=ArrayType(ArrayType(LONG)), last_turn=LONG, last_initial=STRING
    )
    boundary_schema = build_schema(
        first_state=INT, last_state=INT, turn_before=LONG, initial_before=STRING
    )
    routes_df = _map_sorted_groups(
        df, _PIECE, _ORDER, _compute_chunk_routes, summary_schema
    )
    return df.join(
        _map_sorted_groups(
            routes_df,
            ["conversation"],
            ["piece"],
            _choose_routes,
            build_schema(border=boundary_schema),
        ),
        _PIECE,
    )


def _compute_chunk_routes(pieces: Iterator[list[Record]]) -> Iterator[Record]:
    """Compute each chunk's minimum-cost route for every pair of states, labelled by the rank of its audit."""
    for rows in pieces:
        signature = _get_turn_signature(rows)
        paths = filter(
            None,
            (
                _find_repair_path(signature, first, last)
                for first in _EXPECTED_TRANSITIONS
                for last in (*_EXPECTED_TRANSITIONS, _ENDED)
            ),
        )
        routes = [
            [rank, path[0].source, path[-1].target, sum(edge.cost for edge in path)]
            for rank, path in enumerate(sorted(paths, key=_format_audit))
        ]
        yield {
            **rows[-1],
            "routes": routes,
            "last_turn": rows[-1]["turn"],
            "last_initial": signature[-1][0],
        }


def _choose_routes(conversations: Iterator[list[Record]]) -> Iterator[Record]:
    for chunks in conversations:
        path = find_shortest_path(
            [[Edge(*route) for route in chunk["routes"]] for chunk in chunks],
            _EMPTY,
            _ENDED,
        )
        for prev_chunk, chunk, edge in zip([{}, *chunks], chunks, path):
            yield {
                **chunk,
                "border": (
                    edge.source,
                    edge.target,
                    prev_chunk.get("last_turn"),
                    prev_chunk.get("last_initial"),
                ),
            }
