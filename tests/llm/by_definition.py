"""Brute-force reference implementations of periodic run detection and conversation repair."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(
    words: Sequence[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, period, length)`` for every run by testing each period at each word position."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_length, 2 * period):
                run = words[start : start + count + period]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, period, len(run)))
            start += count
    return sorted(runs)


def remove_repeats(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, period, length in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def find_turn_faults(messages: Sequence[tuple[str, str]]) -> Iterator[str | None]:
    for index, (role, text) in enumerate(messages):
        if not split_words(text):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if split_words(text)[-1][-1] in ".!?" else "truncated"


def find_min_cost_repair(messages: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the minimum-cost edit script that yields a valid role sequence."""
    faults = list(find_turn_faults(messages))
    infeasible = (10**9, "", ())

    @cache
    def search(
        index: int, role_initials: str, num_inserted: int
    ) -> tuple[int, str, tuple]:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return infeasible
        role_initials = role_initials.replace("uaua", "ua")
        edits = [
            ("I", 3, (role, "")) for role in ("user", "assistant") if num_inserted < 3
        ]
        if index < len(messages):
            edits.append(("D", 4, None))
            if faults[index] in (None, "truncated"):
                penalty = 3 if faults[index] else 0
                edits.append(("K", penalty, messages[index]))
                edits += [
                    ("R", 3 + penalty, (role, messages[index][1]))
                    for role in ("user", "assistant")
                ]
        candidates = (
            [(0, "", ())]
            if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials)
            else [infeasible]
        )
        for op, edit_cost, turn in edits:
            next_initials = role_initials + ((turn[0][:1] or "?") if turn else "")
            cost, audit, turns = (
                search(index, next_initials, num_inserted + 1)
                if op == "I"
                else search(index + 1, next_initials, 0)
            )
            candidates.append(
                (edit_cost + cost, op + audit, (turn, *turns) if turn else turns)
            )
        return min(candidates)

    return search(0, "", 0)


def build_conversation_report(rows: Sequence[tuple]) -> tuple:
    """Return gap, fault and invalid transition counts, cost, audit and repaired turns for ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, _, _ in rows if has_turn}
    messages = [row[2:] for row in rows]
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        list(find_turn_faults(messages)).count, ("blank", "duplicate", "truncated")
    )
    num_invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    return (
        num_gaps,
        *fault_counts,
        num_invalid_transitions,
        *find_min_cost_repair(messages),
    )
