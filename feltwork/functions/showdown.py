"""Vectorized Texas hold'em hand evaluation. A set of cards is a 64-bit mask with 16 bits per suit."""

from __future__ import annotations

import numpy as np

from feltwork.functions.poker import RANKS

SUITS = "cdhs"
DECK = np.array(
    [
        1 << (16 * suit + rank)
        for suit in range(len(SUITS))
        for rank in range(len(RANKS))
    ]
)

_PAIR, _TWO_PAIRS, _TRIPS, _STRAIGHT, _FLUSH, _FULL_HOUSE, _QUADS, _STRAIGHT_FLUSH = (
    n << 26 for n in range(1, 9)
)


def _build_rank_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables indexed by rank mask: top 0 to 5 ranks, straight score, and flush or straight flush score."""
    rank_masks = np.arange(1 << len(RANKS), dtype=np.int32)
    highest_bit = np.array(
        [1 << int(mask).bit_length() >> 1 for mask in rank_masks], np.int32
    )
    top_ranks = [0 * rank_masks]
    for _ in range(5):
        top_ranks.append(top_ranks[-1] | highest_bit[rank_masks ^ top_ranks[-1]])
    ace_low = rank_masks << 1 | rank_masks >> (len(RANKS) - 1)
    straight_bit = highest_bit[
        ace_low & ace_low >> 1 & ace_low >> 2 & ace_low >> 3 & ace_low >> 4
    ]
    flush_scores = np.where(
        straight_bit > 0,
        _STRAIGHT_FLUSH | straight_bit,
        (_FLUSH | top_ranks[5]) * (top_ranks[5] != top_ranks[4]),
    )
    return (
        np.stack(top_ranks),
        (_STRAIGHT | straight_bit) * (straight_bit > 0),
        flush_scores,
    )


_TOP, _AS_STRAIGHT, _AS_FLUSH = _build_rank_tables()


def parse_card_mask(cards: str) -> int:
    """Parse cards formatted like ``Ks 9d`` into a bitmask."""
    return sum(
        1 << (16 * SUITS.index(suit) + RANKS.index(rank))
        for rank, suit in cards.split()
    )


def strength(hands: np.ndarray) -> np.ndarray:
    """Score each seven-card mask by its best five-card hand. Higher scores are stronger."""
    c, d, h, s = (
        ((hands >> 16 * suit) & 0xFFFF).astype(np.int32) for suit in range(len(SUITS))
    )
    ranks = c | d | h | s
    paired_ranks = c & d | h & s | (c | d) & (h | s)
    trips = _TOP[1].take(c & d & (h | s) | h & s & (c | d))
    quads = c & d & h & s
    pairs = _TOP[2].take(paired_ranks)
    full_house_pair = _TOP[1].take(paired_ranks & ~trips)
    category_scores = (
        _TOP[5].take(ranks),
        (_PAIR | pairs << 13 | _TOP[3].take(ranks ^ pairs)) * (pairs > 0),
        (_TWO_PAIRS | pairs << 13 | _TOP[1].take(ranks ^ pairs))
        * (pairs & (pairs - 1) > 0),
        (_TRIPS | trips << 13 | _TOP[2].take(ranks ^ trips)) * (trips > 0),
        _AS_STRAIGHT.take(ranks),
        *(_AS_FLUSH.take(suit_mask) for suit_mask in (c, d, h, s)),
        (_FULL_HOUSE | trips << 13 | full_house_pair)
        * ((trips > 0) & (full_house_pair > 0)),
        (_QUADS | quads << 13 | _TOP[1].take(ranks ^ quads)) * (quads > 0),
    )
    return np.maximum.reduce(category_scores)


def compute_equities(holdings: np.ndarray, boards: np.ndarray) -> np.ndarray:
    """Return each holding's mean share of the pot over ``boards``, splitting ties equally."""
    strengths = strength(holdings[:, None] | boards)
    wins = strengths == strengths.max(axis=0)
    return (wins / wins.sum(axis=0)).mean(axis=1)
