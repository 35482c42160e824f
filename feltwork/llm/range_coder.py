"""An adaptive context-mixing range coder for token ids, using independent, checksummed blocks.

An id's probability is a weighted sum of three predictions: the block's frequencies so far (order 0), the id that usually
follows the previous id (order 1), and the id that usually follows the previous two (order 2). The weights depend on the
confidence of the two contexts and whether they agree, and are learned from which prediction was correct. Contexts are
updated at every step, frequencies and weights at doubling intervals. Only integer arithmetic is used, so decoding is
deterministic across machines.

A block is split into *lanes*, each with its own coder state. Lanes advance in lockstep and share one model, so a single
vectorized operation processes thousands of them and the model's tables stay in the CPU cache.

Block layout (little-endian): the id count, the vocabulary size and the CRC-32 of the ids (32 bits each); the word count
of each lane (16 bits); the lanes' words (32 bits); and the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from feltwork.errors import FeltworkError

TOKENS_PER_BLOCK = 1 << 21
TOKENS_PER_LANE = 512
MAX_VOCAB_SIZE = 1 << 20

_HEADER = "<III"
_HEADER_BYTES = 12
_SEAL_BYTES = 4
# The approximate sum of the scaled frequencies, and the maximum weight of a context's prediction relative to that sum.
_FREQUENCY_SCALE, _MAX_ODDS = 1 << 20, 48
# A context entry packs the predicted id, a hash tag to detect collisions, and a confidence counter (0 if empty).
_SLOT_BITS = 18
_GUESS_SHIFT = 11
_TAG_MASK = 0x7F8
_SURE = 7
_NUM_MIXER_CONTEXTS = 2 * (_SURE + 1) ** 2
_LAST_REFRESH_STEP = TOKENS_PER_LANE // 2
# The coder's range stays between these bit widths, so renormalization writes or reads one 32-bit word at a time.
_NARROW_BITS, _WIDE_BITS = 30, 62


class CorruptBlockError(FeltworkError):
    """Raised when a block of token ids fails checksum validation."""


class _ContextMixingModel:
    """Mixture model for the next id of every lane. Two-row arrays hold values for the order-1 and order-2 contexts.

    Intervals are ordered by id. An interval's width is its id's frequency plus the boost (``spikes``) of each context
    prediction (``guesses``) for that id. ``below`` holds the cumulative frequency of all smaller ids.
    """

    def __init__(self, num_lanes: int, vocab_size: int) -> None:
        self.vocabulary, self.steps = vocab_size, 0
        self.contexts = np.zeros(vocab_size + (1 << _SLOT_BITS), np.int32)
        self.slots = np.zeros((2, num_lanes), np.intp)
        self.tags = np.zeros((2, num_lanes), np.int32)
        self.slots[1], self.last = vocab_size, np.zeros(num_lanes, np.uint32)
        self.counts = np.zeros(vocab_size, np.int64)
        self.tallies = np.tile([4, 1, 1, 0], (_NUM_MIXER_CONTEXTS, 1))
        self._refresh()

    def predict(self) -> np.ndarray:
        """Mix the predictions and return the total width of all intervals."""
        self.entries = self.contexts.take(self.slots)
        self.guesses = self.entries >> _GUESS_SHIFT
        tag_matches = ((self.entries & _TAG_MASK) == self.tags).view(np.int8)
        self.confidence = (self.entries.astype(np.int8) & _SURE) * tag_matches
        contexts_agree = (self.guesses[0] == self.guesses[1]).view(np.int8)
        self.situation = (
            (self.confidence[0] * (_SURE + 1) + self.confidence[1]) * 2 + contexts_agree
        ).astype(np.intp)
        self.spikes = self.weights.take(self.situation, axis=1)
        return self.spikes[0] + self.spikes[1] + self.below[-1]

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains ``point``. Subtracting the boosts leaves a cumulative frequency."""
        if self.by_place is None:
            ids = np.arange(self.vocabulary, dtype=np.min_scalar_type(self.vocabulary))
            self.by_place = np.repeat(ids, np.diff(self.below))
        starts = self.below.take(self.guesses)
        order2_first = self.guesses[1] < self.guesses[0]
        starts[0] += self.spikes[1] * order2_first
        starts[1] += self.spikes[0] * ~order2_first
        preceding_boosts = np.minimum(point - np.minimum(starts, point), self.spikes)
        return self.by_place.take(
            point - preceding_boosts[0] - preceding_boosts[1]
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids, and return the start and width of their pre-update intervals."""
        indices = ids.astype(np.intp)
        hits = self.guesses == ids
        preceding_boosts = self.spikes * (self.guesses < ids)
        hit_boosts = self.spikes * hits
        cum_freq = self.below.take(indices)
        interval = (
            cum_freq + preceding_boosts[0] + preceding_boosts[1],
            self.below[1:].take(indices) - cum_freq + hit_boosts[0] + hit_boosts[1],
        )

        # Increment a prediction's confidence on a hit, decrement it on a miss, and replace the prediction at zero.
        # If several lanes share a context, the last write wins.
        misses = (~hits).view(np.int8)
        updated_entries = self.entries + (
            (hits & (self.confidence < _SURE)).view(np.int8) - misses
        )
        keep_entry = self.confidence > misses
        new_entries = ids << _GUESS_SHIFT | 1 | self.tags
        self.contexts[self.slots.reshape(-1)] = (
            new_entries + (updated_entries - new_entries) * keep_entry
        ).reshape(-1)

        bigram_hash = (
            self.last * np.uint32(0x2545F491) + ids.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        self.slots[0], self.slots[1] = (
            indices,
            (bigram_hash >> (32 - _SLOT_BITS)) + self.vocabulary,
        )
        self.tags[1], self.last, self.steps = (
            (bigram_hash >> 3) & _TAG_MASK,
            ids.view(np.uint32),
            self.steps + 1,
        )
        if self.steps <= _LAST_REFRESH_STEP:
            np.add.at(self.counts, indices, 1)
            np.add.at(
                self.tallies.reshape(-1),
                4 * self.situation + (hits[0] + 2 * hits[1].view(np.int8)),
                1,
            )
            if self.steps.bit_count() == 1:
                self._refresh()
        return interval

    def _refresh(self) -> None:
        frequencies = 1 + self.counts * _FREQUENCY_SCALE // (self.counts.sum() + 64)
        self.below, self.by_place = (
            np.concatenate([[0], np.cumsum(frequencies)]).astype(np.int32),
            None,
        )
        misses, order1_hits, order2_hits, joint_hits = self.tallies.T
        doubled_hits = np.minimum(
            [2 * order1_hits + joint_hits, 2 * order2_hits + joint_hits],
            2 * _MAX_ODDS * misses,
        )
        self.weights = (doubled_hits * frequencies.sum() // (2 * misses)).astype(
            np.int32
        )


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length for ``num_ids`` ids."""
    num_lanes = -(-num_ids // TOKENS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def _encode(ids_by_step: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode an id matrix with one column per lane. Return each lane's word count and the concatenated words."""
    lane_length, num_lanes = ids_by_step.shape
    model = _ContextMixingModel(num_lanes, vocab_size)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << _WIDE_BITS)
    words = np.zeros((lane_length + 1) * num_lanes, np.int64)
    cursor = np.arange(num_lanes)
    for ids in ids_by_step:
        scale = range_size // model.predict()
        start, width = model.advance(ids)
        low += scale * start
        range_size = scale * width
        (renorm_lanes,) = (range_size <= 1 << _NARROW_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        write_pos = cursor[renorm_lanes]
        words[write_pos], cursor[renorm_lanes] = (
            renorm_low >> _NARROW_BITS,
            write_pos + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & ((1 << _NARROW_BITS) - 1)) << 32
        range_size[renorm_lanes] <<= 32
    words[cursor] = -(-low >> _NARROW_BITS)
    word_counts = cursor // num_lanes + 1
    words = words.reshape(-1, num_lanes)[: word_counts.max()]
    # Words were emitted with their carry bits attached, so propagate each carry into the preceding word.
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    return (
        word_counts.astype("<u2"),
        words.astype("<u4").T[np.arange(len(words)) < word_counts[:, None]],
    )


def _decode(
    word_counts: np.ndarray,
    encoded_words: np.ndarray,
    lane_length: int,
    vocab_size: int,
) -> np.ndarray:
    """Decode the output of ``_encode`` into an id matrix with one column per lane."""
    num_lanes = len(word_counts)
    words = np.zeros((num_lanes, word_counts.max() + 2), np.uint32)
    words[np.arange(words.shape[1]) < word_counts[:, None]] = encoded_words
    value = (words[:, 0].astype(np.int64) << _NARROW_BITS) | (
        words[:, 1] >> (32 - _NARROW_BITS)
    )
    next_words = (words[:, 1:-1] << _NARROW_BITS) | (
        words[:, 2:] >> (32 - _NARROW_BITS)
    )
    model = _ContextMixingModel(num_lanes, vocab_size)
    range_size = np.full(num_lanes, 1 << _WIDE_BITS)
    ids_by_step = np.empty((lane_length, num_lanes), np.int32)
    cursor = np.arange(num_lanes) * next_words.shape[1]
    for ids in ids_by_step:
        scale = range_size // model.predict()
        ids[:] = model.id_at((value // scale).astype(np.int32))
        start, width = model.advance(ids)
        value -= scale * start
        range_size = scale * width
        (renorm_lanes,) = (range_size <= 1 << _NARROW_BITS).nonzero()
        read_pos = cursor[renorm_lanes]
        value[renorm_lanes], cursor[renorm_lanes] = (
            value[renorm_lanes] << 32
        ) | next_words.take(read_pos), read_pos + 1
        range_size[renorm_lanes] <<= 32
    return ids_by_step


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def _crc32_bytes(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_SEAL_BYTES, "little")


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a non-empty array of ids as a block. The last lane is padded with the last id."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCAB_SIZE:
        raise ValueError(
            f"an id lies outside the vocabulary of {vocab_size}, or that exceeds {MAX_VOCAB_SIZE}"
        )
    num_lanes, lane_length = _lane_shape(len(ids))
    padded_ids = np.pad(ids, (0, num_lanes * lane_length - len(ids)), "edge").reshape(
        num_lanes, lane_length
    )
    word_counts, words = _encode(
        np.ascontiguousarray(padded_ids.T, np.int32), vocab_size
    )
    body = (
        struct.pack(_HEADER, len(ids), vocab_size, checksum(ids))
        + word_counts.tobytes()
        + words.tobytes()
    )
    return body + _crc32_bytes(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the checksums of both the stored bytes and the decoded ids."""
    body = block[:-_SEAL_BYTES]
    if len(body) < _HEADER_BYTES or _crc32_bytes(body) != block[-_SEAL_BYTES:]:
        raise CorruptBlockError("a block of token ids is damaged")
    num_ids, vocab_size, expected_checksum = struct.unpack_from(_HEADER, body)
    num_lanes, lane_length = _lane_shape(num_ids)
    word_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER_BYTES)
    words = np.frombuffer(body[_HEADER_BYTES + word_counts.nbytes :], "<u4")
    ids = _decode(word_counts, words, lane_length, vocab_size).T.reshape(-1)[:num_ids]
    if checksum(ids) != expected_checksum:
        raise CorruptBlockError("a block does not decode to the ids that went in")
    return ids
