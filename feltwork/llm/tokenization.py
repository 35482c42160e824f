"""Batch text encoding with the tokenizers library, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feltwork.llm.arrays import (
    to_list_array,
    get_lengths,
    lengths_to_offsets,
    pieces,
    mix64,
)

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_MAY_BE_WHITE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))
# The final UTF-8 bytes of ASCII letters and, after a 0xC3 lead byte, of Latin-1 letters.
_ENDS_LETTER = np.array(
    [chr(byte if byte < 0x80 else byte + 0x40).isalpha() for byte in range(256)]
)
_SPACE_PREFIXED_WORD_PATTERN = "^[ \n][A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
_CALL_BYTES, _WORDS_PER_TEXT = 1 << 15, 64
_EXTRA_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _concat_to_buffer(texts: pa.Array) -> pa.Buffer:
    return pc.binary_join(to_list_array(texts, [len(texts)]), "")[0].as_buffer()


def _sorted_word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's length and first and last eight bytes. Return the sorted hashes and their word indices."""
    lengths = get_lengths(words)
    padded = _concat_to_buffer(words).to_pybytes() + bytes(8)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = lengths_to_offsets(lengths)[:-1]
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_windows[starts] << unused_bits
    tail = uint64_windows[starts + np.maximum(lengths - 8, 0)] << unused_bits
    hashes = mix64(head + lengths.astype(np.uint64)) + tail
    order = np.argsort(hashes)
    return hashes[order], order


class _WordCache:
    """Cache of ``words`` and their token ``ids``. Searching sorted hashes has far fewer CPU cache misses than a dict."""

    def __init__(self) -> None:
        self.words = pa.array([""])
        self.ids = pa.array([[]], pa.list_(pa.int32()))
        self.keys = np.array([2**64 - 1], np.uint64)
        self.places = np.zeros(1, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1. Words are compared by value, so a hash collision only costs time."""
        (hashes, order), indices = _sorted_word_hashes(words), np.empty(
            len(words), np.int32
        )
        indices[order] = self.places[np.searchsorted(self.keys, hashes)]
        return np.where(pc.equal(self.words.take(indices), words), indices, -1)

    def add(self, words: pa.Array, ids: pa.Array) -> np.ndarray:
        """Add words to the cache and return their indices."""
        (hashes, order), indices = _sorted_word_hashes(words), len(
            self.words
        ) + np.arange(len(words))
        insert_pos = np.searchsorted(self.keys, hashes)
        self.keys, self.places = np.insert(self.keys, insert_pos, hashes), np.insert(
            self.places, insert_pos, indices[order]
        )
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            [self.ids, ids]
        )
        return indices


class TextEncoder:
    """Encodes texts exactly like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges a character with the whitespace after it, or a letter with a punctuation
    mark. Texts are split at these boundaries and the resulting words are cached, up to about ``cache_ids`` ids in total.
    Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_ids: int = 1 << 23) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.cache_ids = cache_ids
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self.memory = _WordCache()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all ``texts`` and the token count of each. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        if not self.by_word:
            ids = _encode_with_tokenizer(self.tokenizer, texts)
            return ids.flatten().to_numpy(), get_lengths(ids)
        words, first_word_indices = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[first_word_indices]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words, tokenizing only the cache misses. The cache is cleared when full."""
        if len(self.memory.ids.values) > self.cache_ids:
            self.memory = _WordCache()
        indices = self.memory.find(words)
        misses = np.flatnonzero(indices < 0)
        is_simple = pc.match_substring_regex(
            words.take(misses), _SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        simple_misses = misses[is_simple]
        other_misses = misses[~is_simple]
        new_ids = [
            self._ask_together(words.take(simple_misses)),
            _encode_with_tokenizer(self.tokenizer, words.take(other_misses)),
        ]
        ordered_misses = np.concatenate([simple_misses, other_misses])
        indices[ordered_misses] = self.memory.add(
            words.take(ordered_misses), pa.concat_arrays(new_ids)
        )
        return self.memory.ids.take(indices)

    @cached_property
    def _merger(self) -> Tokenizer:
        bpe_tokenizer = Tokenizer(self.tokenizer.model)
        bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return bpe_tokenizer

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Tokenize simple words as concatenated strings, skipping the pre-tokenizer regex that takes half the time.

        Word boundaries are recovered from the tokens' byte lengths. If a token spans a position where the regex would
        split, fall back to tokenizing the words individually.
        """
        group_sizes = np.diff(
            np.arange(0, len(words), _WORDS_PER_TEXT), append=len(words)
        )
        ids = (
            _encode_with_tokenizer(
                self._merger, pc.binary_join(to_list_array(words, group_sizes), "")
            )
            .flatten()
            .to_numpy()
        )
        token_ends = lengths_to_offsets(self.token_bytes[ids])
        word_ends = lengths_to_offsets(get_lengths(words))
        split_offsets = np.concatenate(
            [word_ends, word_ends[np.flatnonzero(pc.starts_with(words, "\n"))] + 1]
        )
        if not np.isin(split_offsets, token_ends, kind="table").all():
            return _encode_with_tokenizer(self.tokenizer, words)
        return to_list_array(ids, np.diff(np.searchsorted(token_ends, word_ends)))


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_arrays = [pa.array([], pa.list_(pa.int32()))]
    for chunk in pieces(get_lengths(texts), _CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        id_arrays.append(
            to_list_array(
                np.fromiter(chain.from_iterable(id_lists), np.int32),
                list(map(len, id_lists)),
            )
        )
    return pa.concat_arrays(id_arrays)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and model.get("type", "BPE") == "BPE"
        and not any(map(model.get, _EXTRA_MODEL_OPTIONS))
        and all(
            re.fullmatch(r"<[^\s!-.]+>", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where adjacent bytes guarantee a token boundary. Return the words and each text's first word index."""
    text_offsets = lengths_to_offsets(get_lengths(texts))
    buffer = _concat_to_buffer(texts)
    data = np.frombuffer(buffer, np.uint8)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    follows_non_space = prev > ord(" ")
    non_ascii_indices = np.flatnonzero(prev >= 0x80)
    follows_non_space[non_ascii_indices] = ~_MAY_BE_WHITE_SPACE[
        prev2[non_ascii_indices]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    punct_indices = np.flatnonzero((current >= ord("!")) & (current <= ord(".")))
    is_boundary[punct_indices + 2] = _ENDS_LETTER[prev[punct_indices]] & (
        (prev[punct_indices] < 0x80) | (prev2[punct_indices] == 0xC3)
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    ), np.searchsorted(word_offsets, text_offsets)
