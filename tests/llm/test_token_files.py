"""Test lossless range coder round trips, and check token files against the reference tokenizer."""

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feltwork.llm.range_coder import (
    MAX_VOCAB_SIZE,
    TOKENS_PER_LANE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from feltwork.llm.token_files import read_token_files, write_token_files
from feltwork.llm.tokenization import TextEncoder
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_extra_columns

TEXT_FRAGMENTS = [*"abé猫🂡7.,  \n\t\r\xa0\x85\N{LINE SEPARATOR}", "'s", "<|endoftext|>"]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(ids, vocab_size: int) -> float:
    block = encode_block(np.array(ids), vocab_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 999]), min_size=1, max_size=70),
    st.sampled_from([1, 9, 40]),
)
def test_round_trip_with_arbitrary_ids(ids, repeats):
    bits_per_id(ids * repeats, 1000)


@pytest.mark.parametrize("vocabulary", [1, 2, 256, 65_536, MAX_VOCAB_SIZE])
@pytest.mark.parametrize("count", [1, TOKENS_PER_LANE, TOKENS_PER_LANE + 1, 300_001])
def test_round_trip_across_vocab_and_block_sizes(vocabulary, count):
    bits_per_id(
        vocabulary - 1 - np.random.default_rng(0).zipf(1.2, count) % vocabulary,
        vocabulary,
    )


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(1), 200_000
    order1_cycle = np.arange(1001)
    order2_cycle = [n if n % 2 else 0 for n in range(1002)]
    assert 4 <= bits_per_id(rng.integers(0, 16, count), 50_000) < 4.4
    assert all(
        bits_per_id(np.resize(cycle, count), 50_000) < 0.4
        for cycle in (order1_cycle, order2_cycle)
    )


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(50) % 7, 1000)
    # Deliberately corrupt blocks: a flipped bit, a truncation, and a wrong ID checksum with a valid block CRC.
    flipped = block[:15] + bytes([block[15] ^ 1]) + block[16:]
    body = block[:8] + bytes(4) + block[12:-4]
    for corrupt_block in (
        flipped,
        block[:-5],
        body + struct.pack("<I", zlib.crc32(body)),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="outside the vocabulary"):
        encode_block(np.array([1000]), 1000)


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_cached_encoding_matches_reference_tokenizer(name, by_word):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), cache_ids=20_000
    )
    assert encoder.by_word == by_word
    for count in (1, 2000, 2000, 2000):
        texts = [
            "",
            *(
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
                for _ in range(count - 1)
            ),
        ]
        ids, lengths = encoder.encode(pa.array(["cut off", *texts])[1:])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_token_files_contain_all_documents_ordered_by_id(spark, tmp_path, many_slices):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    output_dir = tmp_path / "tokens"
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(rng, 60_000, "bb")),
    ]
    rows += [(n, generate_text(rng, rng.randint(1, 80))) for n in range(3, 300, 3)]
    docs = with_extra_columns(
        documents(spark, rng.sample(rows, len(rows))), "part", "offset", "start"
    )
    write_token_files(
        docs, str(output_dir), get_tokenizer_path(), end_id=2, block_ids=50_000
    )
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)
    files = sorted(output_dir.glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]
