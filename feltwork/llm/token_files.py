"""Read and write a corpus as range-coded token ids, sorted by ``doc_id``.

The output directory has one file per ``doc_id`` range, ordered by file name. A file is a sequence of *segments*, each
holding consecutive whole documents: their ids, their lengths, and their tokens as ``range_coder`` blocks. Parquet is
the container format, so any storage that Spark supports works, and failed or retried tasks leave no partial output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from feltwork.llm.arrays import (
    to_list_array,
    get_lengths,
    lengths_to_offsets,
    broadcast_cached,
    pieces,
)
from feltwork.llm.columns import set_aside
from feltwork.llm.range_coder import (
    TOKENS_PER_BLOCK,
    CorruptBlockError,
    checksum,
    decode_block,
    encode_block,
)
from feltwork.llm.tokenization import TextEncoder
from feltwork.operators.workers import register_helpers_by_value

_SEGMENT_TEXT_BYTES = 1 << 22
_SEGMENT_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each text with the tokenizer at the local ``tokenizer_path``, append ``end_id`` and write the ids.

    ``path`` must not exist yet. A null or empty text produces only the end id, and texts are never truncated. Every row
    is written, including duplicates: null ids sort first, and rows with the same id are ordered by the hash of their
    text. Other columns are ignored, and empty input creates a directory with no segments.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    get_encoder = broadcast_cached(docs.sparkSession, encoder)
    vocab_size = max(len(encoder.token_bytes), end_id + 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"], offset = "false", 0
        for batch in batches:
            for chunk in pieces(
                get_lengths(batch["text"]), _SEGMENT_TEXT_BYTES, len(batch)
            ):
                ids, lengths = get_encoder().encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                blocks = [
                    encode_block(ids[i : i + block_ids], vocab_size)
                    for i in range(0, len(ids), block_ids)
                ]
                segment = (
                    offset,
                    len(ids),
                    batch["doc_id"][chunk].to_pylist(),
                    (lengths + 1).tolist(),
                    blocks,
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_SEGMENT_SCHEMA.names, segment))], _SEGMENT_SCHEMA
                )
                offset += len(ids)

    texts_df = set_aside(docs, "doc_id", "text").select(
        col("doc_id").cast("long"), "text"
    )
    sort_cols = col("doc_id"), xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    segments_df = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    ).withColumn("part", spark_partition_id())
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    segments_df.write.options(**options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode token files into ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    If ``with_ids`` is false, every block is still decoded and verified, but the ids are not returned from the task. A
    corrupt block fails the read.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _decode_segment(batch[i : i + 1].to_pylist()[0], with_ids)
                for i in range(len(batch))
            )

    register_helpers_by_value()
    segments_df = spark.read.schema(
        from_arrow_schema(_SEGMENT_SCHEMA).add("part", "integer")
    ).parquet(path)
    # There is one total per file, so the unpartitioned window and the broadcast are bounded by the file count.
    file_totals_df = segments_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    file_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    joined_df = segments_df.join(
        broadcast(file_totals_df.select("part", file_offset.alias("before"))), "part"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return joined_df.withColumn("offset", col("before") + col("offset")).mapInArrow(
        decode_partition, schema
    )


def _decode_segment(segment: dict, with_ids: bool) -> pa.RecordBatch:
    ids = np.concatenate([decode_block(block) for block in segment["blocks"]])
    offsets = lengths_to_offsets(segment["lengths"])
    if offsets[-1] != len(ids):
        raise CorruptBlockError("a segment's blocks do not add up to its documents")
    columns = {
        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
        "start": segment["offset"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids_crc32": pa.array(
            [checksum(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        ),
    }
    return pa.record_batch(
        columns | ({"ids": to_list_array(ids, segment["lengths"])} if with_ids else {})
    )
