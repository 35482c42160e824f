"""Split log files into pieces of complete, numbered hands in a single read.

A small file becomes one piece. A large file is read in parallel, in blocks that start at a hand header prefix. Each
block is materialized with its hand count, and a prefix sum over those counts numbers the hands. In the rare case that
a hand spans a block boundary, its text is carried over to the block in which it ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lead,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from feltwork.functions.log_format import HAND_HEADER_PREFIX
from feltwork.operators.hands import complete_hands_prefix, split_hand_texts
from feltwork.schemas import LOG_MANIFEST
from feltwork.session import setting
from feltwork.sources.listing import ListedFile
from feltwork.sources.scans import FolderReader, FileChangePolicy, apply_change_policy
from feltwork.sources.scratch import materialize

PIECE_BYTES = 16 << 20

_BOM = "\N{BYTE ORDER MARK}"
_BOM_BYTES = len(_BOM.encode())


def decode_content(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with UTF-8 decoded ``text``, substituting the replacement character for invalid bytes."""
    return files_df.withColumn(
        "text", make_valid_utf8(col("content").cast("string"))
    ).drop("content")


def log_pieces(
    reader: FolderReader, piece_bytes: int, page: Sequence[ListedFile]
) -> DataFrame:
    """Read one page of files as ``(path, length, modified, text, first_hand_no)`` rows."""
    split_threshold = max(piece_bytes, _BOM_BYTES)
    small_files_df = reader.whole_files(
        [file for file in page if file.length <= split_threshold]
    )
    pieces_df = decode_content(small_files_df).withColumn("first_hand_no", lit(0))
    large_files = [file for file in page if file.length > split_threshold]
    records_df = reader.records(large_files, HAND_HEADER_PREFIX)
    if records_df is None:
        return pieces_df
    spark = reader.spark
    max_partitions = max(
        sum(file.length for file in large_files) // PIECE_BYTES + len(large_files),
        spark.sparkContext.defaultParallelism,
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", piece_bytes):
        with setting(spark, "spark.sql.files.maxPartitionNum", max_partitions):
            blocks_df = materialize(_parse_blocks(records_df))
    return pieces_df.unionByName(_assemble_pieces(blocks_df, reader.on_change))


def _concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], separator
    )


def _parse_blocks(records_df: DataFrame) -> DataFrame:
    """Split each block into complete hands (``finished``) and a remainder (``rest``), with hand and byte counts."""
    block_keys = [*LOG_MANIFEST.names, "start"]
    header_prefix = when(col("start") > 0, HAND_HEADER_PREFIX).otherwise("")
    raw_df = records_df.groupBy(*block_keys).agg(
        concat(
            header_prefix, _concat_ordered("order", "text", HAND_HEADER_PREFIX)
        ).alias("raw")
    )
    decoded_df = raw_df.select(
        *block_keys,
        octet_length("raw").alias("n_bytes"),
        make_valid_utf8("raw").alias("text"),
    )
    complete_text = col("finished")
    # A byte-order mark (BOM) followed only by blank lines counts as a separate hand, although it is later rejected.
    n_hands_with_bom = when(
        (col("start") == 0) & (complete_text != ""),
        size(split_hand_texts(concat(lit(_BOM), complete_text))),
    )
    return decoded_df.withColumn("finished", complete_hands_prefix("text")).select(
        *block_keys,
        "n_bytes",
        "finished",
        substr("text", length(complete_text) + 1).alias("rest"),
        (complete_text != "").alias("has_break"),
        size(split_hand_texts(complete_text)).alias("n_hands"),
        n_hands_with_bom.alias("n_hands_after_mark"),
    )


def _assemble_pieces(blocks_df: DataFrame, on_change: FileChangePolicy) -> DataFrame:
    """Build one piece for each block in which a hand ends. The per-file windows shuffle only one small row per block.

    Spark's text source drops a leading BOM and a trailing delimiter at the end of a file. The difference between the
    listed length and the bytes read (``missing``) determines which to restore; any other value means the file changed.
    """
    file_window = Window.partitionBy("path")
    missing_bytes = col("missing")
    is_last_block = col("last")
    running_window = file_window.orderBy("start")
    has_bom = missing_bytes.isin(_BOM_BYTES, _BOM_BYTES + len(HAND_HEADER_PREFIX))
    n_hands = coalesce(when(has_bom, col("n_hands_after_mark")), "n_hands")
    block_stats_df = blocks_df.drop("finished").withColumns(
        {
            "missing": col("length") - F.sum("n_bytes").over(file_window),
            "last": lead("start").over(running_window).isNull(),
        }
    )
    ends_hand = col("has_break") | is_last_block
    numbered_df = block_stats_df.withColumns(
        {
            "piece": count_if(ends_hand).over(running_window),
            "first_hand_no": (F.sum(n_hands).over(running_window) - n_hands),
        }
    )
    grouped_remainders = numbered_df.filter(col("rest") != "").groupBy(
        "path", (col("piece") + 1).alias("piece")
    )
    carryover_df = grouped_remainders.agg(
        _concat_ordered("start", "rest", "").alias("passed_on")
    )
    piece_metadata_df = numbered_df.filter(ends_hand).join(
        carryover_df, ["path", "piece"], "left"
    )
    text = concat_ws(
        "",
        when(has_bom & (col("piece") == 1), _BOM),
        "passed_on",
        "finished",
        when(is_last_block, col("rest")),
        when(
            is_last_block & (missing_bytes >= len(HAND_HEADER_PREFIX)),
            HAND_HEADER_PREFIX,
        ),
    )
    pieces_df = blocks_df.select("path", "start", "finished").join(
        materialize(piece_metadata_df), ["path", "start"]
    )
    validated_df = apply_change_policy(
        pieces_df.withColumn("text", text),
        has_bom | missing_bytes.isin(0, len(HAND_HEADER_PREFIX)),
        "text",
        on_change,
    )
    return validated_df.select(
        *LOG_MANIFEST.names, "text", col("first_hand_no").cast("int")
    )
