"""Size-bounded sharding with extendible hashing, implemented with DataFrame operations.

A shard contains all documents that share a hash prefix. A bucket splits on its next bit only when it exceeds the byte
limit, so other shards are unaffected as the corpus grows. The directory maps hash prefixes to shards. It is built from
hashes and sizes alone, one level at a time: the first level is deep enough for uniformly distributed data, and each
later level extends only the slots that are still oversized, so a single hot spot does not double the whole directory.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    row_number,
    rpad,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from feltwork.llm.columns import restore_columns, set_aside
from feltwork.operators.joins import lookup_join, skew_join
from feltwork.sources.scratch import materialize

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 62

_SHARD_COLUMNS = ("shard", "depth", "n_bytes")
# Extra bits per level beyond what its data size requires, so that random skew rarely forces another level.
_HEADROOM_BITS = 2


class _DirectoryLevel(NamedTuple):
    """The directory ``entries`` for ``depth``-bit prefixes, and whether any is an unsplittable, oversized bucket."""

    depth: int
    entries: DataFrame
    overflows: bool


def shard_hash(*extra_cols: str) -> Column:
    """Return a row's ``HASH_BITS``-bit shard hash. It includes the id, so duplicate texts spread like other rows."""
    return shiftrightunsigned(xxhash64("doc_id", "text", *extra_cols), 64 - HASH_BITS)


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (``h`` plus the hash prefix), its ``depth`` in bits, and the text's UTF-8 ``n_bytes`` to ``docs``.

    Each shard holds at most ``max_bytes`` of text, except that a larger document gets its own shard. Rows with the
    same id and text share a hash and are colocated; if they alone exceed the limit, they are split into overflow shards
    named ``<shard>-<input partition>-<number>``. Null ids are hashed like any other value, null and empty texts count
    as zero bytes, and empty input gives empty output. Other columns pass through unless their names match the new ones.
    """
    return restore_columns(
        _compute_shard_assignments(docs, max_bytes)[0], docs.columns, *_SHARD_COLUMNS
    )


def gather_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, ordered: bool = False
) -> DataFrame:
    """Assign shards like ``assign_shards``, including its edge cases, and repartition to colocate each shard's rows.

    Each partition is a hash prefix covering about one shard of data, so the partition count scales with the corpus
    regardless of the session's shuffle partition setting. If ``ordered`` is true, ``position`` is included in the hash
    and each shard is sorted by it. Every shard is then a uniform sample of the global order, and repeats of a document
    are spread across shards.
    """
    sort_cols = ["position"] if ordered else []
    sharded_df, partition_bits = _compute_shard_assignments(docs, max_bytes, *sort_cols)
    prefix = conv(
        rpad(translate("shard", "h", "0"), partition_bits + 1, "0"), 2, 10
    ).cast("int")
    partition_id = when(col("shard").contains("-"), F.hash("shard")).otherwise(prefix)
    return restore_columns(
        sharded_df.repartitionById(
            1 << partition_bits, partition_id
        ).sortWithinPartitions("shard", *sort_cols),
        docs.columns,
        *_SHARD_COLUMNS,
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write ``docs`` to the new directory ``path`` as one Parquet file per shard, and return the written rows.

    Edge cases and extra columns are handled as in ``assign_shards``. Empty input creates a directory with no shards.
    """
    sharded_df = gather_shards(docs, max_bytes)
    sharded_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int, *extra_hash_cols: str
) -> tuple[DataFrame, int]:
    """Return the sharded rows (in ``set_aside`` form) and the depth at which uniformly distributed data would fit."""
    if max_bytes <= 0:
        raise ValueError("a shard must be allowed at least one byte")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    df = set_aside(docs, "doc_id", "text", *extra_hash_cols).withColumns(
        {"hash": shard_hash(*extra_hash_cols), "n_bytes": n_bytes}
    )
    levels = _build_directory(materialize(df.select("hash", "n_bytes")), max_bytes)
    for level in levels:
        entries_df = level.entries.select(
            "slot", col("entry").alias(f"entry_{level.depth}")
        )
        df = lookup_join(
            df.withColumn("slot", _prefix_key(level.depth)),
            entries_df,
            ["slot"],
            "left",
        )
    entry = coalesce(*(f"entry_{level.depth}" for level in levels))
    prefix = substr(F.bin(entry.bucket), lit(2))
    df = df.withColumns({"shard": concat(lit("h"), prefix), "depth": length(prefix)})
    if any(level.overflows for level in levels):
        df = df.filter(~entry.overflows).unionByName(
            _split_overflow_buckets(df.filter(entry.overflows), max_bytes)
        )
    return df, levels[0].depth - _HEADROOM_BITS


def _prefix_key(depth: int) -> Column:
    """Return the first ``depth`` hash bits, with a leading 1 bit to distinguish prefixes of different lengths."""
    return shiftright("hash", HASH_BITS - depth).bitwiseOR(1 << depth)


def _build_directory(pending_df: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    levels = []
    depth = 0
    max_slot_bytes = pending_df.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        level_bits = min(
            HASH_BITS - depth,
            (max_slot_bytes // max_bytes).bit_length() + _HEADROOM_BITS,
        )
        depth += level_bits
        slotted_df = pending_df.withColumn("slot", _prefix_key(depth))
        entries_df = materialize(
            _build_directory_entries(slotted_df, level_bits, max_bytes)
        )
        is_unassigned = col("entry").isNull()
        max_slot_bytes, has_overflow = entries_df.agg(
            F.max(when(is_unassigned, col("load"))), bool_or("entry.overflows")
        ).first()
        levels.append(_DirectoryLevel(depth, entries_df, bool(has_overflow)))
        if max_slot_bytes is None:
            return levels
        pending_df = materialize(
            skew_join(
                slotted_df,
                entries_df.filter(is_unassigned).select("slot"),
                ["slot"],
                "left_semi",
            )
        )


def _build_directory_entries(
    slotted_df: DataFrame, level_bits: int, max_bytes: int
) -> DataFrame:
    """Map each occupied slot to the shortest prefix within its last ``level_bits`` bits that fits or cannot be split."""
    slot_stats_df = slotted_df.groupBy("slot").agg(
        F.sum("n_bytes").alias("load"),
        count("*").alias("n_rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = array(*(shiftright("slot", shift) for shift in range(level_bits + 1)))
    slot_prefixes_df = slot_stats_df.withColumn("bucket", explode(prefixes))
    fits = F.sum("load") <= max_bytes
    has_single_hash = F.min("lowest") == F.max("highest")
    entry = struct("bucket", (~fits & (F.sum("n_rows") > 1)).alias("overflows"))
    buckets_df = slot_prefixes_df.groupBy("bucket").agg(
        when(fits | has_single_hash, entry).alias("entry")
    )
    candidates_by_slot = skew_join(slot_prefixes_df, buckets_df, ["bucket"]).groupBy(
        "slot"
    )
    return candidates_by_slot.agg(
        F.min("entry").alias("entry"), F.max("load").alias("load")
    )


def _split_overflow_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split duplicate rows into shards that fit. Rows are numbered per input partition, so no task gets them all."""
    window = Window.partitionBy("shard", "part").orderBy("hash")
    overflow_index = floor(
        (row_number().over(window) - 1)
        / greatest(floor(max_bytes / col("n_bytes")), lit(1))
    )
    numbered_df = df.withColumn("part", spark_partition_id()).withColumn(
        "number", overflow_index
    )
    return numbered_df.withColumn(
        "shard", concat_ws("-", "shard", "part", "number")
    ).drop("part", "number")
