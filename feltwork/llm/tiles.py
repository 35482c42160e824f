"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feltwork.operators.joins import skew_join

TILE_KEY = ("low_block", "high_block")


def assign_blocks(
    members_df: DataFrame,
    group_col: str,
    load: Column,
    target_load: int,
    passive: Column,
) -> DataFrame:
    """Hash-partition each group's ``(node, class_id)`` members into blocks with a ``load`` of about ``target_load``.

    Two members need no comparison if they share a class or are both ``passive``. The largest such set is the group's
    core. It gets its own blocks, which are paired only with non-core blocks. Groups with only core members are dropped.
    """
    load_aggs = F.sum(load).alias("load"), F.sum(load * passive.cast("int")).alias(
        "passive_load"
    )
    class_loads_df = members_df.groupBy(group_col, "class_id").agg(*load_aggs)
    core_load = greatest(F.max("load"), F.sum("passive_load"))
    layouts_df = class_loads_df.groupBy(group_col).agg(
        when(
            F.max("load") == core_load, F.max(struct("load", "class_id"))["class_id"]
        ).alias("core_class"),
        ceil(core_load / target_load).alias("core_blocks"),
        ceil((F.sum("load") - core_load) / target_load).alias("stray_blocks"),
    )
    in_core = coalesce(col("class_id") == col("core_class"), passive)
    num_core_blocks = col("core_blocks")
    num_non_core_blocks = col("stray_blocks")
    block = when(
        in_core, num_non_core_blocks + pmod(xxhash64("node"), num_core_blocks)
    ).otherwise(pmod(xxhash64("node"), num_non_core_blocks))
    num_partners = when(in_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + num_core_blocks
    )
    joined_df = skew_join(
        members_df, layouts_df.filter(num_non_core_blocks > 0), [group_col]
    )
    return joined_df.select(
        *members_df.columns, block.alias("block"), num_partners.alias("partners")
    )


def into_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each row into one tile, keyed by ``TILE_KEY``, for every block its own block is paired with."""
    exploded_df = blocked_df.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile_key_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return exploded_df.withColumns(tile_key_cols).drop("partner", "partners")
