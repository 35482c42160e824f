"""Mix data sources according to target weights that change over the course of training.

A source's schedule lists its weight at equally spaced points from the start of training (position 0) to the end
(position 1), with linear interpolation between them. The area under a schedule is the source's share of the mix, and
the area up to a position determines how many of its words should be consumed by then. Each source's documents follow
the same pseudo-random order in every epoch, and a document's position is where that cumulative word count reaches the
document's midpoint. Sorting by position therefore interleaves the sources on schedule, without sequential sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    shiftright,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feltwork.llm.columns import let, restore_columns, set_aside
from feltwork.operators.joins import lookup_join
from feltwork.operators.ordered import OrderedSequences
from feltwork.sources.scratch import materialize

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Large enough for about a million file names.
_FILE_LIST_BYTES = 256 << 20
_DECIMAL_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``budget`` is the number of words to sample, as a multiple of the corpus size, and ``max_epochs`` limits the passes
    over each source. ``seed`` fixes the document order. Each source is processed in ``2 ** queue_bits`` parallel hash
    buckets, so even the largest source is spread over that many tasks; ``queue_bits`` does not affect the result.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    queue_bits: int = 12


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` to the sources round-robin, in code point order with null last.

    Returns one ``(source, schedule)`` row per distinct source. Text and other columns are ignored, and empty input
    produces empty output.
    """
    sources_df = set_aside(docs, "source").select("source").distinct()
    ordering = OrderedSequences(["corpus"], ["unnamed", "source"])
    sliced = ordering.cut(
        sources_df.withColumns({"corpus": lit(0), "unnamed": col("source").isNull()})
    )
    ranked_df = ordering.running_sum(sliced, {"rank": lit(1)})
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked_df.select(
        "source",
        schedule_array[((col("rank") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def schedule_documents(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions``, with one position per time a document is sampled.

    ``schedules`` has ``source`` and ``schedule``, a list of weights; a single weight is a constant schedule, and null
    or negative weights count as 0. Sizes are word counts, split on ASCII whitespace. The budget is allocated to targets
    by weight, capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    Documents are never split, whatever their length, so a source misses its target by at most half a document.

    A null source is treated like any other. Sources without a schedule and null or empty texts are never sampled.
    Duplicate rows and rows with a null id are separate documents; the order of identical rows does not matter, so
    reruns are deterministic. Other columns pass through unless their names collide with the new ones, and empty input
    produces empty output.
    """
    df = set_aside(docs, "doc_id", "text", "source").withColumns(
        {
            "origin": struct("source"),
            "size": coalesce(regexp_count("text", lit(_TOKEN_PATTERN)), lit(0)).cast(
                "long"
            ),
            "ticket": xxhash64("doc_id", "text", lit(config.seed)),
        }
    )
    df = df.withColumn("stretch", shiftright("ticket", 64 - config.queue_bits))
    bucket_sizes_df = materialize(
        df.groupBy("origin", "stretch").agg(F.sum("size").alias("words"))
    )
    bucket_offset = F.sum("words").over(
        _cumulative_window("origin").orderBy("stretch")
    ) - col("words")
    offsets_df = bucket_sizes_df.select(
        "origin", "stretch", bucket_offset.alias("stretch_start")
    )
    joined_df = df.join(
        materialize(
            offsets_df.join(
                _compute_source_targets(bucket_sizes_df, schedules, config), "origin"
            )
        ),
        ["origin", "stretch"],
    )

    cumulative_size = F.sum("size").over(
        _cumulative_window("origin", "stretch").orderBy("ticket", "doc_id", "size")
    )
    with_midpoint_df = joined_df.withColumn(
        "middle", col("stretch_start") + cumulative_size - col("size") / 2
    )
    epoch_offsets = array(
        *(
            col("middle") + epoch * col("source_size")
            for epoch in range(config.max_epochs)
        )
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _inverse_cdf(offset / col("target"))
    )
    scheduled_df = with_midpoint_df.withColumn("positions", positions)
    return restore_columns(
        scheduled_df, docs.columns, "size", "source_size", "target", "positions"
    )


def sort_into_training_order(scheduled_df: DataFrame) -> DataFrame:
    """Return one row per sampled copy of a document, with ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by ``doc_id`` and epoch. When the result is written, the files are in training order.
    """
    df = set_aside(scheduled_df, "doc_id", "positions")
    exploded_df = df.select("*", posexplode("positions").alias("epoch", "position"))
    sorted_df = exploded_df.orderBy("position", "doc_id", "epoch")
    return restore_columns(sorted_df, scheduled_df.columns, "epoch", "position").drop(
        "positions"
    )


def mix_documents(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``docs`` sampled, repeated and ordered according to the curriculum, with only the original columns.

    Edge cases are handled as in ``schedule_documents``, and every column passes through regardless of its name. After
    the result is written, use ``with_stored_positions`` to recover the order.
    """
    df = set_aside(docs, "doc_id", "text", "source")
    return restore_columns(
        sort_into_training_order(schedule_documents(df, schedules, config)),
        docs.columns,
    )


def with_stored_positions(docs: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based index of each row in data that was sorted and then stored.

    Spark reads files in arbitrary order, so rows read directly from Parquet are ordered by part file number and row
    index. Other inputs are ordered by partition. Every input row produces one output row, and empty input produces
    empty output. Other columns pass through unless one is named ``position``. Text is never shuffled.
    """
    df = set_aside(docs)
    try:
        df = df.withColumns(
            {"file": col("_metadata.file_path"), "place": col("_metadata.row_index")}
        )
        part_number = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    except AnalysisException:
        row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        df, part_number = materialize(
            df.withColumns({"file": spark_partition_id(), "place": row_index})
        ), col("file")
    file_counts_df = df.groupBy("file").agg((F.max("place") + 1).alias("n_rows"))
    ordering = OrderedSequences(["corpus"], ["number", "file"])
    sliced = ordering.cut(
        file_counts_df.withColumns({"corpus": lit(0), "number": part_number})
    )
    end_offsets_df = materialize(
        ordering.running_sum(sliced, {"end": col("n_rows")}).select(
            "file", "n_rows", "end"
        )
    )
    joined_df = lookup_join(df, end_offsets_df, ["file"], max_bytes=_FILE_LIST_BYTES)
    position = col("end") - col("n_rows") + col("place")
    return restore_columns(
        joined_df.withColumn("position", position), docs.columns, "position"
    )


def _cumulative_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each source's ``knots`` (at least two weights), cumulative ``areas`` per knot, and mean ``weight``."""
    deduplicated_df = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max("schedule").alias("schedule")
    )
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    knots = when(size("schedule") == 1, concat(weights, weights)).otherwise(weights)

    def cumulative_area(knot: Column, index: Column) -> Column:
        total = aggregate(
            F.slice("knots", 1, index + 1), lit(0.0), lambda acc, weight: acc + weight
        )
        return total - (col("knots")[0] + knot) / 2

    curves_df = deduplicated_df.filter(size("schedule") > 0).select(
        "origin", knots.alias("knots")
    )
    curves_df = curves_df.withColumn("areas", transform("knots", cumulative_area))
    return curves_df.withColumn("weight", element_at("areas", -1) / (size("knots") - 1))


def _compute_source_targets(
    bucket_sizes_df: DataFrame, schedules: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's curve, size and target, raising the words per unit weight until no new source is capped."""
    source_sizes_df = bucket_sizes_df.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources_df = materialize(
        source_sizes_df.join(_integrate_schedules(schedules), "origin", "left").fillna(
            {"weight": 0.0}
        )
    )
    weight = col("weight")
    max_words = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight).cast(_DECIMAL_TYPE)),
        )
        total_words, capped_words, uncapped_weight = (
            float(value or 0) for value in sources_df.agg(*sums).first()
        )
        next_words_per_weight = (
            (total_words * config.budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _inverse_cdf(quantile: Column) -> Column:
    """Return the position where the normalized area under the row's schedule reaches ``quantile``.

    Within a segment, this requires solving a quadratic.
    """
    knots, areas = col("knots"), col("areas")
    target_area = quantile * element_at(areas, -1)
    n_segments = size(knots) - 1

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = target_area - areas[segment]
        start_height = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        end_height = sqrt(
            greatest(start_height * start_height + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            segment
            + coalesce(
                try_divide(2 * remaining_area, start_height + end_height), lit(0.0)
            )
        ) / n_segments

    return let(
        size(
            F.filter(
                F.slice(areas, 2, n_segments - 1), lambda area: area <= target_area
            )
        ),
        solve_in_segment,
    )
