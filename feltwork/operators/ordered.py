"""Running sums, running maxima and exact medians for skewed keys whose rows do not fit in one task.

A window partitioned by player or stream sends all of that key's rows to one task. This module instead range-partitions
the rows into slices of similar size. Each slice evaluates its own window, and a key that spans several slices carries
one summary row over from each to the next. At most one key crosses each boundary, so there are fewer carry-over rows
than slices and they are safe to broadcast. They are computed eagerly, once, so the final plan has one scan and one
shuffle of the rows regardless of the number of running aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from feltwork.operators.joins import skew_join
from feltwork.sources.scratch import materialize

SLICE_COLUMN = "_slice"
SPANS_COLUMN = "_spans"
_RUN_COLUMN = "_run"


def _running_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _materialize_and_broadcast(df: DataFrame) -> DataFrame:
    """Collect a DataFrame with at most one row per slice to the driver and mark it for broadcast."""
    return broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


@dataclass(frozen=True)
class OrderedSequences:
    """Running aggregates per non-null ``keys`` value in ascending ``order``, which must break all relevant ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def spread(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` and add the slice id. Boundaries are sampled, so evaluate the result only once."""
        return df.repartitionByRange(*self.keys, *self.order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition and materialize ``df`` so that every later step sees the same slice boundaries."""
        return self.mark_spanning(materialize(self.spread(df)))

    def mark_spanning(self, materialized: DataFrame) -> DataFrame:
        """Flag the keys that span several materialized slices. Only these need carry-over values."""
        key = struct(*self.keys)
        boundary_keys = materialized.groupBy(SLICE_COLUMN).agg(
            array_distinct(array(F.min(key), F.max(key))).alias("keys")
        )
        span_flags = (
            boundary_keys.select(inline("keys"))
            .coalesce(1)
            .groupBy(*self.keys)
            .agg((count("*") > 1).alias(SPANS_COLUMN))
        )
        return materialized.join(
            _materialize_and_broadcast(span_flags.filter(SPANS_COLUMN)),
            list(self.keys),
            "left",
        )

    def running_sum(
        self,
        sliced: DataFrame,
        values: Mapping[str, Column],
        restart: Column | None = None,
    ) -> DataFrame:
        """Add the running sum of each value. A row where ``restart`` is true starts a new sum that includes it."""
        return self._accumulate(
            sliced, values, F.sum, lambda a, b: coalesce(a + b, a, b), restart
        )

    def running_max(self, sliced: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the running maximum of each value."""
        return self._accumulate(sliced, values, F.max, greatest, None)

    def _accumulate(
        self,
        sliced: DataFrame,
        values: Mapping[str, Column],
        agg_func: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        restart: Column | None,
    ) -> DataFrame:
        partition_cols = [*self.keys, SLICE_COLUMN]
        df, run_id, window = (
            sliced.withColumns(dict(values)),
            lit(0),
            _running_window(partition_cols, self.order),
        )
        if restart is not None:
            run_id, window = count_if(restart).over(window), _running_window(
                [*partition_cols, _RUN_COLUMN], self.order
            )
        local_totals = df.withColumn(_RUN_COLUMN, run_id).withColumns(
            {name: agg_func(name).over(window) for name in values}
        )
        carry_over = _materialize_and_broadcast(
            self._carried(
                df.filter(SPANS_COLUMN).withColumn(_RUN_COLUMN, run_id),
                list(values),
                agg_func,
            )
        )
        combined_cols = {
            name: combine(
                when(col(_RUN_COLUMN) == 0, col(f"_carried_{name}")), col(name)
            )
            for name in values
        }
        return (
            local_totals.join(carry_over, partition_cols, "left")
            .withColumns(combined_cols)
            .select(*df.columns)
        )

    def _carried(
        self, df: DataFrame, value_cols: list[str], agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """For each slice that continues a key, return the running aggregates at the end of the key's previous slice."""
        partition_cols = [*self.keys, SLICE_COLUMN]
        run_totals = df.groupBy(*partition_cols, _RUN_COLUMN).agg(
            *(agg_func(name).alias(name) for name in value_cols)
        )
        last_runs = run_totals.groupBy(*partition_cols).agg(
            F.max(_RUN_COLUMN).alias(_RUN_COLUMN),
            *(max_by(name, _RUN_COLUMN).alias(name) for name in value_cols),
        )
        linked_slices = last_runs.withColumns(
            {
                "_next": lead(SLICE_COLUMN).over(
                    Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
                ),
                "_chain": F.sum(_RUN_COLUMN).over(
                    _running_window(self.keys, [SLICE_COLUMN])
                ),
            }
        )
        cross_slice_window = _running_window([*self.keys, "_chain"], [SLICE_COLUMN])
        totals = linked_slices.select(
            *self.keys,
            "_next",
            *(
                agg_func(name).over(cross_slice_window).alias(f"_carried_{name}")
                for name in value_cols
            ),
        )
        return totals.filter(col("_next").isNotNull()).withColumnRenamed(
            "_next", SLICE_COLUMN
        )


def exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the median of the non-null ``value_col`` per key, using ``weight_col`` as each row's frequency.

    An even count averages the two middle values. Unlike the built-in, this never collects a key's values in one task.
    """
    histogram = (
        counts.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias("_n"))
    )
    sequences = OrderedSequences(keys, [value_col])
    sliced = sequences.cut(histogram)
    key_totals = sliced.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    cumulative = skew_join(
        sequences.running_sum(sliced, {"_up_to": col("_n")}), key_totals, keys
    )
    cumulative_count = col("_up_to")
    total_count = col("_all")
    middle_rows = cumulative.filter(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - col("_n")) <= total_count)
    )
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))
