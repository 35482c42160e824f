"""Helpers for running work that Spark expressions cannot do, such as image processing and model calls, in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import feltwork

Record = dict[str, Any]

_MAX_BATCH_ROWS = 4096
_MAX_BATCH_BYTES = 32 << 20


def register_helpers_by_value() -> None:
    """Pickle this package's helpers by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(feltwork)


def batch_records(records: Iterable[Record], max_rows: int) -> Iterator[list[Record]]:
    """Yield batches of up to ``max_rows`` records, flushing early when string and binary values reach the size limit."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += sum(
            len(value) for value in record.values() if isinstance(value, (bytes, str))
        )
        if len(batch) >= max_rows or batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` in Arrow batches, keeping batch size bounded even for large images."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist(batch, arrow_schema)
            for batch in batch_records(results, _MAX_BATCH_ROWS)
        )

    register_helpers_by_value()
    return df.mapInArrow(process_partition, schema)
