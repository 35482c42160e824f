"""Find and collapse repeated word sequences, such as those produced by looping text generators and scrapers.

A *run* is a word sequence with smallest period ``q`` that is at least ``2 * q`` words long and cannot be extended in
either direction. Each text is exploded into overlapping tiles, once per power-of-two range of periods. Tiles are
searched independently, and their fragments are shuffled by document and period and then merged. Words are compared
exactly, and there is no upper limit on period or run length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from feltwork.llm.arrays import (
    make_batched_udf,
    get_lengths,
    lengths_to_offsets,
    pieces,
)
from feltwork.llm.columns import (
    document_key,
    join_sparse,
    let,
    restore_columns,
    set_aside,
)
from feltwork.llm.period_tiles import find_candidate_boundaries, find_tile_fragments
from feltwork.schemas import LONG, build_schema
from feltwork.sources.scratch import materialize

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_FRAGMENT_SCHEMA = build_schema(period=LONG, start=LONG, end=LONG)
_SYMBOL_BYTES = 4
_CHUNK_BYTES = 1 << 20
# Minimum tile length in boundary spacings. This limits the overlap with neighbouring tiles to half a tile.
_SPACINGS_PER_TILE = 8


@dataclass(frozen=True)
class TilingConfig:
    """Settings for run detection. A run has at least ``min_length`` words; the rest only affect work distribution.

    Each tile covers at least ``tile_words`` words. Tiles of texts longer than ``spread_words`` words are repartitioned
    across the cluster; all others are processed by the task that created them, so they are never shuffled.
    """

    min_length: int = 12
    tile_words: int = 2048
    spread_words: int = 1 << 16

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.tile_words < 1:
            raise ValueError("a run has at least two words, and a tile at least one")


def find_runs(docs: DataFrame, tiling: TilingConfig = TilingConfig()) -> DataFrame:
    """Return one row per run, with ``doc_id``, ``start`` (zero-based word index), ``length`` and ``period``.

    Words are split on ASCII whitespace. Null or empty texts have no runs, and long texts are never truncated.
    Duplicate rows yield their runs once, while rows with a null or shared id and different texts are searched
    separately. Other columns are ignored, and empty input gives empty output.
    """
    return _compute_runs(_with_document_key(docs), tiling).select(
        "doc.doc_id", "start", "length", "period"
    )


def collapse_runs(docs: DataFrame, tiling: TilingConfig = TilingConfig()) -> DataFrame:
    """Add ``runs``, sorted by start and then period, and the ``collapsed`` text to ``docs``.

    A word is removed if it falls after the first period of any run containing it; the remaining words are joined by
    single spaces. There is one output row per input row, so duplicate rows, null ids and empty input need no special
    handling. A null or empty text has no runs and collapses to the empty string, and long texts are never truncated.
    Other columns pass through unless their names collide with the new ones.
    """
    keyed_docs = _with_document_key(docs)
    with_runs = join_sparse(
        keyed_docs,
        materialize(_aggregate_runs_by_document(_compute_runs(keyed_docs, tiling))),
        "doc",
    )

    def join_kept_words(words: Column) -> Column:
        segments = transform(
            "kept", lambda span: F.slice(words, span.start + 1, span.end - span.start)
        )
        tail = F.slice(words, col("tail") + 1, size(words) - col("tail"))
        return array_join(concat(flatten(segments), tail), " ")

    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    collapsed_text = let(
        regexp_extract_all("text", lit(TOKEN_PATTERN), 0), join_kept_words
    )
    new_columns = {
        "runs": coalesce("runs", array()),
        "collapsed": when(col("runs").isNull(), normalized_text).otherwise(
            collapsed_text
        ),
    }
    return restore_columns(
        with_runs.withColumns(new_columns), docs.columns, *new_columns
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return set_aside(docs, "doc_id", "text").withColumn("doc", document_key())


def _compute_runs(keyed_docs: DataFrame, tiling: TilingConfig) -> DataFrame:
    first_pass = materialize(_tiles_to_fragments(_build_tiles(keyed_docs, tiling)))
    deferred = (
        first_pass.filter("deferred")
        .drop(*_FRAGMENT_SCHEMA.names)
        .withColumn("deferred", lit(False))
    )
    second_pass = _tiles_to_fragments(deferred.repartition("doc", "scale", "origin"))
    fragments = (
        first_pass.filter(~col("deferred"))
        .unionByName(second_pass)
        .select("doc", *_FRAGMENT_SCHEMA.names)
    )
    runs = _merge_fragments(fragments.distinct())
    return runs.filter(
        col("length") >= greatest(lit(tiling.min_length), 2 * col("period"))
    )


def _encode_as_symbols(texts: pa.Array) -> pa.Array:
    """Dictionary-encode each text as one 32-bit id per word. Within a text, equal ids mean equal words."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = (lengths_to_offsets(get_lengths(words)) * _SYMBOL_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(word_ids)]
    )


def _build_tiles(keyed_docs: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Split each text into overlapping tiles, one set per range of periods ``[scale, 2 * scale)``.

    A tile's ``symbols`` start at word ``origin``. It covers ``core`` words after the first ``lead`` words, and includes
    enough context to extend their matches by one ``spacing`` in either direction.
    """
    n_words, scale, spacing, core = map(col, ("n_words", "scale", "spacing", "core"))
    encoded = keyed_docs.select(
        "doc",
        make_batched_udf(_encode_as_symbols, "binary", _CHUNK_BYTES)(col("text")).alias(
            "whole"
        ),
    )
    with_word_count = encoded.withColumn(
        "n_words", floor(octet_length("whole") / _SYMBOL_BYTES)
    )
    scales = F.filter(
        lit([1 << exponent for exponent in range(29)]),
        lambda min_period: 2 * min_period <= n_words,
    )
    per_scale = with_word_count.withColumn("scale", explode(scales))
    per_scale = per_scale.withColumn(
        "spacing", greatest(scale, lit((tiling.min_length + 1) // 2)).cast("long")
    )
    per_scale = per_scale.withColumn(
        "core", greatest(spacing * _SPACINGS_PER_TILE, lit(tiling.tile_words))
    )

    def split_into_tiles(doc_symbols: Column) -> Column:
        def build_tile(start: Column) -> Column:
            origin = greatest(start - spacing, lit(0))
            end = least(start + core + 2 * scale + spacing, n_words)
            symbols = substring(
                doc_symbols, origin * _SYMBOL_BYTES + 1, (end - origin) * _SYMBOL_BYTES
            )
            return struct(
                origin.alias("origin"),
                (start - origin).alias("lead"),
                symbols.alias("symbols"),
            )

        return transform(sequence(lit(0), n_words - scale - 1, core), build_tile)

    deferred = (n_words > tiling.spread_words).alias("deferred")
    return per_scale.select(
        "doc",
        "scale",
        "spacing",
        "core",
        deferred,
        inline(let(col("whole"), split_into_tiles)),
    )


def _find_fragments(tiles: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(row, period, start, end)`` for each match range in a batch of tiles."""
    symbols = np.frombuffer(b"".join(tiles["symbols"].to_pylist()), np.int32)
    offsets = lengths_to_offsets(get_lengths(tiles["symbols"]) // _SYMBOL_BYTES)
    scales, spacings, origins = (
        tiles[name].to_numpy() for name in ("scale", "spacing", "origin")
    )
    starts = offsets[:-1] + tiles["lead"].to_numpy()
    ends = offsets[1:]
    stops = np.minimum(starts + tiles["core"].to_numpy(), ends)
    for scale in np.unique(scales).tolist():
        rows = np.flatnonzero(scales == scale)
        spacing = int(spacings[rows[0]])
        tile_ids, positions = find_candidate_boundaries(
            symbols, starts[rows], stops[rows], ends[rows], scale, spacing
        )
        boundaries = zip(
            rows[tile_ids].tolist(), (positions - offsets[rows[tile_ids]]).tolist()
        )
        for row, tile_boundaries in groupby(boundaries, itemgetter(0)):
            tile = symbols[offsets[row] : ends[row]].tolist()
            for period, start, end in find_tile_fragments(
                tile, map(itemgetter(1), tile_boundaries), scale, spacing
            ):
                yield row, period, origins[row] + start, origins[row] + end


def _tiles_to_fragments(tiles: DataFrame) -> DataFrame:
    """Replace each tile with its fragments. Tiles marked ``deferred`` pass through unprocessed."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_names = [*batch.schema.names, *_FRAGMENT_SCHEMA.names]
            deferred = batch.filter(batch["deferred"])
            ready = batch.filter(pc.invert(batch["deferred"]))
            yield pa.record_batch(
                [*deferred.columns, *[pa.nulls(len(deferred), pa.int64())] * 3],
                column_names,
            )
            for chunk in pieces(
                get_lengths(ready["symbols"]), _CHUNK_BYTES, len(ready)
            ):
                rows, *fragment_columns = (
                    np.array(list(_find_fragments(ready[chunk])), np.int64)
                    .reshape(-1, 4)
                    .T
                )
                tile_columns = ready[chunk].drop_columns("symbols").take(rows).columns
                yield pa.record_batch(
                    [
                        *tile_columns,
                        pa.nulls(len(rows), ready["symbols"].type),
                        *fragment_columns,
                    ],
                    column_names,
                )

    return tiles.mapInArrow(
        process_batches, build_schema(tiles.schema.toNullable(), _FRAGMENT_SCHEMA)
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period. A run ends one period after its last match."""
    window = Window.partitionBy("doc", "period").orderBy("start", "end")
    starts_new_run = col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = fragments.withColumn("opens", starts_new_run).withColumn(
        "stretch", count_if("opens").over(window)
    )
    length = F.max("end") - F.min("start") + col("period")
    return with_run_id.groupBy("doc", "period", "stretch").agg(
        F.min("start").alias("start"), length.alias("length")
    )


def _aggregate_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs``, the word ranges ``kept`` before and between them, and the ``tail`` offset."""
    cuts = runs.withColumns(
        {"cut": col("start") + col("period"), "end": col("start") + col("length")}
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("cut", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cuts = cuts.withColumn(
        "resumed", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    kept_range = struct(
        col("resumed").cast("int").alias("start"), col("cut").cast("int").alias("end")
    )
    return cuts.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "period", "length"))).alias("runs"),
        sort_array(collect_list(when(col("resumed") < col("cut"), kept_range))).alias(
            "kept"
        ),
        F.max("end").cast("int").alias("tail"),
    )
