"""Detect benchmark passages in a corpus using a prefix-filtered set similarity join in DataFrame operations.

Each benchmark item is split into sliding word windows, and each window is represented as a set of shingles with their
offsets. If a document span contains ``needed`` of a window's ``n`` shingles, it must contain at least one of any
``n - needed + 1`` of them. Only that many are joined, choosing the rarest in the corpus, so a common phrase never pairs
all the documents and items that use it. Length and position filters then prune the candidates, and the remainder are
verified against their text.

The corpus is scanned once and its texts are never shuffled: a bounded-size bitmap filter retains only the shingles that
may occur in the benchmark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feltwork.llm.columns import (
    document_key,
    join_sparse,
    restore_columns,
    set_aside,
    words,
)
from feltwork.operators.joins import flag_possible_members, lookup_join, skew_join
from feltwork.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark window and for flagging a document as contaminated.

    A window matches a span of the same length if at least the fraction ``containment`` of its shingles occur at the
    same offsets; 1 requires an exact match. A document is contaminated if at least one in every ``one_word_in`` words
    is covered by a match.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment: float = 1.0
    one_word_in: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1 and 0 < self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "containment must lie in (0, 1], and a shingle must fit into a window"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. ``spans`` lists the matches as zero-based, end-exclusive word offsets,
    ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the matched items, sorted as strings. A
    final column, ``fingerprint``, holds the hash of the text.

    An item shorter than a window is treated as a single window. Null and empty texts have no words in either input,
    and long texts are never truncated. An item with a null id counts towards ``n_hit`` but is not listed. Duplicate
    rows count once, while rows with a null or shared ``doc_id`` and different texts are evaluated separately. Other
    columns are ignored. Empty ``docs`` produces empty output, and an empty benchmark produces no matches.
    """
    tokenized_df = set_aside(docs, "doc_id", "text").select(
        document_key().alias("doc"), words(col("text")).alias("words")
    )

    def compute() -> DataFrame:
        item_windows_df = materialize(
            _build_benchmark_windows(set_aside(benchmark, "item_id", "text"), rule)
        )
        window_shingles_df = materialize(
            _explode_shingles(item_windows_df.select("window").distinct(), rule)
        )
        scanned_df = materialize(_scan(tokenized_df, window_shingles_df, rule))
        doc_shingles_df = scanned_df.filter(col("shingle").isNotNull()).drop(
            "opens_document"
        )
        matches_df = _verify_candidates(
            doc_shingles_df,
            materialize(_select_prefix_shingles(window_shingles_df, doc_shingles_df)),
            rule,
        )
        doc_matches = lookup_join(matches_df, item_windows_df, ["window"]).groupBy(
            "doc"
        )
        doc_matches = doc_matches.agg(
            collect_set("item_id").alias("item_ids"), collect_set("span").alias("spans")
        )
        word_counts_df = (
            scanned_df.filter("opens_document")
            .groupBy("doc")
            .agg(F.max("n_words").cast("long").alias("n_words"))
        )
        return _build_report(word_counts_df.join(doc_matches, "doc", "left"), rule)

    return materialize_with_cleanup(docs.sparkSession, compute)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all columns and any remaining duplicates."""
    contaminated_df = detect_contamination(docs, benchmark, rule).filter("contaminated")
    keys_df = contaminated_df.select(struct("doc_id", "fingerprint").alias("doc"))
    keyed_docs_df = set_aside(docs, "doc_id", "text").withColumn("doc", document_key())
    return restore_columns(
        join_sparse(keyed_docs_df, keys_df, "doc", "left_anti"), docs.columns
    )


def _word_ngrams(tokens: Column, n: int) -> Column:
    """Return the word n-grams as strings, or a single string of all the words if there are fewer than ``n``."""
    starts = sequence(lit(1), greatest(F.size(tokens) - n + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(tokens, start, n), " "))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string"), words(col("text")).alias("words")
    )
    windows_df = items_df.select(
        "item_id",
        explode(_word_ngrams(col("words"), rule.window_words)).alias("window"),
    )
    return windows_df.filter(col("window") != "").distinct()


def _explode_shingles(windows_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per window and shingle, with the columns needed to verify a match."""
    tokenized_df = windows_df.withColumn("words", split("window", " "))
    shingle_sets_df = tokenized_df.select(
        "window",
        F.size("words").alias("length"),
        _word_ngrams(tokenized_df.words, rule.shingle_words).alias("set"),
    )
    shingle_sets_df = shingle_sets_df.withColumn(
        "needed", ceil(F.size("set") * rule.containment - 1e-9)
    )
    return shingle_sets_df.select("*", posexplode("set").alias("offset", "shingle"))


def _scan(
    tokenized_df: DataFrame, window_shingles_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the corpus shingles that pass the benchmark's bitmap filter, plus an ``opens_document`` row per text.

    Shingles shorter than ``rule.shingle_words`` are generated only in the sizes required by short benchmark items.
    """
    width = rule.shingle_words
    shingle_tokens = split("shingle", " ")
    benchmark_hashes_df = window_shingles_df.select(
        xxhash64(*(get(shingle_tokens, i) for i in range(width))).alias("code")
    )
    shingle_sizes = sorted(
        {width, *window_shingles_df.agg(collect_set(F.size(shingle_tokens))).first()[0]}
    )

    shifted_words = (
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in range(width)
    )
    with_count_df = tokenized_df.withColumn("n_words", F.size("words"))
    positions_df = with_count_df.select(
        "doc",
        "n_words",
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "ahead"),
    )
    lookahead_words = [col(f"ahead.word_{i}") for i in range(width)]
    hashes = (
        struct(lit(size).alias("size"), xxhash64(*lookahead_words[:size]).alias("code"))
        for size in shingle_sizes
    )
    flagged_df = flag_possible_members(
        positions_df.select("*", inline(array(*hashes))),
        benchmark_hashes_df,
        col("code"),
        "possible",
    )

    is_candidate = col("possible") & (col("position") + col("size") <= col("n_words"))
    is_doc_start = (coalesce("position", lit(0)) == 0) & (col("size") == width)
    shingle = when(
        is_candidate, array_join(F.slice(array(*lookahead_words), 1, col("size")), " ")
    )
    filtered_df = flagged_df.filter(is_candidate | is_doc_start)
    return filtered_df.select(
        "doc",
        "n_words",
        "position",
        shingle.alias("shingle"),
        is_doc_start.alias("opens_document"),
    )


def _select_prefix_shingles(
    window_shingles_df: DataFrame, doc_shingles_df: DataFrame
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, at least one of which must appear in any match."""
    frequencies_df = skew_join(
        window_shingles_df,
        doc_shingles_df.groupBy("shingle").count(),
        ["shingle"],
        "left",
    )
    rarest_first = Window.partitionBy("window").orderBy(
        col("count").asc_nulls_first(), "shingle", "offset"
    )
    ranked_df = frequencies_df.withColumn("rank", row_number().over(rarest_first))
    in_prefix = col("rank") <= F.size("set") - col("needed") + 1
    return ranked_df.filter(in_prefix & col("count").isNotNull()).drop("rank", "count")


def _verify_candidates(
    doc_shingles_df: DataFrame, prefixes_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``(doc, window, span)`` for each match, verified against the shingles surrounding a prefix shingle."""
    max_offset = rule.window_words - rule.shingle_words
    context_window = (
        Window.partitionBy("doc")
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    with_context_df = doc_shingles_df.distinct().withColumn(
        "around", collect_list(struct("position", "shingle")).over(context_window)
    )
    candidates_df = lookup_join(with_context_df, prefixes_df, ["shingle"])

    start = col("position") - col("offset")
    end = start + col("length")
    has_enough_shingles = F.size("around") >= col("needed")
    in_bounds = (start >= 0) & (end <= col("n_words"))
    matching_shingles = F.filter(
        "around", lambda x: get("set", x.position - start) == x.shingle
    )
    matches_df = candidates_df.filter(has_enough_shingles & in_bounds).filter(
        F.size(matching_shingles) >= col("needed")
    )
    return matches_df.select(
        "doc", "window", struct(start.alias("start"), end.alias("end")).alias("span")
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return struct(
            (acc.total + end - greatest(acc.end, span.start)).alias("total"),
            end.alias("end"),
        )

    return aggregate(
        spans, struct(lit(0).alias("total"), lit(0).alias("end")), merge_span
    ).total.cast("long")


def _build_report(doc_matches_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    normalized_df = doc_matches_df.withColumns(
        {name: sort_array(coalesce(name, array())) for name in ("item_ids", "spans")}
    )
    with_hits_df = normalized_df.withColumn("n_hit", _span_union_length(col("spans")))
    n_hit = col("n_hit")
    contaminated = ((n_hit > 0) & (n_hit * rule.one_word_in >= col("n_words"))).alias(
        "contaminated"
    )
    return with_hits_df.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        contaminated,
        "doc.fingerprint",
    )
