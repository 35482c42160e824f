"""Detect licenses by the digest of their canonical text, using DataFrame operations.

Canonicalization follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list numbers, copyright
lines, equivalent spellings and the holder's name in a disclaimer. Any other difference prevents a match. Each document
is looked up as a whole to find license files, and by paragraph and line to find notices. When a line has the same
prefix as a known text, the substring of that text's length starting at the line is looked up too, which finds licenses
placed above code or among other licenses. Licenses that are only mentioned, or have modified terms, are not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feltwork.llm.columns import document_key, let, set_aside
from feltwork.llm.license_digests import iter_published_digests
from feltwork.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    iter_license_texts,
)
from feltwork.operators.joins import flag_possible_members, lookup_join
from feltwork.schemas import BOOLEAN, INT, STRING, build_schema
from feltwork.sources.scratch import materialize
from feltwork.sources.tables import create_local_df

# Maps spelling variants that are equivalent in a license to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "authoris": "authoriz",
    "dgement": "dgment",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# The phrases before and after the copyright holder's name in a disclaimer.
HOLDER_NAME_DELIMITERS = (
    ("neither the name of", "nor the names"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
)
_LINE_PREFIX = r"[^a-z0-9\n]*?"
_COPYRIGHT_MARKER = r"copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4}"
_COPYRIGHT_LINE = rf"(?:{_COPYRIGHT_MARKER})[^\n]*+(?:[^a-z0-9©]*+all rights reserved)?"
_LIST_NUMBER = r"\d[.)] "
_OPENING_CHARS, _LINE_CHARS = 10, 128
_LICENSE_MATCH_SCHEMA = build_schema(
    license_id=STRING, category=STRING, is_notice=BOOLEAN
)


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license digests. To add licenses, union them with the output of ``digest_license_texts``."""
    texts_df = create_local_df(
        spark,
        list(iter_license_texts()),
        build_schema(_LICENSE_MATCH_SCHEMA, text=STRING),
    )
    schema = build_schema(
        _LICENSE_MATCH_SCHEMA, opening=STRING, n_chars=INT, digest=STRING
    )
    return digest_license_texts(texts_df).unionByName(
        create_local_df(spark, list(iter_published_digests()), schema)
    )


def digest_license_texts(texts_df: DataFrame) -> DataFrame:
    """Compute the lookup columns ``opening``, ``n_chars`` and ``digest`` for each ``(license_id, category, text)``.

    Each text is treated as a full license unless the optional ``is_notice`` column marks it as a notice.
    """
    if "is_notice" not in texts_df.columns:
        texts_df = texts_df.withColumn("is_notice", lit(False))
    text = replace(canonicalize_lines(col("text")), lit("\n"))
    lookup_cols = {
        "opening": text.substr(1, _OPENING_CHARS),
        "n_chars": length(text),
        "digest": _compute_digest(text),
    }
    return (
        set_aside(texts_df, *_LICENSE_MATCH_SCHEMA.names, "text")
        .withColumns(lookup_cols)
        .select(*_LICENSE_MATCH_SCHEMA.names, *lookup_cols)
    )


def canonicalize_lines(text: Column) -> Column:
    """Reduce ``text`` to the letters and digits used for matching, normalizing spelling and preserving line breaks."""
    lowered = without_holder = concat(lit("\n"), lower(text))
    for before, after in HOLDER_NAME_DELIMITERS:
        without_holder = regexp_replace(
            without_holder,
            rf"(?s)({before})\W.{{1,100}}?\W({after})".replace(" ", r"\W+"),
            "$1 $2",
        )
    normalized = when(lowered.contains("liable"), without_holder).otherwise(lowered)
    normalized = regexp_replace(
        normalized, rf"\n{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", "\n"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(replace(normalized, lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect the licenses in each document and return one row per document.

    The output has ``doc_id``, sorted ``license_ids``, ``category``, ``is_license`` and ``text_sha256``, plus
    ``full_text_ids`` (licenses included in full) and ``notice_ids`` (licenses declared by a notice). A bare "All rights
    reserved" is reported only if nothing else matches. ``category`` is the most restrictive matched category, or null;
    a category not in ``CATEGORIES`` ranks as the most restrictive. ``is_license`` is true if the entire text is a
    license, and ``text_sha256`` is the canonical text's digest. ``known_licenses`` may hold license texts or digests.

    Texts are never truncated. A null or empty text has no license and no digest, and a text that matches several
    licenses reports all of them. Duplicate rows count once, while rows with a null or shared id and different texts
    are scanned separately. Other columns are ignored, and empty input produces empty output.
    """
    known_licenses = known_licenses or load_known_licenses(docs.sparkSession)
    digests = (
        (
            digest_license_texts(known_licenses)
            if "text" in known_licenses.columns
            else known_licenses
        )
        .dropna(subset="digest")
        .distinct()
    )
    digests = materialize(
        digests.withColumn("wording", struct(*_LICENSE_MATCH_SCHEMA.names))
    )
    keyed_docs = set_aside(docs, "doc_id", "text").select(
        document_key().alias("doc"), "text"
    )
    scanned = materialize(_find_matches_and_candidates(keyed_docs, digests))
    embedded = _match_embedded_licenses(
        keyed_docs, scanned.filter(size("leads") > 0).select("doc", "leads"), digests
    )
    all_matches = array_union("wordings", coalesce("embedded", array()))
    license_matches = F.filter(
        all_matches, lambda match: match.license_id != ALL_RIGHTS_RESERVED
    )
    reported_matches = when(size(license_matches) > 0, license_matches).otherwise(
        all_matches
    )
    matches_df = scanned.join(embedded, "doc", "left").withColumn(
        "found", reported_matches
    )

    def get_license_ids(*notice_flags: bool) -> Column:
        return array_sort(
            array_distinct(
                F.filter("found", lambda x: x.is_notice.isin(*notice_flags))[
                    "license_id"
                ]
            )
        )

    def rank_category(match: Column) -> Column:
        permissiveness = array_position(lit(list(reversed(CATEGORIES))), match.category)
        return when(
            permissiveness.isNotNull(),
            struct(permissiveness, match.category.alias("category")),
        )

    return matches_df.select(
        "doc.doc_id",
        get_license_ids(False, True).alias("license_ids"),
        array_min(transform("found", rank_category))["category"].alias("category"),
        "is_license",
        "text_sha256",
        get_license_ids(False).alias("full_text_ids"),
        get_license_ids(True).alias("notice_ids"),
    )


def _find_matches_and_candidates(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Find each document's exact matches and its candidates for embedded licenses.

    ``wordings`` holds matches on the whole text, a paragraph or a line. ``leads`` holds the positions of lines that
    have the same prefix as a known license text, with the text lengths to check.
    """
    canonical = docs.select("doc", canonicalize_lines(col("text")).alias("lines"))
    splits = (
        coalesce(split("lines", separator), array()) for separator in ("\n+", "\n\n")
    )
    segments = canonical.select(
        "doc", posexplode(concat(array("lines"), *splits)).alias("place", "unit")
    )
    keys = _compute_digest(col("unit")).alias("digest"), col("unit").substr(
        1, _OPENING_CHARS
    ).alias("opening")
    # Exclude one-line notices from prefix matching, or "Released under the MIT License? No." would match.
    embeddable = digests.filter(~col("is_notice") | (col("n_chars") > _LINE_CHARS))
    prefixes = embeddable.groupBy("opening").agg(
        collect_set("n_chars").alias("lengths")
    )
    matches = lookup_join(
        segments.select("doc", "place", *keys),
        digests.select("digest", "wording"),
        ["digest"],
        "left",
    )
    matches = lookup_join(matches, prefixes, ["opening"], "left")

    is_whole_doc = col("place") == 0
    has_known_prefix = col("lengths").isNotNull()
    return (
        matches.filter(is_whole_doc | has_known_prefix | col("wording").isNotNull())
        .groupBy("doc")
        .agg(
            collect_set("wording").alias("wordings"),
            collect_set(when(has_known_prefix, struct("place", "lengths"))).alias(
                "leads"
            ),
            bool_or(is_whole_doc & col("wording.is_notice").eqNullSafe(False)).alias(
                "is_license"
            ),
            F.max(when(is_whole_doc, col("digest"))).alias("text_sha256"),
        )
    )


def _match_embedded_licenses(
    docs: DataFrame, candidates: DataFrame, digests: DataFrame
) -> DataFrame:
    """Match license texts starting at candidate lines. Only the few documents with candidates are re-canonicalized."""
    prefiltered = (
        flag_possible_members(docs, candidates, xxhash64("doc"), "likely")
        .filter("likely")
        .dropDuplicates(["doc"])
    )

    def hash_candidates(lines: Column) -> Column:
        def hash_candidate(candidate: Column) -> Column:
            span = array_join(
                F.slice(lines, candidate.place, array_max(candidate.lengths)), ""
            )
            return let(
                span,
                lambda text: transform(
                    candidate.lengths, lambda n: sha2(left(text, n), 256)
                ),
            )

        return array_distinct(flatten(transform("leads", hash_candidate)))

    digest = explode(
        let(split(canonicalize_lines(col("text")), "\n+"), hash_candidates)
    ).alias("digest")
    candidate_digests = prefiltered.join(candidates, "doc").select("doc", digest)
    matches = lookup_join(
        candidate_digests, digests.select("digest", "wording"), ["digest"]
    )
    return matches.groupBy("doc").agg(collect_set("wording").alias("embedded"))


def _compute_digest(lines: Column) -> Column:
    return sha2(nullif(replace(lines, lit("\n")), lit("")), 256)
