"""Test license detection and which text changes affect a license's digest. The copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from feltwork.llm import queries
from feltwork.llm.license_texts import MIT, iter_license_texts
from feltwork.llm.licenses import scan_licenses
from feltwork.schemas import STRING, build_schema
from feltwork.sources.tables import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, get_executed_plan, with_extra_columns
from tests.llm.plain_licenses import normalize_text

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, known_licenses=None) -> list[tuple]:
    result = scan_licenses(documents(spark, enumerate(texts)), known_licenses)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    return [
        (row.license_ids, row.category, row.is_license)
        for row in result.orderBy("doc_id").collect()
    ]


def test_ignores_case_layout_copyright_lines_and_spelling_variants(spark):
    variants = [
        MIT.upper().replace("\n", "\r\n"),
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Jo Ash\n© Elm & Co.\nAll rights reserved.\n\n{MIT}\n",
        f"{'Copyright 2020 Jo Ash':^120}\n{MIT}",
        "/*\n * Copyright 1999-2004 Fir\n"
        + textwrap.fill(MIT, 37, initial_indent=" * ", subsequent_indent=" * ")
        + "\n */",
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
        .replace('"', "”"),
    ]
    assert run_license_scan(spark, variants) == [(["MIT"], "permissive", True)] * len(
        variants
    )


def test_matches_notices_but_not_mentions_or_altered_terms(spark):
    cases = {
        "Some prose.\nReleased under the MIT License.": (["MIT"], "permissive", False),
        f"Some prose.\n\n{MIT}\n\nMore prose.": (["MIT"], "permissive", False),
        "// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            False,
        ),
        "This is not released under the MIT License.": ([], None, False),
        MIT.replace("free of charge", "for a fee"): ([], None, False),
    }
    assert run_license_scan(spark, cases) == list(cases.values())


def test_each_built_in_text_matches_its_own_license(spark):
    license_rows = list(iter_license_texts())
    for (license_id, category, is_notice, _), actual in zip(
        license_rows, run_license_scan(spark, [row[-1] for row in license_rows])
    ):
        assert actual == ([license_id], category, not is_notice)


def test_detects_license_header_unless_a_condition_is_altered(spark):
    bsd = next(
        text
        for name, _, is_notice, text in iter_license_texts()
        if name == "BSD-3-Clause" and not is_notice
    )
    bsd_with_holder = bsd.replace("the copyright holder", "Elm\nLabs").replace(
        "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ELM LABS"
    )
    cases = {
        f"#!/bin/python\n{textwrap.indent(bsd_with_holder, '# ')}\nimport os": (
            ["BSD-3-Clause"],
            [],
            "permissive",
        ),
        f"All rights reserved.\n\n{bsd}\n{MIT}": (
            ["BSD-3-Clause", "MIT"],
            [],
            "permissive",
        ),
        f"Notes\n{MIT}\nSPDX-License-Identifier: GPL-2.0": (
            ["MIT"],
            ["GPL-2.0"],
            "copyleft",
        ),
        re.sub(r"The above[^.]*", "Commercial use is forbidden", MIT): ([], [], None),
        "Released under the MIT License? No.": ([], [], None),
    }
    result = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert result.select("full_text_ids", "notice_ids", "category").collect() == list(
        cases.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence files"
)
def test_system_license_files_are_detected_and_digests_match_python_reference(spark):
    files = sorted(
        file for file in SYSTEM_LICENSES_DIR.iterdir() if not file.is_symlink()
    )
    texts = [file.read_text() for file in files]
    docs = documents(
        spark,
        enumerate([*texts, *(f"Third-party notes\n{text}\nThe end" for text in texts)]),
    )
    result = scan_licenses(docs).orderBy("doc_id").collect()
    for file, text, standalone, embedded in zip(
        files, texts, result, result[len(files) :]
    ):
        assert (
            standalone.is_license
            and standalone.text_sha256
            == hashlib.sha256(normalize_text(text).encode()).hexdigest()
        )
        assert [name[: len(file.name)] for name in standalone.full_text_ids] == [
            file.name
        ]
        assert (
            embedded.full_text_ids == standalone.full_text_ids
            and standalone.category != "proprietary"
        )


def test_edge_case_rows_with_custom_licenses(spark):
    custom_licenses = [
        ("Own", "odd", "Do as you please."),
        ("Twin", None, "do as you please"),
        ("Blank", None, "?"),
        ("No", None, None),
    ]
    known_licenses = create_local_df(
        spark,
        custom_licenses,
        build_schema(license_id=STRING, category=STRING, text=STRING),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a line\n" * 200_000 + "Do as you please!"),
        (None, "A, b"),
        (None, "A, b"),
    ]
    result = scan_licenses(
        with_extra_columns(documents(spark, rows), "digest", "category", "lines"),
        known_licenses,
    )
    long_digest, short_digest = (
        hashlib.sha256(text).hexdigest()
        for text in (b"aline" * 200_000 + b"doasyouplease", b"ab")
    )
    assert_rows_equal(
        result.select("doc_id", "license_ids", "category", "text_sha256"),
        [
            (1, [], None, None),
            (2, [], None, None),
            (3, ["Own", "Twin"], "odd", long_digest),
            (None, [], None, short_digest),
        ],
    )


def test_detects_notices_in_real_table(spark, small_dir):
    joined = queries.license_scan(spark, small_dir).join(
        queries.read_input(spark, small_dir, "documents"), "doc_id"
    )
    notice_pattern = re.compile(
        r"^(.*(icensed|eleased) under .*|All rights reserved\.)$", re.M
    )
    rows = joined.collect()
    assert all(
        bool(row.license_ids) == bool(notice_pattern.search(row.text)) for row in rows
    )
    assert len({row.license_ids for row in rows}) > 4
