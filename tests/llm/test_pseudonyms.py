"""Test pseudonym format, validity, consistency and reversibility. All personal data and keys are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address

from pyspark.sql.functions import array, col, lit

from feltwork.llm.feistel import FeistelCipher
from feltwork.llm.pseudonyms import pseudonymize, restore
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, get_executed_plan, with_extra_columns

SECRET_KEY = "made-up key"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "0111111111111119",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "date": ["2024-02-29", "2024/02/29", "02/29/2024", "29.02.2024"],
    "ssn": ["665-01-0001", "667-99-9999", "899-12-3456"],
    "ipv4": ["192.0.2.1", "203.0.113.255"],
    "email": [
        "jo.ash+7@mail.example.com",
        "Jo.Ash+7@mail.example.com",
        "x@example.org",
        "renée@example.org",
    ],
}
NON_PII_TEXT = "4111111111111112 2023-02-29 1899-12-31 666-12-3456 256.1.1.1 1.2.3.4.5 ab4111111111111111 3.14 a@b 2025"


def passes_luhn(number: str) -> bool:
    digits = re.findall(r"\d", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + n % 2), 10)) for n, digit in enumerate(digits))
        % 10
        == 0
    )


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def test_feistel_cipher_is_a_permutation_that_depends_on_key_and_tweak(spark):
    symbols = array(col("id") % 3, col("id") % 7, col("id") % 10)
    radices = lit([3, 7, 10])
    encrypted = FeistelCipher(SECRET_KEY).permute(symbols, radices, lit("t"))
    variants = FeistelCipher("other").permute(
        symbols, radices, lit("t")
    ), FeistelCipher(SECRET_KEY).permute(symbols, radices, lit("u"))
    decrypted = FeistelCipher(SECRET_KEY, inverse=True).permute(
        encrypted, radices, lit("t")
    )
    plaintext, restored, *permuted = zip(
        *spark.range(210).select(symbols, decrypted, encrypted, *variants).collect()
    )
    assert restored == plaintext and all(
        sorted(values) == sorted(plaintext) for values in permuted
    )
    assert len({str(values) for values in (plaintext, *permuted)}) == 4


def test_pseudonyms_are_format_preserving_valid_consistent_and_reversible(spark):
    samples = [
        (pii_type, value)
        for pii_type, values in PII_SAMPLES.items()
        for value in values
    ]
    docs = documents(
        spark, [(n, f"See “{value}”.") for n, (_, value) in enumerate(samples)]
    )
    pseudonymized_df = pseudonymize(docs, SECRET_KEY)
    pseudonyms = {pii_type: [] for pii_type in PII_SAMPLES}
    for (pii_type, value), row in zip(
        samples, pseudonymized_df.orderBy("doc_id").collect()
    ):
        pseudonyms[pii_type].append(new := re.fullmatch("See “(.*)”.", row.text)[1])
        assert new != value and (pii_type == "ipv4" or shape(new) == shape(value))
        assert row[f"n_{pii_type}"] == row.n_replaced == 1
    assert all(map(passes_luhn, pseudonyms["card"])) and all(
        map(IPv4Address, pseudonyms["ipv4"])
    )
    assert all(
        len({re.sub(r"\D", "", new)[-10:] for new in pseudonyms[pii_type][:3]}) == 1
        for pii_type in ("card", "phone")
    )
    date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y"]
    assert (
        len(
            {
                datetime.strptime(new, date_format)
                for new, date_format in zip(pseudonyms["date"], date_formats)
            }
        )
        == 1
    )
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower() and pseudonyms[
        "phone"
    ][3].startswith("+44 2")
    assert_rows_equal(
        restore(pseudonymized_df, SECRET_KEY).select("doc_id", "text"),
        docs.select("doc_id", "text"),
    )


def test_edge_case_rows_and_non_pii_text_are_unchanged(spark):
    long_text = "a.1-" * 300_000 + "7" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, NON_PII_TEXT),
        (None, NON_PII_TEXT),
        (3, long_text),
    ]
    result_df = pseudonymize(
        with_extra_columns(documents(spark, rows), "values", "n_card"), SECRET_KEY
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_replaced", "n_card", "values"),
        [(*row, 0, 0, "values") for row in rows],
    )


def test_replaces_adjacent_values_at_end_of_long_text_without_shuffle_or_udf(
    spark, tmp_path
):
    values = ["+1 (202) 555-0143", "4111111111111111", "192.0.2.1", "2024-02-29T10:00"]
    documents(spark, [(1, "word " * 400_000 + " ".join(values))]).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = pseudonymize(spark.read.parquet(str(tmp_path / "docs")), SECRET_KEY)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    row = result_df.first()
    assert row.n_replaced == 4 and row.text.startswith("word " * 400_000)
    assert not any(value in row.text for value in values)
