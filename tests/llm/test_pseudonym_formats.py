"""Test IBAN and long-form date pseudonyms against plain Python checksums and date handling. All data is synthetic."""

import random
import string
from datetime import date, datetime, timedelta

from feltwork.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpora import documents

SECRET_KEY = "key made up for the test"


def rewritten(spark, texts: list[str], operator=pseudonymize) -> list[str]:
    return [
        row.text
        for row in sorted(
            operator(documents(spark, enumerate(texts)), SECRET_KEY).collect()
        )
    ]


def iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def format_in_groups_of_four(number: str) -> str:
    return " ".join(number[start : start + 4] for start in range(0, len(number), 4))


def test_iban_pseudonyms_are_valid_consistent_and_reversible(spark):
    rng = random.Random(0)
    formats = [("NO", "", 11), ("BE", "", 12), ("DE", "", 18), ("GB", "TEST", 14)] * 10
    accounts = [
        iban(country, bank + "".join(rng.choices(string.digits, k=n)))
        for country, bank, n in formats
    ]
    invalid = ["DE00" + accounts[2][4:], accounts[2][:-1], iban("ZZ", "1" * 18)]
    texts = [
        *accounts,
        *(f"to {format_in_groups_of_four(account)} BIC" for account in accounts),
        *invalid,
    ]
    actual = rewritten(spark, texts)
    for old, new in zip(accounts, actual):
        assert new != old and new == iban(old[:2], new[4:])
        assert [char.isdigit() for char in new] == [char.isdigit() for char in old]
    assert (
        actual[len(accounts) :]
        == [
            f"to {format_in_groups_of_four(new)} BIC" for new in actual[: len(accounts)]
        ]
        + invalid
    )
    assert rewritten(spark, actual, restore) == texts


def test_date_pseudonyms_match_across_numeric_and_long_formats(spark):
    def format_date_variants(day: date) -> str:
        return f"{day}; {day:%B} {day.day}, {day.year}; {day.day} {day:%B} {day.year}."

    days = [date(1900, 1, 1) + timedelta(days=n) for n in range(0, 73_049, 997)] + [
        date(2000, 2, 29)
    ]
    invalid = [
        "February 29, 1900",
        "31 April 2020",
        "0 May 2020",
        "1 May 1899",
        "May 2020",
    ]
    texts = [*map(format_date_variants, days), *invalid]
    actual = rewritten(spark, texts)
    new_days = [
        datetime.strptime(text[:10], "%Y-%m-%d").date() for text in actual[: len(days)]
    ]
    assert actual == [*map(format_date_variants, new_days), *invalid]
    assert len(set(new_days)) == len(days) and all(
        old != new for old, new in zip(days, new_days)
    )
    assert rewritten(spark, actual, restore) == texts
