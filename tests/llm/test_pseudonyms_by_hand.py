"""Test pseudonyms against a plain Python scanner and Feistel network. All personal data and keys are synthetic."""

import random
import re
from datetime import datetime, timedelta
from hashlib import sha256

import pytest

from feltwork.llm import queries
from feltwork.llm.pseudonyms import pseudonymize, restore
from feltwork.session import setting
from tests.llm.corpora import documents
from tests.llm.test_pseudonyms import passes_luhn

SECRET_KEY = "key made up for the test"
ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
]


def feistel_encrypt(symbols: list[int], radices: list[int], tweak: str) -> list[int]:
    symbols = list(symbols)
    key_hash = sha256(SECRET_KEY.encode()).hexdigest()
    for round_no in range(10):
        seed = f"{key_hash}|{tweak}|{round_no}|{symbols[1 - round_no % 2 :: 2]}"
        for pos in range(round_no % 2, len(symbols), 2):
            shift = int(sha256(f"{seed}|{pos}".encode()).hexdigest()[:15], 16)
            symbols[pos] = (symbols[pos] + shift) % radices[pos]
    return symbols


def encrypt_text(text: str, alphabets: list[str], tweak: str) -> str:
    """Encrypt the letters and digits in ``text``, keeping each within its corresponding entry in ``alphabets``."""
    indices = [
        alphabet.index(char)
        for alphabet, char in zip(alphabets, filter(str.isalnum, text))
    ]
    encrypted_chars = map(
        str.__getitem__,
        alphabets,
        feistel_encrypt(indices, list(map(len, alphabets)), tweak),
    )
    return "".join(next(encrypted_chars) if char.isalnum() else char for char in text)


def card(value: str) -> str | None:
    if passes_luhn(value) and value.strip("0 -"):
        payload = value[0] + encrypt_text(
            value[1:-1], ALPHABETS[:1] * 14, f"card {value[0]}"
        )
        return next(
            payload + digit for digit in ALPHABETS[0] if passes_luhn(payload + digit)
        )


def phone(value: str) -> str | None:
    if min(value[0], value[4]) > "1":
        return encrypt_text(
            value, [ALPHABETS[0][2 * (pos in (0, 3)) :] for pos in range(10)], "phone 1"
        )


def ssn(value: str) -> str | None:
    areas, (area, group, serial) = [n for n in range(1, 900) if n != 666], map(
        int, value.split(value[3])
    )
    if area in areas and group and serial:
        area, group, serial = feistel_encrypt(
            [areas.index(area), group - 1, serial - 1], [898, 99, 9999], "ssn"
        )
        return value[3].join(
            [f"{areas[area]:03}", f"{group + 1:02}", f"{serial + 1:04}"]
        )


def day(value: str) -> str | None:
    epoch = datetime(1900, 1, 1)
    for date_format in ("%m/%d/%Y", "%d/%m/%Y", "%b %d, %Y"):
        try:
            high, low = feistel_encrypt(
                divmod((datetime.strptime(value, date_format) - epoch).days, 4297),
                [17, 4297],
                "date",
            )
        except ValueError:
            continue
        new_date = epoch + timedelta(high * 4297 + low)
        if "/" in value:
            return (
                f"{new_date:%m/%d/%Y}"
                if len(value) == 10
                else f"{new_date.month}/{new_date.day}/{new_date.year}"
            )
        return f"{new_date:%b} {new_date.day}, {new_date.year}"


def email(value: str) -> str:
    local_part, domain = value.split("@")
    return (
        encrypt_text(
            local_part,
            [
                alphabet
                for char in local_part
                for alphabet in ALPHABETS
                if char in alphabet
            ],
            domain,
        )
        + f"@{domain}"
    )


PSEUDONYMIZERS_BY_PATTERN = {
    r"[\w.]+@example\.com": email,
    r"\d{4}([ -]\d{4}){3}": card,
    r"\d{3}([ -])\d\d\1\d{4}": ssn,
    r"\d{3}[ -]\d{3}[ -]\d{4}": phone,
    r"\d\d?/\d\d?/\d{4}|Jan \d\d?, \d{4}": day,
}


def by_hand(text: str) -> tuple[str, int]:
    pos, count = 0, 0
    while pos < len(text):
        matches = (
            (re.compile(rf"\b(?:{pattern})\b").match(text, pos), handler)
            for pattern, handler in PSEUDONYMIZERS_BY_PATTERN.items()
        )
        match, replacement = next(
            ((match, handler(match[0])) for match, handler in matches if match),
            (None, None),
        )
        if replacement:
            text, count = text[:pos] + replacement + text[match.end() :], count + 1
        pos += len(replacement or " ")
    return text, count


def test_random_texts_match_reference_implementation(spark):
    rng = random.Random(6)
    examples = [
        "order 2024 4111 1111 1111 1111",
        "31/12/1999",
        "3/4/1985",
        "Jan 5, 1985",
        "202 555 0143",
        "123 45 6789",
    ]
    examples += ["иван@example.com", f"{'jo.' * 30}ash@example.com"]
    templates = [
        "dddd",
        "dddd dddd",
        "dddd-dddd-dddd",
        "ddd",
        "ddd ddd dddd",
        "ddd-dd-dddd",
    ]
    templates += ["d/dd/19dd", "1d/1d/20dd", "so"]

    def generate_random_text(count: int) -> str:
        return re.sub(
            "d",
            lambda _: rng.choice(ALPHABETS[0]),
            " ".join(rng.choices(templates, k=count)),
        )

    texts = [
        *examples,
        "000-000-0000",
        *(generate_random_text(12) for _ in range(100)),
        generate_random_text(1500),
    ]
    pseudonymized_df = pseudonymize(documents(spark, enumerate(texts)), SECRET_KEY)
    actual = pseudonymized_df.orderBy("doc_id").select("text", "n_replaced").collect()
    assert actual == list(map(by_hand, texts))
    assert [count for _, count in actual[: len(examples) + 1]] == [1] * len(
        examples
    ) + [0] and actual[-1][1] > 300


def test_long_and_non_latin_emails_are_replaced_and_restored(spark):
    texts = [
        f"{'Ab3.' * 5000}c@{'sub.' * 5000}example.org",
        "Ελένη@example.org",
        "Иван@пример.рф",
        "见 张三@example.cn。",
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, enumerate(texts)), SECRET_KEY
    ).orderBy("doc_id")
    for original, row in zip(texts, pseudonymized_df.collect()):
        assert (
            row.text != original
            and len(row.text) == len(original)
            and row.text.split("@")[1] == original.split("@")[1]
        )
    assert [
        row.text for row in restore(pseudonymized_df, SECRET_KEY).collect()
    ] == texts


def test_trial_key_warns_and_flags_rows(spark, small_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        assert queries.pseudonymized_documents(spark, small_dir).first().trial_key
    with setting(spark, queries.PSEUDONYM_KEY_SETTING, SECRET_KEY):
        assert not queries.pseudonymized_documents(spark, small_dir).first().trial_key
