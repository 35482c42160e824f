"""Replace PII with format-preserving pseudonyms in a single projection, with no shuffle or lookup table.

Every position where a PII pattern matches is a candidate, even inside another match. Scanning left to right, each valid
candidate that does not overlap an earlier replacement is permuted among the valid values of its type by a keyed Feistel
network. Equal values therefore get equal pseudonyms across documents and job runs regardless of punctuation, distinct
values never collide, and anyone with the key can reverse the mapping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    element_at,
    floor,
    format_string,
    greatest,
    inline,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from feltwork.llm.columns import let, restore_columns, set_aside
from feltwork.llm.feistel import FeistelCipher

_MIN_DATE = "1900-01-01"
# The years 1900 to 2099 span 17 * 4,297 days.
_DAY_RADICES = [17, 4297]
# Valid SSN components: areas 001 to 899 except 666, groups 01 to 99, and serials 0001 to 9999.
_SSN_RADICES = [898, 99, 9999]
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(_MONTHS)
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_SHORT_MONTH_PATTERN = "|".join(_SHORT_MONTHS)
# Each entry is a regex, the field orders to try for its groups, and a format string for (year, month, day, month name).
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", ["ymd"], "%1$d-%2$02d-%3$02d"),
    (r"(\d{4})/(\d\d)/(\d\d)", ["ymd"], "%1$d/%2$02d/%3$02d"),
    (r"(\d\d)/(\d\d)/(\d{4})", ["mdy", "dmy"], "%2$02d/%3$02d/%1$d"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", ["mdy", "dmy"], "%2$d/%3$d/%1$d"),
    (r"(\d\d)\.(\d\d)\.(\d{4})", ["dmy"], "%3$02d.%2$02d.%1$d"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", ["dmy"], "%3$d.%2$d.%1$d"),
    (rf"({_MONTH_PATTERN}) (\d\d?), (\d{{4}})", ["mdy"], "%4$s %3$d, %1$d"),
    (rf"(\d\d?) ({_MONTH_PATTERN}) (\d{{4}})", ["dmy"], "%3$d %4$s %1$d"),
    (rf"({_SHORT_MONTH_PATTERN}) (\d\d?), (\d{{4}})", ["mdy"], "%4$.3s %3$d, %1$d"),
    (rf"(\d\d?) ({_SHORT_MONTH_PATTERN}) (\d{{4}})", ["dmy"], "%3$d %4$.3s %1$d"),
)
# Alphabets within which an email's local part is permuted, given by their first and last lowercase character: digits,
# Latin, Greek, Cyrillic, Hebrew, Arabic, Devanagari and Hangul, followed by the scripts written without spaces.
_SPACED_ALPHABETS = (
    "09",
    "az",
    "αρ",
    "σω",
    "ая",
    "\u05d0\u05ea",
    "\u0621\u063a",
    "\u0641\u064a",
    "अह",
    "가힣",
)
_UNSPACED_ALPHABETS = ("กฮ", "ぁゖ", "ァヺ", "一龥")
_ALPHABETS = sorted(_SPACED_ALPHABETS + _UNSPACED_ALPHABETS)
# Text is rebuilt in batches of this many candidates to avoid copying a long text once per candidate.
_RUN_CANDIDATES = 256
# IBAN lengths, mapped to the countries that use them.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "MK|SI",
    20: "AT|BA|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|CY|HU|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW",
    31: "MT",
}


def _extract_numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<long>")


def _replace_characters(value: Column, char_class: str, symbols: Column) -> Column:
    """Replace the characters of ``value`` that match ``char_class`` with ``symbols``, in order, preserving case."""
    old_chars = regexp_extract_all(value, lit(char_class), 0)
    new_chars = zip_with(
        old_chars,
        symbols.cast("array<string>"),
        lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
    )
    return array_join(
        zip_with(
            split(value, char_class),
            new_chars,
            lambda separator, new: concat_ws("", separator, new),
        ),
        "",
    )


def _letter_class(alphabets: Sequence[str]) -> str:
    """Return the body of a regex character class matching ``alphabets`` in lower and upper case."""
    return "".join(
        dict.fromkeys(
            "-".join(bounds)
            for alphabet in alphabets
            for bounds in (alphabet, alphabet.upper())
        )
    )


def _permute_within_ranges(
    codes: Column,
    offsets: Column,
    radices: Column,
    cipher: FeistelCipher,
    tweak: Column,
) -> Column:
    """Permute ``codes`` so that each stays within its own range ``[offset, offset + radix)``."""
    permuted = cipher.permute(
        zip_with(codes, offsets, lambda code, offset: code - offset), radices, tweak
    )
    return zip_with(permuted, offsets, lambda symbol, offset: symbol + offset)


def _permute_digits(
    digits: Column, prefix_length: Column, cipher: FeistelCipher, tweak: Column
) -> Column:
    """Permute ``digits``, leaving the first ``prefix_length`` unchanged."""
    suffix_length = size(digits) - prefix_length
    permuted = cipher.permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
        tweak,
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _append_luhn_digit(digits: Column) -> Column:
    weighted = transform(reverse(digits), lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted, lit(0).cast("long"), lambda acc, x: acc + x % 10 + floor(x / 10)
    )
    return concat(digits, array(pmod(-total, lit(10))))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving its validity and its first digit (the card network)."""

    def replace(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        permuted = _permute_digits(
            payload, lit(1), cipher, concat_ws(" ", lit("card"), digits[0])
        )
        is_valid = (array_max(digits) > 0) & (_append_luhn_digit(payload) == digits)
        return when(
            is_valid,
            _replace_characters(value, r"\d", let(permuted, _append_luhn_digit)),
        )

    return let(_extract_numbers(value, r"\d"), replace)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number. Outside North America, the first three digits are kept to preserve the country.

    A North American number gets the same pseudonym with or without its leading 1. It is valid, and stays valid, if
    neither the area code nor the exchange starts with 0 or 1. An invalid number is replaced only if a plus sign or
    parentheses mark it as a phone number, and its pseudonym is invalid in the same way.
    """

    def permute_north_american(national: Column) -> Column:
        offsets = transform(
            national, lambda digit, i: when(i.isin(0, 3) & (digit > 1), 2).otherwise(0)
        )
        radices = transform(
            national,
            lambda digit, i: when(~i.isin(0, 3), 10).when(digit > 1, 8).otherwise(2),
        )
        is_phone = ((national[0] > 1) & (national[3] > 1)) | value.rlike("^[+(]")
        return when(
            is_phone,
            _permute_within_ranges(national, offsets, radices, cipher, lit("phone 1")),
        )

    def replace(digits: Column) -> Column:
        n_digits = size(digits)
        country_tweak = concat(lit("phone "), F.slice(digits, 1, 3).cast("string"))
        north_american = concat(
            F.slice(digits, 1, n_digits - 10),
            let(F.slice(digits, -10, 10), permute_north_american),
        )
        international = when(
            digits[0] > 0, _permute_digits(digits, lit(3), cipher, country_tweak)
        )
        is_north_american = ~value.startswith("+") | (
            (digits[0] == 1) & (n_digits == 11)
        )
        return _replace_characters(
            value,
            r"\d",
            when(is_north_american, north_american).otherwise(international),
        )

    return let(_extract_numbers(value, r"\d"), replace)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + when(permuted[0] < 665, 1).otherwise(2)
        return format_string(
            "%1$03d%4$s%2$02d%4$s%3$04d",
            area,
            permuted[1] + 1,
            permuted[2] + 1,
            value.substr(4, 1),
        )

    def replace(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        symbols = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return when(
            is_valid,
            let(cipher.permute(symbols, lit(_SSN_RADICES), lit("ssn")), format_ssn),
        )

    return let(_extract_numbers(value, r"\d+"), replace)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    def replace(octets: Column) -> Column:
        permuted = cipher.permute(octets, lit([256] * 4), lit("ipv4"))
        return when(
            (array_max(octets) < 256) & ~value.rlike(r"\b0\d"),
            array_join(permuted, "."),
        )

    return let(_extract_numbers(value, r"\d+"), replace)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a date between 1900 and 2099 to another date in that range, consistently across formats.

    Slash-separated dates that end in the year are parsed day-first only if month-first is invalid, and are always
    written month-first.
    """
    min_date, (high_radix, low_radix) = lit(_MIN_DATE).cast("date"), _DAY_RADICES

    def parse_date(pattern: str, order: str) -> Column:
        year, month, day = (
            regexp_extract(value, pattern, order.index(part) + 1) for part in "ymd"
        )
        month = coalesce(
            month.try_cast("long"),
            array_position(lit(_SHORT_MONTHS), month.substr(1, 3)),
        )
        return when(
            value.rlike(pattern), concat_ws("-", year, month, day).try_cast("date")
        )

    def format_date(permuted: Column) -> Column:
        date = date_add(min_date, (permuted[0] * low_radix + permuted[1]).cast("int"))
        parts = (
            F.year(date),
            F.month(date),
            F.day(date),
            element_at(lit(_MONTHS), F.month(date)),
        )
        formatted = (
            when(value.rlike(pattern), format_string(fmt, *parts))
            for pattern, _, fmt in _DATE_FORMATS
        )
        return coalesce(*formatted)

    def replace(day_offset: Column) -> Column:
        permuted = cipher.permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(_DAY_RADICES),
            lit("date"),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    parsed = coalesce(
        *(
            parse_date(pattern, order)
            for pattern, orders, _ in _DATE_FORMATS
            for order in orders
        )
    )
    return let(datediff(parsed, min_date), replace)


def _permute_characters(value: Column, cipher: FeistelCipher, tweak: Column) -> Column:
    """Permute ``value``, mapping digits to digits and letters to letters of the same alphabet and case."""
    char_class = f"[{_letter_class(_ALPHABETS)}]"
    starts = lit([ord(first) for first, _ in _ALPHABETS])
    sizes = lit([ord(last) - ord(first) + 1 for first, last in _ALPHABETS])

    def replace(codes: Column) -> Column:
        alphabet_ids = transform(
            codes, lambda code: size(F.filter(starts, lambda start: start <= code)) - 1
        )
        offsets = transform(alphabet_ids, lambda i: starts[i])
        radices = transform(alphabet_ids, lambda i: sizes[i])
        permuted = _permute_within_ranges(codes, offsets, radices, cipher, tweak)
        return transform(
            permuted, lambda code: decode(unhex(lpad(F.hex(code), 4, "0")), "UTF-16BE")
        )

    characters = regexp_extract_all(value, lit(char_class), 0)
    return _replace_characters(
        value,
        char_class,
        let(transform(characters, lambda char: F.ascii(lower(char))), replace),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the letters and digits of an email's local part. Accented letters and the domain are unchanged."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        _permute_characters(local_part, cipher, lower(domain)), lit("@"), domain
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, keeping its country and recomputing its check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        symbols = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        digits = _extract_numbers(
            array_join(transform(symbols, lambda symbol: conv(symbol, 36, 10)), ""),
            r"\d",
        )
        remainder = aggregate(
            digits, lit(0).cast("long"), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return format_string("%s%02d%s", country, 98 - remainder, bban)

    permuted = _permute_characters(account, cipher, concat(lit("iban "), country))
    return when(build_iban(account) == value, let(permuted, build_iban))


class _PiiType(NamedTuple):
    """A PII type. ``replace`` returns the pseudonym of a value matching ``pattern``, or null if it is invalid."""

    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
)
# An email's local part may also contain accented letters and vowel signs. It is matched only from its first character.
_SPACED_CHARS = _letter_class(_SPACED_ALPHABETS) + "À-ɏΆ-ԯ\u0900-\u0963"
_UNSPACED_CHARS = _letter_class(_UNSPACED_ALPHABETS) + "\u0e30-\u0e4eー"
_MAILBOX_PATTERN = "|".join(
    f"(?<![{letters}])[{letters}]++"
    for letters in (f"{_SPACED_CHARS}._%+-", _UNSPACED_CHARS)
)
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
PII_TYPES = {
    "email": _PiiType(
        rf"(?:{_MAILBOX_PATTERN})@[{_SPACED_CHARS}][{_SPACED_CHARS}.-]*\.[{_SPACED_CHARS}&&\D]{{2,}}+",
        _pseudonymize_email,
    ),
    "card": _PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": _PiiType(r"\d{3}-\d\d-\d{4}|\d{3} \d\d \d{4}", _pseudonymize_ssn),
    "phone": _PiiType(
        rf"{_NORTH_AMERICAN_PHONE_PATTERN}|\+\d(?:[ .-]?\d){{7,14}}",
        _pseudonymize_phone,
    ),
    "ipv4": _PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": _PiiType(
        "|".join(pattern for pattern, _, _ in _DATE_FORMATS), _pseudonymize_date
    ),
    "iban": _PiiType(rf"(?=[A-Z][A-Z]\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
}
# A match must not be part of a longer word or dotted number, although a time may directly follow a date.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
# This lookahead rejects most positions and is far cheaper than the full patterns.
_PREFILTER_LOOKAHEAD = r"(?![a-z]*+[ ,\n])"
_PII_PATTERN = f"{_BEFORE}{_PREFILTER_LOOKAHEAD}(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES.values())}){_AFTER}"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the PII in ``text``, adding a count ``n_<type>`` for each of ``PII_TYPES`` and ``n_replaced``.

    Values that fail validation, such as a card number with a wrong check digit or 30 February, are left unchanged, as
    is all other text. There is one output row per input row, so duplicate rows, null ids and empty input need no
    special handling. Null or empty texts are unchanged and get zero counts, and long texts and values are never
    truncated. Other columns pass through unless their names collide with the new ones.
    """
    return _replace_pii(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize``.

    A date is restored in the format of its pseudonym, which may differ from the original in leading zeros, month name
    abbreviation or month-first order. In a longer sequence of digit groups, a pseudonym can by chance complete a valid
    card number that starts before it, in which case that sequence is not restored.
    """
    return _replace_pii(docs, FeistelCipher(key, inverse=True))


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def resolve_replacement(value: Column) -> Column:
        replacements = (
            when(
                value.rlike(f"^(?:{pattern})$"),
                struct(
                    lit(type_index).alias("kind"), replace(value, cipher).alias("new")
                ),
            )
            for type_index, (pattern, replace) in enumerate(PII_TYPES.values())
        )
        return coalesce(*replacements)

    def make_state(text: Column, chars_to_skip: Column, counts: Column) -> Column:
        """Build the accumulator: output text, upcoming characters consumed by the last match, and counts per type."""
        return struct(
            text.alias("text"), chars_to_skip.alias("owed"), counts.alias("counts")
        )

    def process_candidate(acc: Column, candidate: Column) -> Column:
        def apply_replacement(replacement: Column) -> Column:
            is_valid = replacement.new.isNotNull()
            consumed = when(is_valid, F.length(candidate.value)).otherwise(acc.owed)
            text = concat_ws(
                "", acc.text, replacement.new, substr(candidate.chunk, consumed + 1)
            )
            counts = transform(
                acc.counts,
                lambda n, i: n + (is_valid & (replacement.kind == i)).cast("int"),
            )
            return make_state(
                text, greatest(consumed - F.length(candidate.chunk), lit(0)), counts
            )

        return let(
            when(acc.owed == 0, resolve_replacement(candidate.value)), apply_replacement
        )

    def rewrite_text(candidates: Column) -> Column:
        def process_batch(acc: Column, batch_start: Column) -> Column:
            initial_state = make_state(lit(""), acc.owed, acc.counts)
            batch_state = aggregate(
                F.slice(candidates, batch_start, _RUN_CANDIDATES),
                initial_state,
                process_candidate,
            )
            return let(
                batch_state,
                lambda state: make_state(
                    concat(acc.text, state.text), state.owed, state.counts
                ),
            )

        batch_starts = sequence(
            lit(2), greatest(size(candidates), lit(2)), lit(_RUN_CANDIDATES)
        )
        return aggregate(
            batch_starts,
            make_state(substr(candidates[0].chunk, lit(2)), lit(0), zero_counts),
            process_batch,
        )

    # Each chunk spans from one candidate to the next. The leading space guarantees a chunk before the first candidate.
    text = col("text")
    zero_counts = lit([0] * len(PII_TYPES))
    chunks = split(concat(lit(" "), text), f"(?={_PII_PATTERN})")
    values = array_prepend(
        regexp_extract_all(text, lit(f"(?=({_PII_PATTERN}))"), 1), ""
    )
    candidates = zip_with(
        chunks,
        values,
        lambda chunk, value: struct(chunk.alias("chunk"), value.alias("value")),
    )
    result = when(text.rlike("[0-9@]"), let(candidates, rewrite_text)).otherwise(
        make_state(text, lit(0), zero_counts)
    )
    counts = [col("result.counts")[i].cast("long") for i in range(len(PII_TYPES))]
    new_columns = {"text": col("result.text")} | {
        f"n_{name}": count for name, count in zip(PII_TYPES, counts)
    }
    new_columns["n_replaced"] = sum(counts)
    # Wrap the result in a generator so that it is evaluated once, however many columns and filters reference it.
    with_result = set_aside(docs, "text").select(
        "*", inline(array(struct(result.alias("result"))))
    )
    return restore_columns(
        with_result.withColumns(new_columns), docs.columns, *new_columns
    )
