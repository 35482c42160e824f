"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract, replace

# The characters with the Unicode White_Space property. A byte-order mark is not one of them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern`` in DOTALL mode; null if unmatched or empty."""
    return nullif(regexp_extract(text, f"(?s){pattern}", group), lit(""))
