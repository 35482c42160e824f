"""Decimal helpers for dollar amounts, so that sums are exact and do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, raise_error, when

EXACT_DECIMAL_TYPE = "decimal(34,10)"
CENTS_DECIMAL_TYPE = "decimal(18,2)"


def to_exact_decimal(amount: Column) -> Column:
    """Cast a string or number to a decimal with scale 10; null if it is invalid or has over 24 integer digits."""
    return amount.try_cast(EXACT_DECIMAL_TYPE)


def overflow_as_double(amount: Column) -> Column:
    """Cast a string amount that overflows ``to_exact_decimal`` to double so it can still be summed; otherwise null."""
    return when(
        (length(amount) > 24) & to_exact_decimal(amount).isNull(), amount.cast("double")
    )


def exact_difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` as a double, avoiding floating-point error when both fit ``to_exact_decimal``."""
    return coalesce(
        (to_exact_decimal(left) - to_exact_decimal(right)).cast("double"),
        left.cast("double") - right.cast("double"),
    )


def _cast_or_raise(amount: Column, decimal_type: str) -> Column:
    error_message = concat(
        lit("the figure $"),
        amount.cast("string"),
        lit(" is too large to account for in cents"),
    )
    return coalesce(
        amount.try_cast(decimal_type),
        when(amount.isNotNull(), raise_error(error_message)),
    )


def round_to_cents(amount: Column) -> Column:
    """Round to cents, half away from zero, preserving nulls. An amount with over 16 integer digits fails the job."""
    return _cast_or_raise(amount, CENTS_DECIMAL_TYPE)


def try_round_to_cents(amount: Column) -> Column:
    """Round like ``round_to_cents``, but return null for an amount with over 16 integer digits."""
    return amount.try_cast(CENTS_DECIMAL_TYPE)


def exceeds_cents_precision(amount: Column) -> Column:
    """Return whether a string amount has too many digits for ``round_to_cents``."""
    return amount.isNotNull() & try_round_to_cents(amount).isNull()


def round_sum_to_cents(total: Column) -> Column:
    """Round a sum of doubles to cents, removing floating-point error first so that half a cent still rounds up."""
    return round_to_cents(_cast_or_raise(total, "decimal(24,7)"))
