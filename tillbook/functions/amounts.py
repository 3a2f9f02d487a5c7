"""Exact decimal arithmetic. Casting a decimal to a smaller scale rounds half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import fail_if_null

MONEY_TYPE = "decimal(18,2)"

_PERCENTAGE_PATTERN = r"\A[+-]?[0-9]{1,3}(\.[0-9]+)?\z"


def to_money(amount: Column) -> Column:
    """Cast the amount to ``MONEY_TYPE``, rounding to two decimal places."""
    return amount.cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY_TYPE``, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts as ``MONEY_TYPE``, returning 0 if there are no non-null values."""
    return to_money(zero_if_null(F.sum(amount)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide an amount by an amount or a count, to two decimal places. Return null if the denominator is 0.

    Pass ``MONEY_TYPE`` rather than a wider sum: Spark then divides at scale 20 or more, so rounding is unaffected.
    """
    return to_money(F.try_divide(numerator, denominator))


def percentage(numerator: Column, denominator: Column | str) -> Column:
    """Return one count as a percentage of another, to two decimal places."""
    return safe_divide(to_money(numerator * 100), denominator)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_percent_rate(text: Column, strict: bool = False) -> Column:
    """Parse a percentage such as ``13.75%``, `` 7 %`` or ``9`` into a rate with six decimal places.

    Invalid text returns null, or raises an error if ``strict``. Null input always returns null.
    """
    number = F.trim(F.replace(text, F.lit("%"), F.lit("")))
    rate = F.when(
        number.rlike(_PERCENTAGE_PATTERN),
        (number.cast("decimal(8,4)") / 100).cast("decimal(8,6)"),
    )
    return (
        F.when(text.isNotNull(), fail_if_null(rate, text, "rate is not a number"))
        if strict
        else rate
    )
