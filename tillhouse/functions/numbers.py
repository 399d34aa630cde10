"""Exact arithmetic on money and counts, and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substr,
    when,
)

from tillhouse.schemas import MONEY

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\z"
_SCIENTIFIC_PATTERN = r"^(-?)(\d)\.(\d+)E(-?\d+)\z"


def parse_count(text: Column) -> Column:
    """Parse an integer string, returning null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_money(text: Column, scale: int = 2) -> Column:
    """Parse an amount to ``scale`` decimals, rounding half away from zero; null if not numeric."""
    rounded = text.try_cast(f"decimal({MONEY.precision - MONEY.scale + scale},{scale})")
    return when(text.rlike(_DECIMAL_PATTERN), rounded.cast(MONEY))


def line_amount() -> Column:
    """Return quantity times unit price for an order line, or null if either is null."""
    return expr("quantity * unit_price")


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the money type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def percent(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of a total, rounded half up to one decimal place.

    Uses decimals because with doubles 23 out of 80 evaluates to just below 28.75.
    """
    return (col(count_col).cast("decimal(18,0)") * 100 / col(total_col)).cast(
        "decimal(4,1)"
    )


def format_plain_number(text: Column) -> Column:
    """Rewrite a Spark-formatted number without scientific notation or trailing fractional zeros."""
    sign, leading_digit, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, n) for n in range(1, 5)
    )
    digits = concat(leading_digit, fraction)
    exponent = exponent.try_cast("int")
    large = concat(
        sign, rpad(digits, exponent + 1, "0"), lit("."), substr(digits, exponent + 2)
    )
    small = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
    expanded = when(exponent >= 0, large).when(exponent < 0, small).otherwise(text)
    return regexp_replace(expanded, r"(?:\.0*|(\.\d*[1-9])0+)\z", "$1")
