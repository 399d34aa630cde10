"""String cleaning. Trimming strips only outer spaces; tabs and non-breaking spaces are kept."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, trim, upper

# Strings the shop's source systems use for missing values in CSV and JSON files.
NULL_TOKENS = ("NULL", "null", "")


def null_if_token(expr: str) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null in a string column or SQL expression."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(f"IF({expr} IN ({tokens}), NULL, {expr})")


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase a string. Used to normalize order statuses for comparison."""
    return upper(trim(text))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase a string. Used to normalize emails and tags for comparison."""
    return lower(trim(text))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def fits_widths(max_lengths: Mapping[str, int]) -> Column:
    """Check that each listed column is null or within its maximum character length."""
    checks = (
        f"(`{name}` IS NULL OR length(`{name}`) <= {limit})"
        for name, limit in max_lengths.items()
    )
    return F.expr(" AND ".join(checks))
