"""Row-level validation rules, used both to filter rows and to report rejection reasons."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


class Rule(NamedTuple):
    """A condition that a row must meet.

    Attributes:
        name: The rejection reason for a row that fails the rule.
        holds: True for valid rows. It may be null only for rows that fail an earlier rule.
        quarantine: Whether failing rows are quarantined for repair instead of being dropped.
    """

    name: str
    holds: Column
    quarantine: bool = False


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return true for rows that pass every rule, as a conjunction that Spark can push down."""
    return reduce(operator.and_, (rule.holds for rule in rules))


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all of them."""
    return coalesce(*(when(~rule.holds, rule.name) for rule in rules))


def needs_quarantine(rules: Sequence[Rule]) -> Column:
    """Return true for rows whose first failed rule requires quarantine. Supports pushdown."""
    predicate = lit(False)
    for rule in reversed(rules):
        predicate = (
            (~rule.holds | predicate) if rule.quarantine else (rule.holds & predicate)
        )
    return predicate
