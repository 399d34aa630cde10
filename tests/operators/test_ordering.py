"""Tests for ordered calculations across partitions against standard window functions."""

from random import Random

import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import bag, get_executed_plan, make_df
from tillhouse.operators.ordering import (
    add_previous_value,
    add_running_totals,
    top_n_per_group,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a hot key; disable AQE coalescing to preserve small partitions."""
    session = spark.newSession()
    choice = Random(1).choice
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = ["hot", "hot", "hot", "a", "z", None]
    values = [None] * 60 + [1, 2, 3]
    records = [(choice(keys), n, choice(values)) for n in range(400)]
    return make_df(session, "key, n int, value int", records)


def test_running_totals_accumulate_across_partitions(rows):
    expected = rows.selectExpr(
        "*", "sum(n) OVER (ORDER BY n DESC) AS a", "sum(n) OVER () AS b"
    )
    assert bag(add_running_totals(rows, [desc("n")], total=col("n"))) == bag(expected)


def test_previous_value_propagates_across_partitions_within_each_key(rows):
    window_spec = (
        "PARTITION BY key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected = rows.selectExpr("*", f"last(value, true) OVER ({window_spec})")
    assert bag(add_previous_value(rows, "key", ["n"], "value", "previous")) == bag(
        expected
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows, capsys):
    top_n_df = top_n_per_group(rows, ["key"], [desc("n")], 2)
    assert bag(top_n_df.select("position")) == {(1,): 4, (2,): 4}
    assert "row_number(), 2, Partial" in get_executed_plan(top_n_df, capsys)
