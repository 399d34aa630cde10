"""Tests for joins with skewed and null join keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import bag, get_executed_plan, make_df
from tillhouse.operators import joins
from tillhouse.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_dimension,
    skew_left_join,
    lookup,
    semi_join,
    anti_join,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, using low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(0, 60_000, 1, 8)
    return df.selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("partitions", [64, 2500])
def test_lookup_splits_skewed_partition_between_aggregations(
    skewed, capsys, partitions
):
    skewed.sparkSession.conf.set("spark.sql.shuffle.partitions", partitions)
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").max("value", "count"), capsys
    )


def test_skew_left_join_splits_skewed_partition_on_right_side(skewed, capsys):
    joined_df = skew_left_join(skewed.select("key").distinct(), skewed, ["key"])
    assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_large_dimension_join_balances_partitions_without_aqe(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = skewed.union(skewed.limit(3000).selectExpr("NULL", "value"))
    dim_df = make_df(
        skewed.sparkSession, "key, name", zip(["0", "0", "1", None], "abcd")
    )

    joined_df = join_dimension(fact_df, dim_df, "key")
    assert bag(joined_df) == bag(fact_df.join(dim_df, "key", "left"))
    partition_sizes = bag(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 10


@pytest.mark.parametrize("count", [BROADCAST_ROWS, BROADCAST_ROWS + 1])
def test_broadcast_if_small_respects_row_threshold(shuffling_spark, capsys, count):
    right = broadcast_if_small(shuffling_spark.range(5), count)
    plan = get_executed_plan(
        lookup(shuffling_spark.range(9), right, ["id"], "left_anti"), capsys
    )
    assert ("BroadcastHashJoin" in plan) == (count == BROADCAST_ROWS)


def test_skew_left_join_matches_builtin_left_join(spark):
    left = make_df(
        spark, "key, a", [("k", "1"), ("k", "1"), ("lone", "2"), (None, "3")]
    )
    right = make_df(
        spark, "key, b", [("k", "x"), ("k", None), ("other", "y"), (None, "z")]
    )
    assert bag(skew_left_join(left, right, ["key"])) == bag(
        left.join(right, "key", "left")
    )


def test_null_keys_never_match_in_semi_and_anti_joins(spark):
    df = make_df(spark, "value, key", [("1", "a"), ("1", "a"), ("2", "b"), ("3", None)])
    keys_df = make_df(spark, "key", [("a",), ("a",), (None,)])
    assert bag(semi_join(df, keys_df, ["key"])) == {("1", "a"): 2}
    assert bag(anti_join(df, keys_df, ["key"])) == {("2", "b"): 1, ("3", None): 1}
