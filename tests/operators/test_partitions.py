"""Tests that aggregates are exact in every layout and partition size is bounded as data grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.helpers import bag, make_df
from tillhouse.operators import partitions
from tillhouse.operators.partitions import (
    PartitionLayout,
    aggregate_with_layout,
    plan_partition_layout,
)
from tillhouse.plans.sales.facts import sales_per_order_and_category


@pytest.mark.parametrize("hot", [[], ["a"], [None], ["a", None, "absent"]])
def test_hot_keys_do_not_change_the_totals(spark, hot):
    rows = [
        (1, "x", "a"),
        (2, "x", "a"),
        (4, None, "a"),
        (8, "x", "b"),
        *[(16, "x", None)] * 2,
    ]
    df = make_df(spark, "amount int, detail, key", rows)
    actual = aggregate_with_layout(
        PartitionLayout("key", 3, hot), df, ["detail"], F.sum("amount").alias("amount")
    )
    assert bag(actual) == bag(
        [("a", "x", 3), ("a", None, 4), ("b", "x", 8), (None, "x", 32)]
    )


def test_plan_partition_layout_detects_hot_keys(spark):
    df = spark.range(2 * partitions.ROWS_PER_TASK).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key"
    )
    assert plan_partition_layout("key", df).hot == [1]
    assert plan_partition_layout("key", df.limit(0)).hot == []


def test_sales_partitions_stay_within_row_limit(shuffling_spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    order_ids = shuffling_spark.range(10_000).selectExpr(
        "string(greatest(id, 999)) AS order_id"
    )
    orders = order_ids.selectExpr("*", "'C1' AS customer_id")
    items = order_ids.selectExpr(
        "*", "'P1' AS product_id", "1L AS quantity", "2.00 AS unit_price"
    )
    products = make_df(shuffling_spark, "product_id, category", [("P1", "Audio")])
    sales = sales_per_order_and_category(orders, items, products, col("customer_id"))
    partition_stats = (
        sales.groupBy(spark_partition_id()).agg(count("*"), F.sum("units")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) <= 500
    assert sum(units for _, _, units in partition_stats) == 1000**2 + 9000
