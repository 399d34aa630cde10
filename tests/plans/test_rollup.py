"""Tests that the category rollup counts distinct orders at every grouping level."""

from tests.helpers import (
    ORDER_SCHEMA,
    ORDER_ITEM_SCHEMA,
    bag,
    get_executed_plan,
    make_df,
)
from tillhouse.plans.sales.revenue import category_rollup


def test_rollup_counts_distinct_orders_without_expanding_order_ids(spark, capsys):
    order_dates = [
        ("O1", "2026-01-05"),
        ("O1", "2026-01-06"),
        ("O1", "2026-02-01"),
        ("O2", "2026-02-02"),
    ]
    items = [("O1", "P1"), ("O1", "P2"), ("O2", "P1"), ("O2", "P1")]
    rollup_df = category_rollup(
        make_df(
            spark,
            ORDER_SCHEMA,
            [(order_id, "C1", day, None, None) for order_id, day in order_dates],
        ),
        make_df(spark, ORDER_ITEM_SCHEMA, [(*item, 1, "1.00") for item in items]),
        make_df(spark, "product_id, category", [("P1", "Audio")]),
    )
    expected = [
        ("category", "2026-01", "Audio", "2.00", 2, 1),
        ("category", "2026-01", None, "2.00", 2, 1),
        ("category", "2026-02", "Audio", "3.00", 3, 2),
        ("category", "2026-02", None, "1.00", 1, 1),
        ("month", "2026-01", None, "4.00", 4, 1),
        ("month", "2026-02", None, "4.00", 4, 2),
        ("total", None, None, "8.00", 8, 2),
    ]
    assert bag(rollup_df) == bag(expected)
    expand_nodes = [
        node
        for node in get_executed_plan(rollup_df, capsys).splitlines()
        if "Expand" in node
    ]
    assert expand_nodes and not any("order_id" in node for node in expand_nodes)
