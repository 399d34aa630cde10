"""Tests for the marts and dashboard, using synthetic data small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    ORDER_ITEM_SCHEMA,
    bag,
    make_df,
    collect_rows,
)
from tillhouse.plans.marts import dashboard, jobs, refresh
from tillhouse.plans.marts.definitions import (
    CUSTOMER_COHORTS,
    DAILY_REVENUE,
    MARTS,
    TOP_PRODUCTS,
)
from tillhouse.plans.marts.refresh import mart_table, refresh_marts
from tillhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.table import build_changeset
from tillhouse.sources.warehouse import Warehouse

NOW = datetime(2026, 9, 15)


def build_small_warehouse(spark, warehouse_dir):
    """Build a warehouse with populated staging tables and refreshed marts."""
    customers = [
        ("C1", None, None, "Ana", "Roy", "2026-01-10"),
        ("C2", None, None, "Bo", None, "2026-01-20"),
        ("C3", None, None, "Cy", "Lin", "2026-01-31"),
        ("C4", None, None, "Di", "Moy", "2026-02-05"),
        ("C5", None, None, "Ed", "Sow", None),
    ]
    products = [("P1", "Mouse", None, None, None), ("P2", "Cable", None, None, None)]
    orders = [
        ("O1", "C1", "2026-08-15 23:59:59", "PAID", "20.00"),
        ("O2", "C1", "2026-08-16 00:00:00", "CANCELLED", "35.50"),
        ("O3", "C2", "2026-08-16 12:00:00", "PAID", None),
        ("O4", "C9", "2026-09-20 08:00:00", "PAID", "10.00"),
    ]
    items = [
        ("O1", "P1", 2, "10.00"),
        ("O2", "P1", 1, "10.00"),
        ("O2", "P2", 3, "8.50"),
        ("O3", "P9", 1, "5.00"),
        ("O3", "P2", None, "8.50"),
        ("O5", "P1", 4, "10.00"),
    ]
    warehouse = Warehouse(spark, str(warehouse_dir))
    for feed, schema, rows in [
        (CUSTOMERS, CUSTOMER_SCHEMA, customers),
        (PRODUCTS, "product_id, name, category, brand, price money", products),
        (ORDERS, ORDER_SCHEMA, orders),
        (ORDER_ITEMS, ORDER_ITEM_SCHEMA, items),
    ]:
        warehouse.staging(feed).replace(make_df(spark, schema, rows))
    refresh_marts(warehouse, MARTS, NOW)
    return warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return build_small_warehouse(spark, tmp_path_factory.mktemp("shop"))


def test_daily_revenue_is_null_without_priced_items(spark, shop):
    assert collect_rows(jobs.dashboard_revenue_last_days(spark, shop.root)) == [
        ("2026-09-20", None, 1),
        ("2026-08-16", "40.50", 2),
        ("2026-08-15", "20.00", 1),
    ]


def test_orders_without_items_sort_first_in_top_products(spark, shop):
    assert collect_rows(jobs.dashboard_top_ten_products(spark, shop.root)) == [
        (None, None, None),
        ("P2", "Cable", "25.50"),
        ("P1", "Mouse", "10.00"),
        ("P9", None, "5.00"),
    ]


def test_excludes_cohorts_without_buyers(spark, shop):
    assert collect_rows(jobs.mart_customer_cohorts(spark, shop.root)) == [
        ("2026-01", 3, 2, "66.7")
    ]


def test_latest_orders_excludes_unmatched_customers(spark, shop):
    assert collect_rows(
        jobs.dashboard_latest_orders(spark, shop.root).drop("order_date")
    ) == [
        ("PAID", None, None),
        ("CANCELLED", "35.50", "Ana Roy"),
        ("PAID", "20.00", "Ana Roy"),
    ]


@pytest.mark.parametrize("first_look", [2, 4])
def test_latest_orders_is_independent_of_initial_candidate_limit(shop, first_look):
    orders_df, customers_df = (
        shop.staging(feed).read() for feed in (ORDERS, CUSTOMERS)
    )
    latest_df = dashboard.latest_orders(orders_df, customers_df, 2, first_look)
    assert collect_rows(latest_df.select("order_status")) == [("PAID",), ("CANCELLED",)]


def test_latest_day_order_count_and_average_order_value(spark, shop):
    assert collect_rows(jobs.dashboard_latest_day_orders(spark, shop.root)) == [(1,)]
    assert collect_rows(jobs.dashboard_average_basket(spark, shop.root)) == [
        ("21.833333",)
    ]


def test_refresh_skips_up_to_date_marts(shop):
    refresh_marts(shop, MARTS, NOW)
    assert [mart_table(shop, mart).latest() for mart in MARTS] == [1, 1, 1]


@pytest.mark.parametrize("share", [0, 1], ids=["in_full", "by_difference"])
def test_refresh_handles_deleted_and_late_arriving_orders(
    spark, tmp_path, monkeypatch, share
):
    monkeypatch.setattr(refresh, "FULL_REFRESH_SHARE", share)
    warehouse = build_small_warehouse(spark, tmp_path)
    late_df = make_df(
        spark, ORDER_SCHEMA, [("O5", "C4", "2026-08-17 00:00:00", "PAID", None)]
    )
    warehouse.staging(ORDERS).patch(
        build_changeset(make_df(spark, "order_id", [("O3",), ("O4",)]), late_df)
    )
    refresh_marts(warehouse, MARTS, NOW)

    assert {
        mart: sorted(collect_rows(mart_table(warehouse, mart).read())) for mart in MARTS
    } == {
        DAILY_REVENUE: [
            ("2026-08-15", "20.00", 1),
            ("2026-08-16", "35.50", 1),
            ("2026-08-17", "40.00", 1),
        ],
        TOP_PRODUCTS: [("P1", "Mouse", "50.00"), ("P2", "Cable", "25.50")],
        CUSTOMER_COHORTS: [("2026-01", 3, 1, "33.3"), ("2026-02", 1, 1, "100.0")],
    }


def test_all_marts_share_one_scan_of_each_fact_table(spark, tmp_path, monkeypatch):
    warehouse = build_small_warehouse(spark, tmp_path)
    scans = []
    candidate_rows = refresh.candidate_rows

    def record_scan(df, *args):
        scans.append(df.columns)
        return candidate_rows(df, *args)

    monkeypatch.setattr(refresh, "candidate_rows", record_scan)
    changeset = build_changeset(
        make_df(spark, "order_id", [("O3",)]), make_df(spark, ORDER_SCHEMA, [])
    )
    warehouse.staging(ORDERS).patch(changeset)
    refresh_marts(warehouse, MARTS, NOW)
    assert sorted(scans) == sorted(
        feed.staged.names for feed in (CUSTOMERS, ORDERS, ORDER_ITEMS)
    )


def test_top_products_rolling_window_advances_with_date(spark, tmp_path):
    warehouse = build_small_warehouse(spark, tmp_path)
    refresh_marts(warehouse, MARTS, NOW + timedelta(days=1))
    assert bag(mart_table(warehouse, TOP_PRODUCTS).read()) == {(None, None, None): 1}
