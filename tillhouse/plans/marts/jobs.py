"""Jobs that build the marts and run the dashboard queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.plans.customers.profiles import customer_profiles
from tillhouse.plans.marts import dashboard
from tillhouse.plans.marts.definitions import (
    CUSTOMER_COHORTS,
    DAILY_REVENUE,
    TOP_PRODUCTS,
    Mart,
    product_sort_order,
)
from tillhouse.plans.marts.refresh import build_mart, mart_table
from tillhouse.plans.staging.tables import staged, read_staged_feeds
from tillhouse.schemas import CUSTOMERS, FEEDS, ORDERS
from tillhouse.sources.warehouse import Warehouse


def mart_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build the daily revenue mart: line revenue ``ca_jour`` and distinct orders per ``jour``.

    A day without a priced line has null revenue, and a day without orders has no row.
    """
    return _build_and_read_mart(
        spark, data_dir, warehouse_dir, DAILY_REVENUE, now
    ).orderBy("jour")


def mart_top_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build the top products mart: the top 20 by revenue over the last 30 days.

    Orders without lines appear as a row of nulls. Rows with null revenue sort first.
    """
    return _build_and_read_mart(
        spark, data_dir, warehouse_dir, TOP_PRODUCTS, now
    ).orderBy(*product_sort_order())


def mart_customer_cohorts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build the cohort mart: customer count and percentage who ever ordered, by signup month."""
    return _build_and_read_mart(
        spark, data_dir, warehouse_dir, CUSTOMER_COHORTS, now
    ).orderBy("mois_inscription")


def mart_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build one profile per customer: account, orders, revenue, top category and web activity.

    The top category is the one with the highest spend, with ties broken alphabetically.
    """
    profiles = customer_profiles(*read_staged_feeds(spark, data_dir, FEEDS, now))
    return Warehouse.at(spark, warehouse_dir).store("customer_profiles", profiles)


def dashboard_revenue_last_days(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 14
) -> DataFrame:
    """Return the daily mart's revenue and order counts for the latest order dates (line chart)."""
    return dashboard.revenue_last_days(
        _read_or_build_mart(spark, data_dir, DAILY_REVENUE, now), days
    )


def dashboard_top_ten_products(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the first ten rows of the top products mart (bar chart)."""
    return dashboard.top_products_head(
        _read_or_build_mart(spark, data_dir, TOP_PRODUCTS, now), 10
    )


def dashboard_latest_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    count: int = dashboard.LATEST_ORDER_COUNT,
) -> DataFrame:
    """Return the latest orders with customer names (table)."""
    orders, customers = read_staged_feeds(spark, data_dir, (ORDERS, CUSTOMERS), now)
    return dashboard.latest_orders(orders, customers, count)


def dashboard_latest_day_orders(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the number of orders on the latest order date (KPI tile)."""
    last_month = Warehouse(spark, data_dir).staging(ORDERS).last_month()
    return dashboard.latest_day_order_count(
        staged(spark, data_dir, ORDERS, now, last_month)
    )


def dashboard_average_basket(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the all-time average order value as ``acg_cart`` (KPI tile)."""
    return dashboard.average_order_value(staged(spark, data_dir, ORDERS, now))


def _build_and_read_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    mart: Mart,
    now: datetime,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    window_start = mart.window_start(now)
    inputs = {
        feed: staged(spark, data_dir, feed, now, window_start) for feed in mart.inputs
    }
    build_mart(warehouse, mart, inputs, now)
    return mart_table(warehouse, mart).read()


def _read_or_build_mart(
    spark: SparkSession, data_dir: str, mart: Mart, now: datetime
) -> DataFrame:
    """Read the mart from ``data_dir``, or build it in a temporary warehouse if it is missing."""
    table = mart_table(Warehouse(spark, data_dir), mart)
    return (
        table.read()
        if table.exists()
        else _build_and_read_mart(spark, data_dir, None, mart, now)
    )
