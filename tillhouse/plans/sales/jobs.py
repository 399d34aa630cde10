"""Sales reporting jobs. All order statuses are included."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW, RANKING_DAYS
from tillhouse.functions.dates import midnight_before
from tillhouse.plans.marts.definitions import recent_orders
from tillhouse.plans.sales import facts, products, revenue
from tillhouse.plans.staging.tables import staged, read_staged_feeds, valid_catalogue
from tillhouse.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse


def order_line_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Publish a denormalized table of orders, lines and products for ad hoc analysis.

    Orders without lines and lines with unknown products are kept; lines with no order are dropped.
    """
    tables = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS, PRODUCTS), now)
    order_lines = facts.order_lines_with_products(*tables)
    return Warehouse.at(spark, warehouse_dir).store("order_line_facts", order_lines)


def category_revenue_rollup(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report revenue, units and orders per month and category, with monthly and grand totals."""
    tables = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS, PRODUCTS), now)
    return revenue.category_rollup(*tables)


def revenue_trend(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report gap-filled daily revenue with 7-day, month-to-date and week-over-week metrics."""
    return revenue.daily_trend(
        *read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    )


def approx_basket_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per month."""
    return revenue.basket_percentiles(staged(spark, data_dir, ORDERS, now))


def top_products_per_category(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    days: int = RANKING_DAYS,
    count: int = 5,
) -> DataFrame:
    """Rank the top products in each category by revenue over the last ``days`` days."""
    window_start = midnight_before(now, days)
    orders, *other_tables = read_staged_feeds(
        spark, data_dir, (ORDERS, ORDER_ITEMS, PRODUCTS), now, window_start
    )
    return products.category_leaders(
        recent_orders(orders, now, days), *other_tables, count
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Classify sold products by cumulative revenue: A (first 80%), B (up to 95%), C (the rest)."""
    return products.abc_classes(
        *read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    )


def tag_revenue(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Aggregate sales by product tag. A sale counts once for each of its product's tags."""
    orders, items = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    return products.revenue_by_tag(orders, items, valid_catalogue(spark, data_dir, now))


def products_bought_together(
    spark: SparkSession, data_dir: str, now: datetime = NOW, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs often bought together, with confidence and lift, for cross-selling."""
    orders, items = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    return products.basket_pairs(orders, items, min_baskets)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, now: datetime = NOW, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent products in order lines to identify best sellers and hot keys."""
    return products.frequent_products(
        staged(spark, data_dir, ORDER_ITEMS, now), min_share
    )
