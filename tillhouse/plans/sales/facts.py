"""Shared joins for the sales reports.

A *sale* is an order joined to a priced line on ``order_id``. Duplicate rows multiply the results,
as in the marts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.numbers import line_amount
from tillhouse.operators.joins import join_dimension, skew_left_join, lookup
from tillhouse.operators.partitions import aggregate_with_layout, plan_partition_layout
from tillhouse.schemas import MONEY


def sales_per_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``units`` for each product with at least one sale."""
    return (
        _filter_to_known_orders(_priced_lines(items), orders)
        .groupBy("product_id")
        .agg(*sales_aggregates())
    )


def sales_per_order_and_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, period: Column
) -> DataFrame:
    """Sum ``revenue`` and ``units`` by order id, order ``period`` and ``category``.

    The result is partitioned by order id into partitions of bounded size.
    """
    layout = plan_partition_layout("order_id", orders, items)
    lines = join_dimension(
        _priced_lines(items), product_categories(products), "product_id"
    )
    totals = aggregate_with_layout(layout, lines, ["category"], *sales_aggregates())
    order_periods = orders.select(period, "order_id", lit(1).alias("copies"))
    order_row_counts = aggregate_with_layout(
        layout,
        order_periods,
        order_periods.columns[:1],
        F.sum("copies").alias("copies"),
    )
    return _scale_by_order_copies(totals.join(order_row_counts, "order_id"))


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum ``revenue`` and ``units``."""
    return [F.sum(name).alias(name) for name in ("revenue", "units")]


def product_categories(products: DataFrame) -> DataFrame:
    """Return one ``category`` per product: the minimum if it has several, null if it has none."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def order_lines_with_products(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join orders to their lines and product details, leaving nulls where nothing matches."""
    product_details = products.selectExpr(
        "product_id", "name AS product_name", "category", "brand"
    )
    lines = join_dimension(items, product_details, "product_id")
    return skew_left_join(orders, lines, ["order_id"]).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        *product_details.columns,
        "quantity",
        "unit_price",
        line_amount().cast(MONEY).alias("line_amount"),
    )


def _priced_lines(items: DataFrame) -> DataFrame:
    return items.dropna(subset=["quantity", "unit_price"]).select(
        "order_id",
        "product_id",
        line_amount().alias("revenue"),
        col("quantity").alias("units"),
    )


def _filter_to_known_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep lines with a matching order, scaling revenue and units by the order's row count."""
    order_row_counts = orders.groupBy("order_id").agg(count("*").alias("copies"))
    return _scale_by_order_copies(lookup(lines, order_row_counts, ["order_id"]))


def _scale_by_order_copies(lines: DataFrame) -> DataFrame:
    """Multiply revenue and units by the order's ``copies`` instead of duplicating its lines."""
    return (
        lines.withColumn("revenue", expr("revenue * copies").cast(MONEY))
        .withColumn("units", expr("units * copies"))
        .drop("copies")
    )
