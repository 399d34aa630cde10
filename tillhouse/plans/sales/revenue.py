"""Revenue and order amounts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lag,
    percentile_approx,
    row_number,
    sequence,
    trunc,
)

from tillhouse.functions.dates import month_key
from tillhouse.functions.numbers import money_or_zero
from tillhouse.plans.marts.definitions import daily_totals
from tillhouse.plans.sales.facts import sales_per_order_and_category, sales_aggregates
from tillhouse.schemas import MONEY
from tillhouse.session import materialize

# A percentile's rank error is at most the month's order count divided by this value.
PERCENTILE_ACCURACY = 2500


def category_rollup(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up revenue, units and distinct orders at each ``level``: category, month and total.

    Each order has one row per month and category. Counting only its first row per month, or its
    first row overall, gives distinct order counts without deduplicating order ids at each level.
    """
    month = month_key("order_date").alias("month")
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END"
    )
    distinct_orders_expr = """
        CASE grouping_id() WHEN 0 THEN count(*)
                           WHEN 1 THEN count_if(new_order OR new_month)
                           ELSE count_if(new_order) END
    """
    order_window = Window.partitionBy("order_id").orderBy("month")
    first_row_flags = {
        "new_order": row_number().over(order_window) == 1,
        "new_month": ~lag("month").over(order_window).eqNullSafe(col("month")),
    }
    return (
        sales_per_order_and_category(orders, items, products, month)
        .withColumns(first_row_flags)
        .rollup("month", "category")
        .agg(
            expr(level_expr).alias("level"),
            *sales_aggregates(),
            expr(distinct_orders_expr).alias("orders"),
        )
        .filter("orders > 0")
        .select("level", "month", "category", "revenue", "units", "orders")
    )


def daily_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue, and week-over-week change.

    Every date from the first sale to the last is included, with zero revenue if it has no sales.
    """
    daily_revenue = materialize(
        daily_totals(orders, items).filter("priced > 0").select("jour", "revenue")
    )
    date_spine = daily_revenue.select(
        explode(sequence(F.min("jour"), F.max("jour"))).alias("jour")
    )
    month_window = Window.partitionBy(trunc("jour", "month")).orderBy("jour")
    return (
        date_spine.join(daily_revenue, "jour", "left")
        .withColumn("revenue", money_or_zero("revenue"))
        .withColumn("age", explode(expr("sequence(0, 7)")))
        .groupBy(date_add("jour", "age").alias("jour"))
        .agg(
            expr("sum(revenue) FILTER (WHERE age = 0) AS revenue"),
            expr("sum(revenue) FILTER (WHERE age < 7) AS revenue_7d"),
            expr("sum(revenue) FILTER (WHERE age = 7) AS week_ago"),
        )
        .dropna(subset="revenue")
        .withColumn("month_to_date", F.sum("revenue").over(month_window))
        .withColumn("week_change", expr("revenue - week_ago").cast(MONEY))
        .drop("week_ago")
    )


def basket_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null order amounts per month."""
    percentiles = percentile_approx(
        "total_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        orders.dropna(subset="total_amount")
        .groupBy(month_key("order_date").alias("month"))
        .agg(count("*").alias("orders"), percentiles.alias("at"))
        .selectExpr("month", "orders", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
