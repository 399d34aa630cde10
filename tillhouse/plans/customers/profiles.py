"""Customer profiles that combine account, order and visit data into one row per customer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit

from tillhouse.functions.numbers import money_or_zero
from tillhouse.operators.partitions import (
    aggregate_with_layout,
    plan_partition_layout,
    estimate_partition_count,
)
from tillhouse.plans.sales.facts import sales_per_order_and_category


def customer_profiles(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return signup, orders, revenue, top category, sessions and last visit per registered id.

    Each source is first aggregated per order, category or session, using keys that avoid skew from
    very active customers, and then to at most one row per customer and category. A single
    aggregation with bounded partition sizes then replaces three joins on ``customer_id``.
    """
    sales = sales_per_order_and_category(orders, items, products, col("customer_id"))
    visits = events.withColumnRenamed("user_id", "customer_id").dropna(
        subset="customer_id"
    )
    latest_order_date = F.max("order_date").alias("order_date")
    unique_orders = aggregate_with_layout(
        plan_partition_layout("order_id", orders),
        orders,
        ["customer_id"],
        latest_order_date,
    )
    partial_aggregates = [
        customers.groupBy("customer_id").agg(
            F.min("signup_date").alias("signup_date"), lit(True).alias("registered")
        ),
        unique_orders.groupBy("customer_id").agg(
            count("order_id").alias("orders"), latest_order_date
        ),
        sales.groupBy("customer_id", "category").agg(F.sum("revenue").alias("spent")),
        visits.groupBy("customer_id").agg(
            count_distinct("session_id").alias("sessions"),
            F.max("timestamp").alias("seen_at"),
        ),
    ]
    num_partitions = estimate_partition_count(
        customers.sparkSession, customers.count() + orders.count() + items.count()
    )
    top_category_sql = (
        "min(struct(-spent, category)) FILTER (WHERE category IS NOT NULL)"
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_aggregates,
        )
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("signup_date").alias("signup_date"),
            expr("coalesce(sum(orders), 0) AS orders"),
            F.max("order_date").alias("last_order_at"),
            money_or_zero(F.sum("spent")).alias("revenue"),
            expr(top_category_sql)["category"].alias("top_category"),
            expr("coalesce(sum(sessions), 0) AS sessions"),
            F.max("seen_at").alias("last_seen_at"),
            bool_or("registered").alias("registered"),
        )
        .filter("registered")
        .drop("registered")
    )
