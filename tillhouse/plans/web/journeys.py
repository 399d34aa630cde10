"""Customer journey analysis: order attribution, view conversion and product PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide

from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_previous_value
from tillhouse.operators.temporal import as_of_join, flag_followed_within, in_time_range
from tillhouse.session import materialize

DAMPING_FACTOR = 0.85


def last_touch_attribution(
    orders: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each order with its customer's last ``referrer`` within the ``lookback`` window."""
    touchpoints = (
        events.dropna(subset=["user_id", "referrer"])
        .groupBy(
            col("user_id").alias("customer_id"), col("timestamp").alias("touched_at")
        )
        .agg(F.min("referrer").alias("referrer"))
    )
    attributed_orders = as_of_join(
        orders, "order_date", touchpoints, "touched_at", "customer_id", lookback
    )
    return attributed_orders.select(
        "order_id", "order_date", "total_amount", "referrer", "touched_at"
    )


def view_conversion(
    events: DataFrame, orders: DataFrame, items: DataFrame, conversion_window: timedelta
) -> DataFrame:
    """Count each product's signed-in viewers and those who ordered it within ``conversion_window``."""
    join_keys = ["user_id", "product_id"]
    views = materialize(
        _product_views(events).select(*join_keys, "event_id", "timestamp")
    )
    candidate_orders = (
        orders.filter(
            in_time_range("order_date", views, "timestamp", conversion_window)
        )
        .selectExpr("order_id", "customer_id AS user_id", "order_date")
        .distinct()
    )
    purchases = lookup(
        items.select("order_id", "product_id").distinct(),
        candidate_orders,
        ["order_id"],
    )
    return (
        flag_followed_within(
            views, "timestamp", purchases, "order_date", join_keys, conversion_window
        )
        .groupBy("product_id")
        .agg(
            count_distinct("event_id").alias("views"),
            count_distinct("user_id").alias("viewers"),
            expr("count(DISTINCT user_id) FILTER (WHERE followed) AS buyers"),
        )
        .withColumn("conversion", try_divide("buyers", "viewers"))
    )


def product_page_rank(events: DataFrame, iterations: int) -> DataFrame:
    """Compute each viewed product's PageRank, using consecutive views in a session as edges."""
    order_by = ["timestamp", "event_id", "product_id"]
    views = materialize(
        _product_views(events).select("session_id", *order_by).dropna().distinct()
    )
    edges = (
        add_previous_value(views, "session_id", order_by, "product_id", "source")
        .filter("source != product_id")
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = views.select(col("product_id").alias("node")).distinct()
    return page_rank(nodes, edges, iterations, DAMPING_FACTOR).withColumnRenamed(
        "node", "product_id"
    )


def _product_views(events: DataFrame) -> DataFrame:
    return events.filter("event_type = 'product_view' AND product_id IS NOT NULL")
