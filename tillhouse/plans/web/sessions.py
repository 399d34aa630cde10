"""Session and daily visitor metrics. All are aggregates, so they tolerate skew from crawlers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
    when,
)

from tillhouse.functions.dates import calendar_date, interval_since_year_one
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# Log2 of the number of registers in a HyperLogLog sketch, for a standard error below 1%.
HLL_LG_CONFIG_K = 14


def session_summaries(events: DataFrame) -> DataFrame:
    """Return one row per session, with its last non-null user and first non-null referrer."""
    viewed_product_id = expr("IF(event_type = 'product_view', product_id, NULL)")
    return (
        events.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(
            _first_non_null("user_id", -interval_since_year_one("timestamp")).alias(
                "user_id"
            ),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count_distinct("event_id").alias("events"),
            count_distinct(viewed_product_id).alias("products_viewed"),
            _first_non_null("referrer", col("timestamp")).alias("entry_referrer"),
            expr("bool_or(event_type <=> 'purchase') AS purchased"),
        )
    )


def _first_non_null(col_name: str, order_by: Column) -> Column:
    """Return the first non-null value sorted by ``order_by``, breaking ties by smallest value."""
    return F.min(when(isnotnull(col_name), struct(order_by, col_name)))[col_name]


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions reaching view, cart, checkout and purchase, per day and device.

    The steps must occur in that order. To avoid one join per step, the funnel is evaluated from
    both ends: a session converts if and only if its first cart event after its first view is no
    later than its last checkout before its last purchase.
    """
    events = materialize(
        events.select("session_id", "device", "event_type", "timestamp").dropna(
            subset="session_id"
        )
    )
    sessions = events.groupBy("session_id").agg(
        F.min(calendar_date("timestamp")).alias("day"),
        F.min("device").alias("device"),
        F.min(_event_timestamp("product_view")).alias("first_view"),
        F.max(_event_timestamp("checkout")).alias("last_checkout"),
        F.max(_event_timestamp("purchase")).alias("last_purchase"),
    )
    mid_funnel_events = events.filter("event_type IN ('add_to_cart', 'checkout')").drop(
        "device"
    )
    mid_funnel_times = (
        lookup(mid_funnel_events, sessions, ["session_id"])
        .groupBy("session_id")
        .agg(
            F.min(_event_timestamp("add_to_cart", "timestamp >= first_view")).alias(
                "cart"
            ),
            F.max(_event_timestamp("checkout", "timestamp <= last_purchase")).alias(
                "final_checkout"
            ),
        )
    )
    return (
        sessions.join(mid_funnel_times, "session_id", "left")
        .groupBy("day", "device")
        .agg(
            count("*").alias("sessions"),
            count("first_view").alias("viewed"),
            count("cart").alias("carted"),
            expr("count_if(cart <= last_checkout) AS checked_out"),
            expr("count_if(cart <= final_checkout) AS purchased"),
        )
    )


def _event_timestamp(event_type: str, condition: str = "true") -> Column:
    return expr(f"IF(event_type = '{event_type}' AND {condition}, timestamp, NULL)")


def daily_visitors(events: DataFrame) -> DataFrame:
    """Return daily event counts and approximate distinct sessions, users and trailing 7-day users.

    The events are scanned once. The 7-day estimate comes from merging the daily HLL sketches.
    """
    daily = events.groupBy(calendar_date("timestamp").alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_estimate(hll_sketch_agg("session_id", HLL_LG_CONFIG_K)).alias(
            "sessions"
        ),
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("user_sketch"),
    )
    return (
        daily.withColumn("age", explode(expr("sequence(0, 6)")))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            expr("max(events) FILTER (WHERE age = 0) AS events"),
            expr("max(sessions) FILTER (WHERE age = 0) AS sessions"),
            expr(
                "max(hll_sketch_estimate(user_sketch)) FILTER (WHERE age = 0) AS users"
            ),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users_7d"),
        )
        .dropna(subset="events")
    )
