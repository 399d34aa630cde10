"""Abandoned carts: cart additions with no order from the same customer within the grace period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, expr, lit, when

from tillhouse.functions.dates import timestamp_ntz_literal, time_bucket
from tillhouse.operators.changes import inserts
from tillhouse.operators.temporal import flag_followed_within
from tillhouse.plans.staging.cleaning import clean_feed
from tillhouse.schemas import (
    ACTION,
    BIGINT,
    DELETE,
    INSERT,
    TIMESTAMP_NTZ,
    ORDERS,
    TEXT,
    WEB_EVENTS,
    build_schema,
)
from tillhouse.session import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import RawLayer, Warehouse
from tillhouse.streaming.running import Stream, make_patch_writer

# A cart addition counts as converted if the customer places an order within this interval.
GRACE_PERIOD = timedelta(hours=1)

_TABLE_NAME = "cart_activity"
_SCHEMA = build_schema(
    user_id=TEXT, product_id=TEXT, happened_at=TIMESTAMP_NTZ, period=BIGINT
)


def table(warehouse: Warehouse) -> Table:
    """Return the state table of unconverted cart additions and all order timestamps.

    Orders have a null ``product_id`` and are retained because an addition may arrive long after its
    matching order. ``period`` is the index of the row's time bucket, one grace period wide.
    """
    return warehouse.mart(_TABLE_NAME, _SCHEMA, _SCHEMA.names)


def get_abandoned_cart_items(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the unconverted cart additions whose grace period has expired."""
    additions_df = (
        table(warehouse).read().dropna().withColumnRenamed("happened_at", "added_at")
    )
    return additions_df.filter(
        col("added_at") <= timestamp_ntz_literal(now - GRACE_PERIOD)
    ).drop("period")


def nearby_periods(activity: DataFrame) -> DataFrame:
    """Return the user and period keys that can match ``activity``: same or adjacent buckets."""
    return activity.selectExpr(
        "user_id", "explode(sequence(period - 1, period + 1)) AS period"
    )


def settle_carts(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a changeset inserting new orders and unconverted additions, deleting converted ones."""
    combined_df = materialize(
        stored.withColumn("is_new", lit(False))
        .unionByName(activity.withColumn("is_new", lit(True)))
        .groupBy(*_SCHEMA.names)
        .agg(bool_and("is_new").alias("is_new"))
    )
    orders_df = combined_df.filter("product_id IS NULL")
    return materialize(
        flag_followed_within(
            combined_df,
            "happened_at",
            orders_df,
            "happened_at",
            ["user_id"],
            GRACE_PERIOD,
        )
        .withColumn("cleared", expr("followed AND product_id IS NOT NULL"))
        .filter("is_new != cleared")
        .withColumn(ACTION, when(col("cleared"), DELETE).otherwise(INSERT))
    )


def stream(source: RawLayer, warehouse: Warehouse, now: datetime | None) -> Stream:
    """Build a stream that matches cart additions to orders within and across micro-batches."""
    events_df, orders_df = (
        clean_feed(feed, inserts(source.change_log(feed).stream()), now)
        for feed in (WEB_EVENTS, ORDERS)
    )
    additions_df = events_df.filter("event_type = 'add_to_cart'").selectExpr(
        "user_id", "product_id", "timestamp AS happened_at"
    )
    order_times_df = orders_df.selectExpr(
        "customer_id AS user_id", "order_date AS happened_at"
    )
    activity = additions_df.dropna().unionByName(
        order_times_df, allowMissingColumns=True
    )
    activity = activity.withColumn("period", time_bucket("happened_at", GRACE_PERIOD))
    write_batch = make_patch_writer(table(warehouse), nearby_periods, settle_carts)
    return Stream(activity, write_batch, warehouse.checkpoint(_TABLE_NAME))
