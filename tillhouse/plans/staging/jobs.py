"""Batch jobs that backfill the staging tables or apply their backlog of changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.plans.staging.applying import apply_net_backlog
from tillhouse.plans.staging.tables import backfill, backfill_missing
from tillhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, WEB_EVENTS, Feed
from tillhouse.sources.warehouse import Warehouse, open_raw_layer


def stage_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Overwrite staging customers: trim names, lower-case emails and drop future signups."""
    return _backfill_and_read(spark, data_dir, warehouse_dir, CUSTOMERS, now)


def stage_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Overwrite staging products: trim strings, drop negative prices and quarantine overflows."""
    return _backfill_and_read(spark, data_dir, warehouse_dir, PRODUCTS, now)


def stage_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill staging orders from the initial load.

    Orders with a missing ID, a missing or future date, or a negative amount are dropped. Amounts
    that overflow the staging type are quarantined, and statuses are trimmed and upper-cased.
    """
    return _backfill_and_read(spark, data_dir, warehouse_dir, ORDERS, now)


def stage_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill staging order items from the initial load.

    Items with a missing ID, a quantity below 1 or a negative price are dropped. Prices that
    overflow the staging type are quarantined.
    """
    return _backfill_and_read(spark, data_dir, warehouse_dir, ORDER_ITEMS, now)


def stage_web_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill staging events by flattening the raw JSON into nine typed columns.

    Events with a missing ID or a missing or future timestamp are dropped. Unparseable timestamps
    and strings that exceed their maximum length are quarantined.
    """
    return _backfill_and_read(spark, data_dir, warehouse_dir, WEB_EVENTS, now)


def catch_up_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Catch up staging orders after a pause with a single merge of the net pending changes."""
    return _catch_up_and_read(spark, data_dir, warehouse_dir, ORDERS, now)


def catch_up_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Catch up staging order items after a pause with a single merge of the net pending changes."""
    return _catch_up_and_read(spark, data_dir, warehouse_dir, ORDER_ITEMS, now)


def _backfill_and_read(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    now: datetime,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill(open_raw_layer(spark, data_dir), warehouse, feed, now)
    return warehouse.staging(feed).read()


def _catch_up_and_read(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    now: datetime,
) -> DataFrame:
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill_missing(source, warehouse, [feed], now)
    table = warehouse.staging(feed)
    apply_net_backlog(table, feed, source.change_log(feed).read_parts(), now)
    return table.read()
