"""Data quality jobs. They report issues without modifying the data they check."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.operators.changes import inserts, table_as_of
from tillhouse.plans.quality import audits, profiles
from tillhouse.plans.staging.applying import apply_pending_batches
from tillhouse.plans.staging.cleaning import clean_feed
from tillhouse.plans.staging.tables import backfill, read_staged_feeds, valid_catalogue
from tillhouse.schemas import FEEDS, ORDER_ITEMS, ORDERS, WEB_EVENTS
from tillhouse.sources.warehouse import Warehouse, open_raw_layer


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the raw tables' declared but unenforced primary and foreign keys."""
    source = open_raw_layer(spark, data_dir)
    return audits.key_violations(
        {feed: source.stored_rows(feed) for feed in FEEDS if feed.keys}
    )


def staging_reject_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count all raw rows by validation outcome: accepted, or rejected by the first failed rule."""
    source = open_raw_layer(spark, data_dir)
    return audits.validation_outcome_counts(
        {feed: source.stored_rows(feed) for feed in FEEDS}, now
    )


def quarantined_rows(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List raw rows that pass the business rules but need repair to fit the staging types."""
    source = open_raw_layer(spark, data_dir)
    return audits.quarantined({feed: source.stored_rows(feed) for feed in FEEDS}, now)


def reconcile_raw_and_staging(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find orders that differ between the merged staging table and the cleaned current raw table.

    Drift is a side effect of the merge rules. For example, an order updated to a negative amount
    keeps its old staged row. If ``data_dir`` has no staging table, a temporary one is backfilled
    and the change log is merged into it.
    """
    source = open_raw_layer(spark, data_dir)
    change_log = source.change_log(ORDERS).read()
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.staging(ORDERS).exists():
        warehouse = Warehouse.at(spark, None)
        backfill(source, warehouse, ORDERS, now)
        apply_pending_batches(source, warehouse, ORDERS, now)
    expected = clean_feed(
        ORDERS, table_as_of(source.first_load(ORDERS), change_log), now
    )
    return audits.drifted_keys(expected, warehouse.staging(ORDERS).read(), ORDERS.keys)


def order_total_mismatches(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List orders whose total differs from the sum of their line amounts.

    These explain discrepancies between average order value, which uses order totals, and the
    revenue marts, which use line amounts.
    """
    orders, items = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    return audits.total_mismatches(orders, items)


def event_arrival_delays(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report event delays per batch to show how long late-arriving data affects daily metrics."""
    change_log = open_raw_layer(spark, data_dir).change_log(WEB_EVENTS).read()
    return audits.arrival_delays(clean_feed(WEB_EVENTS, inserts(change_log), now))


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields, types and string lengths in raw events to detect schema drift."""
    return profiles.field_profile(
        open_raw_layer(spark, data_dir).stored_rows(WEB_EVENTS), "event"
    )


def product_attribute_facets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build catalogue facets by counting products per category, attribute and value."""
    return profiles.attribute_facets(valid_catalogue(spark, data_dir, now))
