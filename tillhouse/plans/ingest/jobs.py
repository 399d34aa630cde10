"""Jobs that inspect the landing area, run the initial load and load individual files."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from tillhouse.defaults import NOW, SECOND_DAY_FILES
from tillhouse.functions.jsons import as_struct, unescape_numbers
from tillhouse.functions.text import null_if_token
from tillhouse.plans.history.raw_tables import seed_from_raw_table
from tillhouse.plans.ingest import inspection, loading
from tillhouse.schemas import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    WEB_EVENTS,
    Feed,
    build_schema,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import file_name_pattern, open_landing
from tillhouse.sources.warehouse import Warehouse, open_raw_layer


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the files in the landing area, with size and arrival time."""
    return open_landing(spark, landing_dir).listing()


def preview_customer_files(
    spark: SparkSession, landing_dir: str, records: int = 10
) -> DataFrame:
    """Preview records from each landed customer file as JSON, without validating or loading it."""
    customer_records = open_landing(spark, landing_dir).parquet_records(CUSTOMERS.name)
    return inspection.preview_files(customer_records, records)


def preview_landed_files(
    spark: SparkSession,
    landing_dir: str,
    records: int = 10,
    names_like: str = "%",
    file_format: str | None = None,
) -> DataFrame:
    """Preview the first records of landed CSV and JSON files, without validating or loading them.

    The format (``csv``, ``json`` or ``jsonl``) is inferred from the file extension unless
    ``file_format`` overrides it. Files that cannot be parsed are logged and skipped.
    """
    landing = open_landing(spark, landing_dir)
    file_filter = col("file_name").like(names_like)
    return inspection.preview_text_files(landing, file_filter, records, file_format)


def load_customers(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer Parquet files into the raw customers table, mapping columns by name.

    A missing ID, an over-length string or an invalid signup date rejects the whole file.
    """
    return _load_and_read(spark, landing_dir, warehouse_dir, CUSTOMERS)


def load_orders(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    money_scale: int = 2,
) -> DataFrame:
    """Load the order CSV files into the raw orders table, mapping columns by position.

    A missing ID, an over-length string or an unparseable date or amount rejects the whole file.
    """
    return _load_and_read(spark, landing_dir, warehouse_dir, ORDERS, money_scale)


def load_order_items(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    money_scale: int = 2,
) -> DataFrame:
    """Load the order item CSV files into the raw order items table, mapping columns by position.

    An over-length ID or an unparseable quantity or price rejects the whole file.
    """
    return _load_and_read(spark, landing_dir, warehouse_dir, ORDER_ITEMS, money_scale)


def load_products(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    money_scale: int = 2,
) -> DataFrame:
    """Load the product JSON files into the raw products table.

    Attributes are stored as a variant and returned as a JSON string. Malformed JSON, a missing ID,
    an over-length string or an unparseable price rejects the whole file.
    """
    products = _load_and_read(spark, landing_dir, warehouse_dir, PRODUCTS, money_scale)
    return products.withColumn("attributes", to_json("attributes"))


def load_web_events(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the event JSON files into the raw events table without enforcing a schema.

    Each event is stored in full as a JSON string, preserving its number formatting. Only malformed
    JSON rejects a file.
    """
    events = _load_and_read(spark, landing_dir, warehouse_dir, WEB_EVENTS)
    event_id = unescape_numbers(null_if_token("fields.event_id")).alias("event_id")
    parsed = events.withColumn(
        "fields", as_struct("event", build_schema(event_id=TEXT))
    )
    return parsed.select("file_name", event_id, "event")


def ingest_all_feeds(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    money_scale: int = 2,
) -> DataFrame:
    """Run the initial load: recreate the five raw tables and return their file and row counts."""
    return loading.load_summary(
        _load_feeds(spark, landing_dir, warehouse_dir, FEEDS, money_scale), FEEDS
    )


def load_named_files(
    spark: SparkSession,
    data_dir: str,
    file_names: Sequence[str] = SECOND_DAY_FILES,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append only the landed files that exactly match ``file_names`` to the raw tables.

    The warehouse's raw tables are seeded from those in ``data_dir``, which is also the landing
    area unless ``landing_dir`` is set. Returns each file's status: ``loaded``, ``rejected`` or
    ``missing``. Previously processed files are not reloaded.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    names_by_feed: dict[Feed, list[str]] = {}
    for name in dict.fromkeys(file_names):
        names_by_feed.setdefault(_get_feed_for_file(name), []).append(name)
    feeds = list(names_by_feed)
    landing = open_landing(spark, landing_dir or data_dir)

    run_in_parallel(
        spark, lambda feed: seed_from_raw_table(source, warehouse, feed), feeds
    )
    landed_files = landing.landed([feed.name for feed in feeds])
    requested_files = landed_files.filter(col("file_name").isin(list(file_names)))
    loading.load_incremental(
        landing,
        requested_files,
        warehouse,
        feeds,
        loading.next_run_number(warehouse),
        now,
    )
    statuses = (
        loading.file_load_status(warehouse, *entry) for entry in names_by_feed.items()
    )
    return reduce(DataFrame.unionByName, statuses)


def rejected_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report which landed files would be rejected and why, without loading them."""
    return inspection.find_file_errors(open_landing(spark, landing_dir), FEEDS)


def resent_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find files that were resent under a new name and would load duplicate records."""
    return inspection.find_duplicate_files(open_landing(spark, landing_dir), FEEDS)


def _get_feed_for_file(file_name: str) -> Feed:
    for feed in FEEDS:
        if re.match(file_name_pattern(feed.name), file_name):
            return feed
    raise ValueError(f"{file_name} belongs to no feed.")


def _load_feeds(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    feeds: tuple[Feed, ...],
    money_scale: int,
) -> Warehouse:
    landing = open_landing(spark, landing_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_in_parallel(
        spark,
        lambda feed: loading.load_full(landing, warehouse, feed, money_scale),
        feeds,
    )
    return warehouse


def _load_and_read(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    money_scale: int = 2,
) -> DataFrame:
    return (
        _load_feeds(spark, landing_dir, warehouse_dir, (feed,), money_scale)
        .raw(feed)
        .read()
    )
