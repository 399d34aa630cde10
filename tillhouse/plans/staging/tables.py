"""Backfill and read the staging tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.staging.cleaning import (
    QUARANTINE_SCHEMA,
    clean_feed,
    validate_feed,
)
from tillhouse.schemas import PRODUCTS, Feed
from tillhouse.session import run_in_parallel
from tillhouse.sources.table import OUTPUT, ROWS
from tillhouse.sources.warehouse import RawLayer, Warehouse, open_raw_layer

# Commit marker identifying the initial load that a staging table was backfilled from.
LOAD_MARKER = "load"


def backfill(source: RawLayer, warehouse: Warehouse, feed: Feed, now: datetime) -> None:
    """Overwrite a staging table with the cleaned initial load. All logged changes become pending."""
    table = warehouse.staging(feed)
    markers = {LOAD_MARKER: source.load_number(feed)}
    validation = validate_feed(feed, source.first_load(feed), now)
    if validation.parsed:
        output_expr = f"IF(reason IS NULL, '{ROWS}', 'quarantine') AS {OUTPUT}"
        table.replace(
            validation.kept_or_quarantined().selectExpr("*", output_expr), markers
        )
    else:
        table.replace(validation.kept(), markers, quarantine=validation.quarantined())


def backfill_missing(
    source: RawLayer, warehouse: Warehouse, feeds: Iterable[Feed], now: datetime
) -> None:
    """Backfill staging tables that are missing or were built from an earlier initial load."""

    def backfill_if_missing(feed: Feed) -> None:
        if warehouse.staging(feed).marks().get(LOAD_MARKER) != source.load_number(feed):
            backfill(source, warehouse, feed, now)

    run_in_parallel(warehouse.spark, backfill_if_missing, feeds)


def create_empty_tables(
    source: RawLayer, warehouse: Warehouse, feeds: Iterable[Feed]
) -> None:
    """Create any missing staging tables as empty tables, skipping the initial load."""
    for feed in feeds:
        table = warehouse.staging(feed)
        if not table.exists():
            table.replace(table.read(), {LOAD_MARKER: source.load_number(feed)})


def quarantine(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the rows and changes quarantined since the backfill, each with its ``reason``."""
    return warehouse.staging(feed).report("quarantine", QUARANTINE_SCHEMA)


def staged(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    now: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Read the feed's staging table from ``data_dir``, falling back to its cleaned raw rows.

    Pass ``since`` to prune earlier monthly partitions when older orders are not needed.
    """
    table = Warehouse(spark, data_dir).staging(feed)
    if table.exists():
        return table.read(since)
    return clean_feed(feed, open_raw_layer(spark, data_dir).stored_rows(feed), now)


def read_staged_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    now: datetime,
    since: datetime | None = None,
) -> list[DataFrame]:
    """Read each feed with :func:`staged`."""
    return [staged(spark, data_dir, feed, now, since) for feed in feeds]


def valid_catalogue(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Return the cleaned products with the ``attributes`` and ``tags`` that staging omits."""
    raw = open_raw_layer(spark, data_dir).stored_rows(PRODUCTS)
    return validate_feed(PRODUCTS, raw, now).kept("attributes", "tags")
