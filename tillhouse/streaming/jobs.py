"""Streaming jobs that consume landed files and change logs.

Each job processes all available input and then returns its stored result. If ``every`` is set, such
as ``"5 minutes"``, it keeps running at that trigger interval and uses wall-clock time unless
``now`` is given. A stopped job resumes from its checkpoint when rerun with the same
``warehouse_dir``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.defaults import NOW
from tillhouse.functions.dates import utc_now
from tillhouse.plans.history import recovery, reports
from tillhouse.plans.history.raw_tables import seed_from_change_log, seed_from_raw_table
from tillhouse.plans.ingest.loading import load_history
from tillhouse.plans.marts.dashboard import LATEST_ORDER_COUNT, latest_orders
from tillhouse.plans.marts.definitions import (
    CUSTOMER_COHORTS,
    DAILY_REVENUE,
    MARTS,
    TOP_PRODUCTS,
    Mart,
    product_sort_order,
)
from tillhouse.plans.marts.refresh import mart_table, refresh_marts
from tillhouse.plans.staging.applying import (
    apply_pending_batches,
    conflicts,
    build_run_log,
)
from tillhouse.plans.staging.repair import repair_table
from tillhouse.plans.staging.tables import backfill_missing, create_empty_tables
from tillhouse.schemas import (
    CUSTOMERS,
    MUTABLE_FEEDS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TRACKED_FEEDS,
    WEB_EVENTS,
    Feed,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import open_landing
from tillhouse.sources.warehouse import Warehouse, open_raw_layer
from tillhouse.streaming.arrivals import build_ingestion_stream
from tillhouse.streaming.changes import apply_pending_changes, build_staging_streams
from tillhouse.streaming.running import AUTO, ReferenceTime, present, run_streams


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Append new order, order item and event files to the raw layer and return the load history.

    Files are deduplicated by name. A previously loaded or rejected file is skipped, while the same
    content under a new name is loaded again.
    """
    landing = open_landing(spark, landing_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    ingestion_stream = build_ingestion_stream(
        landing, warehouse, TRACKED_FEEDS, present(now, every), run_no
    )
    run_streams([ingestion_stream], every)
    return load_history(warehouse, TRACKED_FEEDS)


def landing_to_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
    landing_dir: str | None = None,
    all_feeds: bool = False,
) -> DataFrame:
    """Load new files through raw and staging into all three marts and return the daily revenue.

    Loads order, order item and event files, plus customer and product files if ``all_feeds`` is
    set. ``data_dir`` holds the initial load and is either the warehouse itself or an export, which
    is copied without its change logs. It is also the landing area unless ``landing_dir`` is given.
    """
    feeds = FEEDS if all_feeds else TRACKED_FEEDS
    warehouse = _carried(
        spark, data_dir, warehouse_dir, now, every, landing_dir, feeds, MARTS
    )
    return mart_table(warehouse, DAILY_REVENUE).read().orderBy("jour")


def append_customers_and_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new customer and product files through to the marts so existing orders join to them.

    The directories are as for ``landing_to_marts``. Loading is append-only, so an existing ID gets
    an additional row. Returns both staging tables, the two marts that depend on them and the latest
    orders, labelled by ``section``.
    """
    feeds = (CUSTOMERS, PRODUCTS)
    marts = (CUSTOMER_COHORTS, TOP_PRODUCTS)
    warehouse = _carried(
        spark, data_dir, warehouse_dir, now, None, landing_dir, feeds, marts
    )
    customers_df, products_df, orders_df = (
        warehouse.staging(feed).read() for feed in (*feeds, ORDERS)
    )
    sections = {
        "customers": customers_df.select("customer_id", "email"),
        "products": products_df.selectExpr("product_id", "name AS product_name"),
        "top_products": mart_table(warehouse, TOP_PRODUCTS).read(),
        "customer_cohorts": mart_table(warehouse, CUSTOMER_COHORTS).read(),
        "latest_orders": latest_orders(orders_df, customers_df, LATEST_ORDER_COUNT),
    }
    return _union_with_source_label("section", sections)


def recover_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    seconds_ago: int = 60,
) -> DataFrame:
    """Restore accidentally deleted orders and order items in raw, staging and the marts.

    Rows whose key existed ``seconds_ago`` seconds before ``now`` and has since been deleted are
    logged as one batch of regular inserts and merged as usual. Returns the daily revenue along with
    the amount this run recovered for each day.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, None, MUTABLE_FEEDS, MARTS
    )
    pre_recovery_df = mart_table(warehouse, DAILY_REVENUE).read()
    run_in_parallel(
        spark,
        lambda feed: seed_from_change_log(source, warehouse, feed, now),
        MUTABLE_FEEDS,
    )
    batch_id = warehouse.last_batch() + 1

    def restore_feed(feed: Feed) -> None:
        pre_delete_df = recovery.rows_before_deletes(
            source, feed, now - timedelta(seconds=seconds_ago)
        )
        recovery.restore_deleted(warehouse, feed, pre_delete_df, now, batch_id)

    run_in_parallel(spark, restore_feed, MUTABLE_FEEDS)
    for feed in MUTABLE_FEEDS:
        apply_pending_batches(warehouse, warehouse, feed, now)
    refresh_marts(warehouse, MARTS, now)
    return reports.recovered_days(
        pre_recovery_df, mart_table(warehouse, DAILY_REVENUE).read()
    )


def repair_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Reconcile staging orders and order items with the raw tables, then refresh the marts.

    Merging can cause drift: for example, an item whose quantity was updated to 0 keeps its old row.
    Returns each corrected row with its net change in ``copies``, negative if copies were removed.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, None, MUTABLE_FEEDS
    )
    backfill_missing(source, warehouse, _get_required_feeds([], MARTS), now)
    repair_dfs = run_in_parallel(
        spark, lambda feed: repair_table(source, warehouse, feed, now), MUTABLE_FEEDS
    )
    refresh_marts(warehouse, MARTS, now)
    corrections_df = _union_with_source_label(
        "table_name", {feed.name: df for feed, df in zip(MUTABLE_FEEDS, repair_dfs)}
    )
    return corrections_df.select(*corrections_df.drop("copies").columns, "copies")


def stream_merge_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Merge logged inserts, updates and deletes into staging orders on order ID.

    Changes are cleaned first, so invalid ones have no effect. See :mod:`tillhouse.operators.merge`
    for the merge rules.
    """
    return (
        _run_cdc_pipeline(spark, data_dir, warehouse_dir, now, every, [ORDERS])
        .staging(ORDERS)
        .read()
    )


def stream_merge_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Merge logged changes into staging order items on order ID and product ID."""
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, every, [ORDER_ITEMS]
    )
    return warehouse.staging(ORDER_ITEMS).read()


def stream_append_web_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Flatten every logged web event INSERT and append it to staging.

    Deleted events are retained, and updated events appear in both their old and new versions.
    """
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, every, [WEB_EVENTS]
    )
    return warehouse.staging(WEB_EVENTS).read()


def scheduled_staging_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Run the scheduled staging update: orders, then order items, with events in parallel.

    A step without changes is skipped. Returns the run log, one row per batch and step.
    """
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, every, TRACKED_FEEDS
    )
    return build_run_log(warehouse, TRACKED_FEEDS)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
    backfill: bool = True,
) -> DataFrame:
    """Refresh all five staging tables and all three marts from the change logs.

    Without ``backfill``, staging gets only the orders, order items and events logged after the
    initial load. Returns the ``row_count`` of each table.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not backfill:
        create_empty_tables(source, warehouse, TRACKED_FEEDS)
    _run_cdc_pipeline(spark, data_dir, warehouse.root, now, every, TRACKED_FEEDS, MARTS)
    tables = {
        **{f"stg_{feed.name}": warehouse.staging(feed) for feed in FEEDS},
        **{mart.name: mart_table(warehouse, mart) for mart in MARTS},
    }
    row_count_dfs = (
        table.read().selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, row_count_dfs)


def order_merge_conflicts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Merge pending order changes and return the conflicts, by batch, that need manual review."""
    return conflicts(
        _run_cdc_pipeline(spark, data_dir, warehouse_dir, now, None, [ORDERS]), ORDERS
    )


def refresh_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Refresh the daily revenue mart. Late, redated and deleted orders update past days."""
    return _refresh_and_read_mart(
        spark, data_dir, warehouse_dir, now, every, DAILY_REVENUE
    ).orderBy("jour")


def refresh_top_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Refresh the top products mart. Totals are kept for all products, so any can rise in rank."""
    mart_df = _refresh_and_read_mart(
        spark, data_dir, warehouse_dir, now, every, TOP_PRODUCTS
    )
    return mart_df.orderBy(*product_sort_order())


def refresh_customer_cohorts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Refresh the cohort mart. A customer with no remaining orders no longer counts as active."""
    mart_df = _refresh_and_read_mart(
        spark, data_dir, warehouse_dir, now, every, CUSTOMER_COHORTS
    )
    return mart_df.orderBy("mois_inscription")


def _run_cdc_pipeline(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    now: ReferenceTime,
    every: str | None,
    feeds: Sequence[Feed],
    marts: Sequence[Mart] = (),
) -> Warehouse:
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)
    backfill_missing(
        source, warehouse, _get_required_feeds(feeds, marts), now or utc_now()
    )
    apply_pending_changes(source, warehouse, feeds, marts, now)
    if every:
        run_streams(build_staging_streams(source, warehouse, feeds, marts, now), every)
    return warehouse


def _carried(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    now: ReferenceTime,
    every: str | None,
    landing_dir: str | None,
    feeds: Sequence[Feed],
    marts: Sequence[Mart],
) -> Warehouse:
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)

    def bootstrap_feed(feed: Feed) -> None:
        if feed in feeds:
            seed_from_raw_table(source, warehouse, feed)
            backfill_missing(warehouse, warehouse, [feed], now or utc_now())
        elif not warehouse.staging(feed).exists():
            backfill_missing(source, warehouse, [feed], now or utc_now())

    run_in_parallel(spark, bootstrap_feed, _get_required_feeds(feeds, marts))
    ingestion_stream = build_ingestion_stream(
        open_landing(spark, landing_dir or data_dir), warehouse, feeds, now
    )
    run_streams([ingestion_stream])
    apply_pending_changes(warehouse, warehouse, feeds, marts, now)
    if every:
        run_streams(
            [
                ingestion_stream,
                *build_staging_streams(warehouse, warehouse, feeds, marts, now),
            ],
            every,
        )
    return warehouse


def _get_required_feeds(feeds: Sequence[Feed], marts: Sequence[Mart]) -> set[Feed]:
    return {*feeds, *(feed for mart in marts for feed in mart.inputs)}


def _union_with_source_label(label_col: str, parts: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, prepending a column with each one's name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in parts.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def _refresh_and_read_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    now: ReferenceTime,
    every: str | None,
    mart: Mart,
) -> DataFrame:
    feeds = [feed for feed in TRACKED_FEEDS if feed in mart.facts]
    warehouse = _run_cdc_pipeline(
        spark, data_dir, warehouse_dir, now, every, feeds, [mart]
    )
    return mart_table(warehouse, mart).read()
