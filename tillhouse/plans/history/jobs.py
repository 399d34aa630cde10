"""Jobs for time travel, change reporting and recovery of the raw orders table."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.defaults import (
    NET_CHANGES_SINCE,
    NOW,
    ORDER_ITEMS_WATERMARK,
    ORDERS_WATERMARK,
)
from tillhouse.operators.changes import (
    capture_changes,
    filter_by_commit_time,
    row_counts_as_of,
    net_changes,
    build_validity_periods,
    table_as_of,
)
from tillhouse.plans.history import raw_tables, recovery, reports
from tillhouse.schemas import ORDERS, TRACKED_FEEDS, Feed
from tillhouse.sources import folders
from tillhouse.sources.changelog import filter_after_batch
from tillhouse.sources.warehouse import (
    BATCH_MARKER,
    RawLayer,
    Warehouse,
    open_raw_layer,
)


def orders_as_of(
    spark: SparkSession, data_dir: str, now: datetime = NOW, seconds_ago: int = 60
) -> DataFrame:
    """Return the raw orders table as of ``seconds_ago``, including duplicate rows."""
    history = _read_history(open_raw_layer(spark, data_dir), ORDERS)
    return table_as_of(*history, now - timedelta(seconds=seconds_ago))


def row_count_as_of(
    spark: SparkSession, data_dir: str, now: datetime = NOW, seconds_ago: int = 60
) -> DataFrame:
    """Count the raw orders as of ``seconds_ago``, as a first check after an accidental delete."""
    history = _read_history(open_raw_layer(spark, data_dir), ORDERS)
    row_counts = row_counts_as_of(*history, copies=now - timedelta(seconds=seconds_ago))
    return row_counts.selectExpr("coalesce(sum(copies), 0) AS row_count")


def row_counts_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracked raw table as of every commit, to find when rows went missing."""
    source = open_raw_layer(spark, data_dir)
    return reports.counts_by_commit(
        {feed.name: _read_history(source, feed) for feed in TRACKED_FEEDS}
    )


def order_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every order version with its validity period (SCD Type 2) for point-in-time queries."""
    versions = build_validity_periods(
        *_read_history(open_raw_layer(spark, data_dir), ORDERS)
    )
    return Warehouse.at(spark, warehouse_dir).store("order_versions", versions)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and report how long after order placement they occur."""
    return reports.status_transitions(
        open_raw_layer(spark, data_dir).change_log(ORDERS).read()
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, now: datetime = NOW, reported_days_ago: int = 4
) -> DataFrame:
    """Show how later changes restated the daily revenue reported as of ``reported_days_ago``."""
    reported_at = now - timedelta(days=reported_days_ago)
    return reports.restated_days(open_raw_layer(spark, data_dir), reported_at, now)


def net_order_changes(
    spark: SparkSession,
    data_dir: str,
    consumed_until: datetime = NET_CHANGES_SINCE,
    now: datetime = NOW,
) -> DataFrame:
    """Return the net order changes after a consumer's watermark.

    An insert and its delete cancel out, as do a delete and its restore. Consecutive updates
    collapse into one before/after pair.
    """
    change_log = open_raw_layer(spark, data_dir).change_log(ORDERS).read()
    return net_changes(
        filter_by_commit_time(change_log, after=consumed_until, until=now), ORDERS.keys
    )


def pending_changes(
    spark: SparkSession,
    data_dir: str,
    orders_until: datetime = ORDERS_WATERMARK,
    order_items_until: datetime = ORDER_ITEMS_WATERMARK,
    web_events_until: datetime = NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each change log's backlog of unconsumed changes after its watermark.

    If ``warehouse_dir`` is given, its staging tables' batch markers replace the watermarks.
    """
    source = open_raw_layer(spark, data_dir)

    def get_backlog(feed: Feed, watermark: datetime) -> DataFrame:
        change_log = source.change_log(feed).read()
        if warehouse_dir is None:
            return reports.summarize_backlog(
                feed.log_name, filter_by_commit_time(change_log, after=watermark)
            )
        last_applied_batch = (
            Warehouse(spark, warehouse_dir).staging(feed).marks().get(BATCH_MARKER)
        )
        return reports.summarize_backlog(
            feed.log_name, filter_after_batch(change_log, last_applied_batch)
        )

    watermarks = (orders_until, order_items_until, web_events_until)
    return reduce(DataFrame.unionByName, map(get_backlog, TRACKED_FEEDS, watermarks))


def capture_order_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    extract_path: str | None = None,
) -> DataFrame:
    """Diff the raw orders against a later full snapshot and log the changes as the next batch.

    The snapshot is the Parquet table at ``extract_path``, by default ``order_extract`` in
    ``data_dir``. The warehouse's raw orders then match it, and staging consumes the batch as usual.
    """
    extract_path = extract_path or f"{folders.literal(data_dir)}/order_extract.parquet"
    warehouse = _init_orders_warehouse(spark, data_dir, warehouse_dir)
    snapshot = spark.read.schema(ORDERS.raw).parquet(extract_path)
    changes = capture_changes(warehouse.stored_rows(ORDERS), snapshot, ORDERS.keys)
    return recovery.commit_changes(warehouse, ORDERS, changes, now)


def rebuild_dropped_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw orders table from its initial load and change log.

    Neither is modified, so every past state can still be read. The job fails without them.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    if isinstance(source, Warehouse):
        raw_tables.require_history(source, ORDERS)
    if warehouse.history(ORDERS).exists():
        raw_tables.rebuild_raw_table(warehouse, ORDERS)
    else:
        raw_tables.seed_from_change_log(source, warehouse, ORDERS)
    return warehouse.stored_rows(ORDERS)


def delete_orders_by_key(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    count: int = 1000,
    keys_path: str | None = None,
) -> DataFrame:
    """Delete all rows with the selected order ids from the stored raw orders, logging each delete.

    The ids come from the ``order_id`` column of the Parquet table at ``keys_path``, or by default
    from the first ``count`` rows ordered by id. Returns the remaining rows.
    """
    if keys_path:
        delete_keys = spark.read.parquet(keys_path)
    else:
        source_orders = open_raw_layer(spark, data_dir).stored_rows(ORDERS)
        delete_keys = recovery.first_keys(source_orders, "order_id", count)
    warehouse = _init_orders_warehouse(spark, data_dir, warehouse_dir)
    recovery.delete_rows(warehouse, ORDERS, delete_keys, now)
    return warehouse.stored_rows(ORDERS)


def restore_deleted_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    seconds_ago: int = 60,
) -> DataFrame:
    """Restore the orders that existed as of ``seconds_ago`` and have since been deleted.

    Other later changes are preserved, and the restored rows are logged as regular inserts. Returns
    the repaired table, in which ``restored`` flags the rows restored by this run.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_tables.seed_from_change_log(source, warehouse, ORDERS, now)
    current_rows = warehouse.stored_rows(ORDERS).withColumn("restored", lit(False))
    pre_delete_rows = recovery.rows_before_deletes(
        source, ORDERS, now - timedelta(seconds=seconds_ago)
    )
    restored_rows = recovery.restore_deleted(warehouse, ORDERS, pre_delete_rows, now)
    return current_rows.union(restored_rows.select(*ORDERS.raw.names, lit(True)))


def roll_back_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = NOW,
    seconds_ago: int = 86_400,
) -> DataFrame:
    """Roll back the raw orders to their state as of ``seconds_ago`` to undo a bad load or update.

    Only the orders that have changed since then are written, as a new change log batch.
    """
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_tables.seed_from_change_log(source, warehouse, ORDERS)
    recovery.roll_back(
        source, warehouse, ORDERS, now - timedelta(seconds=seconds_ago), now
    )
    return warehouse.stored_rows(ORDERS)


def recovery_drill(
    spark: SparkSession, data_dir: str, now: datetime = NOW, count: int = 1000
) -> DataFrame:
    """Test recovery on a copy of the raw orders: delete, time travel, restore, restore again."""
    return recovery.run_recovery_drill(
        _init_orders_warehouse(spark, data_dir, None), count, now
    )


def _read_history(source: RawLayer, feed: Feed) -> tuple[DataFrame, DataFrame]:
    return source.first_load(feed), source.change_log(feed).read()


def _init_orders_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse, seeding its raw orders from ``data_dir`` if it has none."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_tables.seed_from_raw_table(open_raw_layer(spark, data_dir), warehouse, ORDERS)
    return warehouse
