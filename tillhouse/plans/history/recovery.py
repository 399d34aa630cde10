"""Delete, restore and rollback operations on a stored raw table.

Each operation is committed as one batch in the table's change log, so it is available to
time-travel queries and propagates to staging like any other change.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillhouse.operators.changes import (
    add_batch_metadata,
    capture_changes,
    filter_by_commit_time,
    to_change_records,
    table_as_of,
)
from tillhouse.operators.joins import null_safe_join, semi_join
from tillhouse.operators.sieve import candidate_rows
from tillhouse.plans.history.raw_tables import log_batch
from tillhouse.schemas import ACTION, DELETE, INSERT, ORDERS, Feed
from tillhouse.session import materialize
from tillhouse.sources.warehouse import BATCH_MARKER, RawLayer, Warehouse


def first_keys(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the first ``count`` values of the ``key`` column in ascending order."""
    return df.select(key).orderBy(key).limit(count)


def commit_changes(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    committed_at: datetime,
    batch_id: int | None = None,
) -> DataFrame:
    """Commit any ``changes`` as one batch and return them. Defaults to the next batch ID."""
    changes = materialize(changes)
    batch_id = batch_id or warehouse.last_batch() + 1
    if not changes.isEmpty():
        log_batch(
            warehouse,
            feed,
            add_batch_metadata(changes, batch_id, committed_at),
            {BATCH_MARKER: batch_id},
        )
    return changes


def delete_rows(
    warehouse: Warehouse, feed: Feed, keys_to_delete: DataFrame, committed_at: datetime
) -> DataFrame:
    """Delete every row whose key is in ``keys_to_delete`` and return the logged changes."""
    matched_rows = semi_join(warehouse.stored_rows(feed), keys_to_delete, feed.keys)
    return commit_changes(
        warehouse, feed, to_change_records(matched_rows, DELETE), committed_at
    )


def restore_deleted(
    warehouse: Warehouse,
    feed: Feed,
    snapshot: DataFrame,
    committed_at: datetime,
    batch_id: int | None = None,
) -> DataFrame:
    """Reinsert the ``snapshot`` rows whose keys no longer exist and return the logged changes.

    Key matching is null-safe. The restore is idempotent and preserves later inserts and updates.
    """
    stored_keys = warehouse.stored_rows(feed).select(*feed.keys)
    missing_rows = null_safe_join(
        snapshot, candidate_rows(stored_keys, snapshot.select(*feed.keys)), "anti"
    )
    return commit_changes(
        warehouse, feed, to_change_records(missing_rows, INSERT), committed_at, batch_id
    )


def roll_back(
    source: RawLayer,
    warehouse: Warehouse,
    feed: Feed,
    as_of: datetime,
    committed_at: datetime,
) -> DataFrame:
    """Revert each key changed in ``source`` since ``as_of`` to its rows at that time.

    Unlike a restore, this also undoes inserts and updates. Only rows that differ are logged, so
    the rollback is idempotent. Returns the logged changes.
    """
    changed_keys = filter_by_commit_time(
        source.change_log(feed).read(), after=as_of
    ).select(*feed.keys)
    candidates = candidate_rows(warehouse.stored_rows(feed), changed_keys)
    current_rows = null_safe_join(candidates, changed_keys, "semi")
    snapshot = null_safe_join(
        _rows_as_of(source, feed, changed_keys, as_of), changed_keys, "semi"
    )
    return commit_changes(
        warehouse,
        feed,
        capture_changes(current_rows, snapshot, feed.keys),
        committed_at,
    )


def rows_before_deletes(source: RawLayer, feed: Feed, as_of: datetime) -> DataFrame:
    """Return a snapshot at ``as_of`` covering at least the keys with a later DELETE.

    No other key can be missing, so the rest of the snapshot does not need to be rebuilt.
    """
    deletes = filter_by_commit_time(source.change_log(feed).read(), after=as_of).filter(
        col(ACTION) == DELETE
    )
    return _rows_as_of(source, feed, deletes.select(*feed.keys), as_of)


def run_recovery_drill(warehouse: Warehouse, count: int, now: datetime) -> DataFrame:
    """Delete ``count`` stored orders, time travel back one minute and run the restore twice.

    Returns the table's metrics after each phase. All phases except ``deleted`` must match.
    """
    table = warehouse.raw(ORDERS)
    second = timedelta(seconds=1)
    phases = {"start": table.read()}

    delete_rows(warehouse, ORDERS, first_keys(table.read(), "order_id", count), now)
    phases["deleted"] = table.read()

    change_log = warehouse.change_log(ORDERS).read()
    phases["past"] = table_as_of(
        warehouse.first_load(ORDERS), change_log, now - 60 * second
    )

    snapshot = rows_before_deletes(warehouse, ORDERS, now - 60 * second)
    for step, phase in enumerate(("restored", "restored_again"), start=1):
        restore_deleted(warehouse, ORDERS, snapshot, now + step * second)
        phases[phase] = table.read()

    return reduce(
        DataFrame.unionByName, (_phase_metrics(*phase) for phase in phases.items())
    )


def _rows_as_of(
    source: RawLayer, feed: Feed, keys: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a snapshot at ``as_of`` for the given keys. It may also include other keys."""
    initial_load = materialize(candidate_rows(source.first_load(feed), keys))
    change_log = candidate_rows(source.change_log(feed).read(), keys)
    return materialize(table_as_of(initial_load, change_log, as_of))


def _phase_metrics(phase: str, orders: DataFrame) -> DataFrame:
    return orders.agg(
        lit(phase).alias("phase"),
        F.count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("total_amount").alias("amount_sum"),
    )
