"""Apply change log (CDC) batches to a staging table.

Each write atomically commits the changed rows, the last applied batch ID and a ledger of the
consumed changes, so reprocessing the same changes is idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    lit,
)

from tillhouse.operators.changes import inserts, net_changes, undo_changes
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.merge import merge_changes
from tillhouse.plans.staging.cleaning import clean_feed, validate_feed
from tillhouse.schemas import BATCH_ID, BIGINT, TEXT, Feed, build_schema
from tillhouse.session import cached, materialize
from tillhouse.sources.changelog import PART_ID, filter_after_batch
from tillhouse.sources.table import CommitMarkers, Table, Version, build_changeset
from tillhouse.sources.warehouse import BATCH_MARKER, RawLayer, Warehouse

logger = logging.getLogger(__name__)

# Maximum batches per merge (one day's worth). Bounds the list of changes replayed for each key.
BATCHES_PER_MERGE = 288

# Commit marker for the earliest batch from which a write applied changes.
FIRST_BATCH_MARKER = "from"

LEDGER_SCHEMA = build_schema(
    batch_id=BIGINT, part=BIGINT, change_rows=BIGINT, row_change=BIGINT
)


def apply_batches(
    source: RawLayer,
    warehouse: Warehouse,
    feed: Feed,
    arrived: DataFrame,
    now: datetime,
    wait: Callable[[], None] | None = None,
) -> None:
    """Apply the new batches signalled by the ``arrived`` rows, in full and in batch ID order.

    Mutable feeds are merged. For append-only feeds, INSERTs are appended and DELETEs are ignored.
    Nothing is written if there are no new changes, and no write is visible until ``wait`` returns.

    If part of a batch arrives after that batch or a later one was applied, only the keys in the
    late part are recomputed, and they are committed atomically.
    """
    table = replace(warehouse.staging(feed), wait=wait)
    change_log = source.change_log(feed)
    last_applied = table.marks().get(BATCH_MARKER)
    with cached(change_log.whole_batches(arrived, last_applied)) as changes:
        batch_ids = _batch_ids(changes)
        late_batch_ids = [
            batch
            for batch in batch_ids
            if last_applied is not None and batch <= last_applied
        ]
        if late_batch_ids:
            _apply_late_files(table, feed, change_log.read_parts(), late_batch_ids, now)
        for start in range(len(late_batch_ids), len(batch_ids), BATCHES_PER_MERGE):
            chunk = batch_ids[start : start + BATCHES_PER_MERGE]
            log_rows = changes.filter(col(BATCH_ID).between(chunk[0], chunk[-1]))
            _apply_changes(
                table,
                feed,
                log_rows,
                log_rows,
                {FIRST_BATCH_MARKER: chunk[0], BATCH_MARKER: chunk[-1]},
                now,
            )


def apply_pending_batches(
    source: RawLayer, warehouse: Warehouse, feed: Feed, now: datetime
) -> None:
    """Apply all batches after the table's last applied batch, without starting a stream."""
    last_applied = warehouse.staging(feed).marks().get(BATCH_MARKER)
    pending = filter_after_batch(source.change_log(feed).read_parts(), last_applied)
    apply_batches(source, warehouse, feed, pending, now)


def apply_net_backlog(
    table: Table, feed: Feed, change_log: DataFrame, now: datetime
) -> None:
    """Apply all pending batches of a mutable feed as a single batch of net changes.

    Changes that cancel out never reach the table, so a row that was deleted and restored within
    the backlog is retained.
    """
    pending = filter_after_batch(change_log, table.marks().get(BATCH_MARKER))
    first_batch, last_batch = pending.agg(F.min(BATCH_ID), F.max(BATCH_ID)).first()
    if last_batch is None:
        return
    net_df = net_changes(pending.drop(PART_ID), feed.keys).withColumn(
        BATCH_ID, lit(last_batch).cast(BIGINT)
    )
    with cached(net_df):
        _apply_changes(
            table,
            feed,
            pending,
            net_df,
            {FIRST_BATCH_MARKER: first_batch, BATCH_MARKER: last_batch},
            now,
        )


def conflicts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the keys that a batch skipped because it had conflicting changes for them."""
    table = warehouse.staging(feed)
    schema = build_schema(**dict.fromkeys(feed.keys, TEXT), batch_id=BIGINT)
    return table.report("conflicts", schema).exceptAll(
        table.report("conflicts_undone", schema)
    )


def build_run_log(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the change count, run status and resulting staged row count per batch and step."""

    def read_ledger(feed: Feed) -> DataFrame:
        table = warehouse.staging(feed)
        closing_entry = table.read().agg(expr("-count(*) AS row_change"))
        ledger = table.report("ledger", LEDGER_SCHEMA).unionByName(
            closing_entry, allowMissingColumns=True
        )
        return ledger.withColumn("owner", lit(feed.name))

    steps = array(*(lit(feed.name) for feed in feeds))
    latest_first_window = Window.partitionBy("step").orderBy(desc_nulls_first(BATCH_ID))
    later_batches_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        reduce(DataFrame.unionByName, map(read_ledger, feeds))
        .withColumn("step", explode(steps))
        .groupBy(BATCH_ID, "step")
        .agg(
            expr(
                "coalesce(sum(change_rows) FILTER (WHERE owner = step), 0) AS change_rows"
            ),
            expr("sum(IF(owner = step, row_change, 0)) AS row_change"),
        )
        .withColumn("staged_rows", -F.sum("row_change").over(later_batches_window))
        .dropna(subset=BATCH_ID)
        .selectExpr(
            BATCH_ID, "step", "change_rows", "change_rows > 0 AS ran", "staged_rows"
        )
    )


def _batch_ids(changes: DataFrame) -> list[int]:
    """Collect the sorted batch IDs. Their count grows with elapsed time, not data volume."""
    return sorted(row[0] for row in changes.select(BATCH_ID).distinct().collect())


def _apply_changes(
    table: Table,
    feed: Feed,
    log_rows: DataFrame,
    changes: DataFrame,
    markers: CommitMarkers,
    now: datetime,
) -> None:
    """Clean and apply ``changes``, and record the ``log_rows`` they derive from as consumed."""
    changes = changes.drop(PART_ID)
    if feed.editable:
        valid_df, quarantined_df = validate_feed(
            feed, changes, now
        ).kept_and_quarantined()
        existing_df = table.find(valid_df.select(*feed.keys))
        merge_result = merge_changes(
            existing_df.select(*feed.staged.names), valid_df, feed.keys
        )
        table.patch(
            build_changeset(merge_result.removed_keys, merge_result.added_rows),
            markers,
            existing_df,
            quarantine=quarantined_df,
            conflicts=merge_result.conflicts,
            ledger=_build_ledger(log_rows, merge_result.growth),
        )
    else:
        valid_df, quarantined_df = validate_feed(
            feed, inserts(changes), now
        ).kept_and_quarantined()
        table.append(
            valid_df.select(*feed.staged.names),
            markers,
            quarantine=quarantined_df,
            ledger=_build_ledger(
                log_rows, valid_df.selectExpr(BATCH_ID, "1L AS row_change")
            ),
        )


def _apply_late_files(
    table: Table,
    feed: Feed,
    change_log: DataFrame,
    batch_ids: Sequence[int],
    now: datetime,
) -> None:
    """Apply any files from the earlier ``batch_ids`` that are missing from the ledger."""
    consumed = table.report("ledger", LEDGER_SCHEMA).selectExpr(
        BATCH_ID, PART_ID, "change_rows AS consumed"
    )
    late_parts = materialize(
        change_log.selectExpr(BATCH_ID, PART_ID, "1 AS logged")
        .unionByName(consumed, allowMissingColumns=True)
        .filter(col(BATCH_ID).isin(batch_ids))
        .groupBy(BATCH_ID, PART_ID)
        .agg(
            count("logged").alias("logged"),
            expr("coalesce(sum(consumed), 0) AS consumed"),
        )
        .withColumn(
            "missing", expr(f"sum(logged - consumed) OVER (PARTITION BY {BATCH_ID})")
        )
        .filter("missing > 0 AND logged != consumed")
    )
    first_batch, max_consumed = late_parts.agg(
        F.min(BATCH_ID), F.max("consumed")
    ).first()
    if max_consumed:
        raise ValueError(
            f"The log of {feed.name} was rewritten with more rows; stage it afresh."
        )
    if first_batch is None:
        return
    logger.warning("Part of batch %d of %s came late.", first_batch, feed.name)
    late_changes = materialize(
        semi_join(
            filter_after_batch(change_log, first_batch - 1),
            late_parts,
            [BATCH_ID, PART_ID],
        )
    )
    if feed.editable:
        _replay_late_keys(table, feed, change_log, late_changes, first_batch, now)
    else:
        _apply_changes(
            table,
            feed,
            late_changes,
            late_changes,
            {FIRST_BATCH_MARKER: first_batch},
            now,
        )


def _replay_late_keys(
    table: Table,
    feed: Feed,
    change_log: DataFrame,
    late_changes: DataFrame,
    first_batch: int,
    now: datetime,
) -> None:
    """Roll back the keys in ``late_changes`` to before ``first_batch`` and replay their changes."""
    valid_df, quarantined_df = validate_feed(
        feed, late_changes.drop(PART_ID), now
    ).kept_and_quarantined()
    late_keys = materialize(valid_df.select(*feed.keys).distinct())
    base_version = _version_before(table, first_batch)
    existing_df = table.find(late_keys)

    def filter_to_late_keys(df: DataFrame) -> DataFrame:
        return semi_join(df, late_keys, feed.keys)

    current_df = filter_to_late_keys(existing_df.select(*feed.staged.names))
    base_df = materialize(
        undo_changes(
            current_df, filter_to_late_keys(table.changes_after(base_version.number))
        )
    )
    changes_since_base = filter_to_late_keys(
        filter_after_batch(change_log, base_version.marks.get(BATCH_MARKER))
    )
    consumed = semi_join(
        changes_since_base, table.report("ledger", LEDGER_SCHEMA), [BATCH_ID, PART_ID]
    )
    applied_df = materialize(clean_feed(feed, consumed.drop(PART_ID), now))
    old_merge, new_merge = (
        merge_changes(base_df, x, feed.keys)
        for x in (applied_df, applied_df.unionByName(valid_df))
    )

    replayed_df = anti_join(base_df, new_merge.removed_keys, feed.keys).unionByName(
        new_merge.added_rows
    )
    growth = new_merge.growth.union(
        old_merge.growth.withColumn("row_change", -col("row_change"))
    )
    table.patch(
        build_changeset(late_keys, replayed_df),
        {FIRST_BATCH_MARKER: first_batch},
        existing_df,
        quarantine=quarantined_df,
        conflicts=new_merge.conflicts.exceptAll(old_merge.conflicts),
        conflicts_undone=old_merge.conflicts.exceptAll(new_merge.conflicts),
        ledger=_build_ledger(late_changes, growth),
    )


def _version_before(table: Table, batch: int) -> Version:
    """Return the latest version before ``batch`` whose batches no later write has reprocessed."""
    initial_version, *later_versions = table.versions()
    for version in reversed(later_versions):
        if version.marks.get(BATCH_MARKER, batch - 1) < batch:
            return version
        batch = min(batch, version.marks[FIRST_BATCH_MARKER])
    return initial_version


def _build_ledger(log_rows: DataFrame, growth: DataFrame) -> DataFrame:
    return (
        log_rows.selectExpr(BATCH_ID, PART_ID, "1L AS change_rows", "0L AS row_change")
        .unionByName(growth, allowMissingColumns=True)
        .groupBy(BATCH_ID, PART_ID)
        .agg(
            F.sum("change_rows").alias("change_rows"),
            F.sum("row_change").alias("row_change"),
        )
    )
