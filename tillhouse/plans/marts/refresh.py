"""Full and incremental refresh of marts from the staging tables.

A refreshed mart stores its totals and the staging versions they reflect. The next refresh reads
the rows deleted and inserted by later merges, scans each staging table once for the other rows of
the affected orders or customers, and applies the resulting delta to the totals. All marts share
that scan, and only the selected rows are joined and shuffled.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.changes import to_change_records, undo_changes
from tillhouse.operators.sieve import candidate_rows
from tillhouse.plans.marts.definitions import Mart
from tillhouse.schemas import INSERT, Feed
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.table import ROWS, CommitMarkers, Table
from tillhouse.sources.warehouse import Warehouse

# Commit marker that stores the start date of a mart's lookback window, as yyyyMMdd.
WINDOW_START_MARKER = "since"

# Once changes reach this fraction of the staged rows, a full refresh is cheaper.
FULL_REFRESH_SHARE = 0.2

# Changes not yet applied to a mart's totals, keyed by fact table.
_PendingChanges = Mapping[Feed, DataFrame]


def mart_table(warehouse: Warehouse, mart: Mart) -> Table:
    """Return the warehouse table that stores ``mart``."""
    return warehouse.mart(mart.name, mart.schema)


def build_mart(
    warehouse: Warehouse, mart: Mart, staged: Mapping[Feed, DataFrame], now: datetime
) -> None:
    """Compute the mart from the given staged rows and overwrite its table."""
    mart_table(warehouse, mart).replace(
        mart.rows_from(mart.totals_at(now, staged), staged)
    )


def refresh_marts(warehouse: Warehouse, marts: Sequence[Mart], now: datetime) -> None:
    """Refresh marts from the staging tables, skipping any that are already up to date.

    A mart is fully recomputed only if it is new, its window has moved, a staging table was
    backfilled again or a large fraction of the rows has changed.
    """
    target_markers = {mart: _target_markers(warehouse, mart, now) for mart in marts}
    stale_marts = [
        mart
        for mart in marts
        if mart_table(warehouse, mart).marks() != target_markers[mart]
    ]
    pending_by_mart = {
        mart: pending
        for mart in stale_marts
        if (pending := _get_pending_changes(warehouse, mart, target_markers[mart]))
    }
    if pending_by_mart and _exceeds_change_threshold(warehouse, pending_by_mart):
        pending_by_mart = {}
    affected_rows = _read_affected_rows(warehouse, pending_by_mart)

    def refresh_mart(mart: Mart) -> None:
        table = mart_table(warehouse, mart)
        window_start = mart.window_start(now)
        staged = {
            feed: warehouse.staging(feed).read(window_start) for feed in mart.inputs
        }
        if mart in pending_by_mart:
            totals = materialize(
                _update_totals(table, mart, pending_by_mart[mart], affected_rows, now)
            )
        else:
            totals = materialize(mart.totals_at(now, staged))
        table.replace(
            mart.rows_from(totals, staged), target_markers[mart], totals=totals
        )

    run_in_parallel(warehouse.spark, refresh_mart, stale_marts)


def _target_markers(warehouse: Warehouse, mart: Mart, now: datetime) -> CommitMarkers:
    markers = {feed.name: warehouse.staging(feed).latest() for feed in mart.inputs}
    if window_start := mart.window_start(now):
        markers[WINDOW_START_MARKER] = int(f"{window_start:%Y%m%d}")
    return markers


def _get_pending_changes(
    warehouse: Warehouse, mart: Mart, wanted: CommitMarkers
) -> _PendingChanges | None:
    """Return changes not yet applied to the stored totals, or None if a full refresh is needed."""
    stored_markers = mart_table(warehouse, mart).marks()
    tables = {feed: warehouse.staging(feed) for feed in mart.facts}
    markers_valid = all(
        stored_markers.get(feed.name, -1) >= tables[feed].replaced_in()
        for feed in tables
    )
    if not markers_valid or stored_markers.get(WINDOW_START_MARKER) != wanted.get(
        WINDOW_START_MARKER
    ):
        return None
    return {
        feed: (
            table.changes_after(stored_markers[feed.name])
            if feed.editable
            else to_change_records(
                table.report(ROWS, feed.staged, stored_markers[feed.name]), INSERT
            )
        )
        for feed, table in tables.items()
    }


def _exceeds_change_threshold(
    warehouse: Warehouse, pending_by_mart: Mapping[Mart, _PendingChanges]
) -> bool:
    """Check whether the changes reach the full refresh threshold. Only file footers are read."""
    changes = {
        feed: df for pending in pending_by_mart.values() for feed, df in pending.items()
    }
    row_weights = [
        *(df.select(lit(1.0)) for df in changes.values()),
        *(
            warehouse.staging(feed).read().select(lit(-FULL_REFRESH_SHARE))
            for feed in changes
        ),
    ]
    excess_changes = (
        reduce(DataFrame.union, row_weights)
        .toDF("weight")
        .agg(F.sum("weight"))
        .first()[0]
    )
    return (excess_changes or 0) >= 0


def _read_affected_rows(
    warehouse: Warehouse, pending_by_mart: Mapping[Mart, _PendingChanges]
) -> dict[Feed, DataFrame]:
    """Scan each fact table once for a superset of the current rows with changed keys."""

    def scan_feed(feed: Feed) -> DataFrame:
        ids_by_column: dict[str, list[DataFrame]] = {}
        for mart, pending in pending_by_mart.items():
            if feed in pending:
                ids_by_column.setdefault(mart.unit, []).extend(
                    df.select(mart.unit) for df in pending.values()
                )
        changed_keys = (
            reduce(DataFrame.union, id_dfs) for id_dfs in ids_by_column.values()
        )
        return materialize(
            candidate_rows(warehouse.staging(feed).read(), *changed_keys)
        )

    feeds = list({feed for pending in pending_by_mart.values() for feed in pending})
    return dict(zip(feeds, run_in_parallel(warehouse.spark, scan_feed, feeds)))


def _update_totals(
    table: Table,
    mart: Mart,
    pending: _PendingChanges,
    affected_rows: Mapping[Feed, DataFrame],
    now: datetime,
) -> DataFrame:
    """Return the stored totals minus the affected rows' old totals plus their new totals."""
    previous_rows = {
        feed: undo_changes(affected_rows[feed], changes)
        for feed, changes in pending.items()
    }
    old_totals = mart.totals_at(now, previous_rows)
    new_totals = mart.totals_at(now, affected_rows)
    group_key, *measures = new_totals.columns
    return (
        table.report("totals", new_totals.schema)
        .unionByName(new_totals)
        .unionByName(
            old_totals.selectExpr(
                group_key, *(f"-{name} AS {name}" for name in measures)
            )
        )
        .groupBy(group_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter("support > 0")
    )
