"""Write operations for the raw layer of a warehouse.

Every write is first committed atomically to a feed's history (its initial load and change log). The
current table is then synced from the history. It can always be rebuilt from there, so no data is
lost if a job fails between the two steps or the table is dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.changes import table_as_of
from tillhouse.operators.joins import null_safe_join
from tillhouse.schemas import ACTION, BATCH_ID, DELETE, Feed
from tillhouse.sources.table import ROWS, CommitMarkers, build_changeset
from tillhouse.sources.warehouse import BATCH_MARKER, RawLayer, Warehouse

# Commit marker that records the history version a current table is synced to.
HISTORY_MARKER = "history"


def init_history(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    last_batch: int = 0,
    **reports: DataFrame,
) -> None:
    """Write ``df`` as a feed's initial load and restart its change log after ``last_batch``."""
    markers = {BATCH_MARKER: max(last_batch, warehouse.last_batch())}
    warehouse.history(feed).replace(df, markers, **reports)
    sync_from_history(warehouse, feed)


def log_batch(
    warehouse: Warehouse,
    feed: Feed,
    batch: DataFrame,
    markers: CommitMarkers,
    **reports: DataFrame,
) -> None:
    """Append ``batch`` to a feed's change log and apply it to the current table."""
    warehouse.history(feed).append(batch, markers, **reports)
    sync_from_history(warehouse, feed)


def sync_from_history(warehouse: Warehouse, feed: Feed) -> None:
    """Apply any pending changes from the feed's history to the current table."""
    if not feed.editable:
        return
    history = warehouse.history(feed)
    table = warehouse.raw(feed)
    synced_version = table.marks().get(HISTORY_MARKER, 0)
    markers = {HISTORY_MARKER: history.latest()}
    if synced_version == markers[HISTORY_MARKER]:
        return
    require_history(warehouse, feed)
    if synced_version < history.replaced_in():
        rebuild_raw_table(warehouse, feed)
        return
    pending = history.report(ROWS, warehouse.change_log(feed).schema, synced_version)
    delete_keys = pending.filter(col(ACTION) == DELETE).select(*feed.keys)
    if delete_keys.isEmpty():
        table.append(pending.select(*feed.raw.names), markers)
        return
    candidates = table.find(delete_keys)
    existing_rows = null_safe_join(
        candidates.select(*feed.raw.names), delete_keys, "semi"
    )
    table.patch(
        build_changeset(delete_keys, table_as_of(existing_rows, pending)),
        markers,
        candidates,
    )


def require_history(warehouse: Warehouse, feed: Feed) -> None:
    """Raise ``FileNotFoundError`` unless the warehouse has the feed's initial load or log."""
    if not warehouse.history(feed).exists():
        raise FileNotFoundError(f"{warehouse.root} holds no history of {feed.name}.")


def rebuild_raw_table(warehouse: Warehouse, feed: Feed) -> None:
    """Rebuild the current table of an editable feed without modifying its history."""
    history = warehouse.history(feed)
    version = history.latest()
    snapshot = warehouse.first_load(feed)
    if version > history.replaced_in():
        snapshot = table_as_of(snapshot, warehouse.change_log(feed).read())
    warehouse.raw(feed).replace(snapshot, {HISTORY_MARKER: version})


def seed_from_raw_table(source: RawLayer, warehouse: Warehouse, feed: Feed) -> None:
    """Seed a feed from the raw table stored in ``source``, unless the warehouse already has it."""
    if _needs_seeding(source, warehouse, feed):
        init_history(warehouse, feed, source.stored_rows(feed))
    sync_from_history(warehouse, feed)


def seed_from_change_log(
    source: RawLayer, warehouse: Warehouse, feed: Feed, as_of: datetime | None = None
) -> None:
    """Seed a feed by replaying the ``source`` change log, unless the warehouse already has it."""
    if _needs_seeding(source, warehouse, feed):
        change_log = source.change_log(feed).read()
        snapshot = table_as_of(source.first_load(feed), change_log, as_of)
        init_history(
            warehouse, feed, snapshot, change_log.agg(F.max(BATCH_ID)).first()[0] or 0
        )
    sync_from_history(warehouse, feed)


def _needs_seeding(source: RawLayer, warehouse: Warehouse, feed: Feed) -> bool:
    return source != warehouse and not warehouse.history(feed).exists()
