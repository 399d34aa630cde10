"""Web events deduplicated by event ID."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from tillhouse.operators.changes import inserts
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.staging.cleaning import clean_feed
from tillhouse.schemas import BATCH_ID, BIGINT, WEB_EVENTS, extend_schema
from tillhouse.session import materialize
from tillhouse.sources.table import Table, build_changeset
from tillhouse.sources.warehouse import RawLayer, Warehouse
from tillhouse.streaming.running import Stream, make_patch_writer

_TABLE_NAME = "unique_web_events"
_SCHEMA = extend_schema(WEB_EVENTS.staged, batch_id=BIGINT)


def table(warehouse: Warehouse) -> Table:
    """Return the table that stores the first arrival of each event."""
    return warehouse.mart(_TABLE_NAME, _SCHEMA, ("event_id",))


def first_arrivals(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Build a changeset that keeps the first row per event ID, by batch ID and then timestamp.

    Remaining ties are broken by the smallest column values. The stored table serves as the
    deduplication state, so duplicates are detected however late they arrive, and an earlier batch
    takes precedence even if it arrives out of order.
    """
    existing_df = stored.withColumn("is_new", lit(False))
    sort_order = map(
        asc_nulls_last, (BATCH_ID, "timestamp", *WEB_EVENTS.widths, "is_new")
    )
    candidates_df = (
        events.select(*_SCHEMA.names)
        .withColumn("is_new", lit(True))
        .unionByName(existing_df)
    )
    deduplicated_df = top_n_per_group(candidates_df, ["event_id"], list(sort_order), 1)
    upserts_df = materialize(deduplicated_df.filter("is_new"))
    return build_changeset(
        semi_join(existing_df.select("event_id"), upserts_df, ["event_id"]), upserts_df
    )


def stream(source: RawLayer, warehouse: Warehouse, now: datetime | None) -> Stream:
    """Build a stream that upserts the first occurrence of each event ID."""
    events = clean_feed(
        WEB_EVENTS, inserts(source.change_log(WEB_EVENTS).stream()), now
    )
    write_batch = make_patch_writer(
        table(warehouse), lambda df: df.select("event_id"), first_arrivals
    )
    return Stream(events, write_batch, warehouse.checkpoint(_TABLE_NAME))
