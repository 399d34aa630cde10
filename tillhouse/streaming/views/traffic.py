"""Event counts per five-minute window and event type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit, window

from tillhouse.operators.changes import inserts
from tillhouse.plans.staging.cleaning import clean_feed
from tillhouse.schemas import (
    ACTION,
    BIGINT,
    DELETE,
    INSERT,
    TIMESTAMP_NTZ,
    TEXT,
    WEB_EVENTS,
    build_schema,
)
from tillhouse.session import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import RawLayer, Warehouse
from tillhouse.streaming.running import Stream

_TABLE_NAME = "traffic_windows"
_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, event_type=TEXT, events=BIGINT, signed_in_events=BIGINT
)


def table(warehouse: Warehouse) -> Table:
    """Return the table of windowed event counts."""
    return warehouse.mart(_TABLE_NAME, _SCHEMA, ("window_start", "event_type"))


def count_events_by_window(events_df: DataFrame) -> DataFrame:
    """Count total and signed-in events per event type and five-minute event-time window."""
    return (
        events_df.groupBy(window("timestamp", "5 minutes"), "event_type")
        .agg(count("*").alias("events"), count("user_id").alias("signed_in_events"))
        .selectExpr(
            "window.start AS window_start", "event_type", "events", "signed_in_events"
        )
    )


def stream(source: RawLayer, warehouse: Warehouse, now: datetime | None) -> Stream:
    """Build a streaming aggregation that upserts updated windows into the table.

    The state holds two counters per window and event type, so it grows with time rather than event
    volume. Writes are idempotent because a replayed micro-batch upserts the same totals.
    """
    counts_table = table(warehouse)

    def upsert_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        counts_table.patch(
            materialize(batch_df).withColumn(ACTION, explode(lit([DELETE, INSERT])))
        )

    events_df = clean_feed(
        WEB_EVENTS, inserts(source.change_log(WEB_EVENTS).stream()), now
    )
    return Stream(
        count_events_by_window(events_df),
        upsert_batch,
        warehouse.checkpoint(_TABLE_NAME),
        "update",
    )
