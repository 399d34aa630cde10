"""Sessionization of signed-in users' events into visits, split on an inactivity gap."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import interval_literal, time_bucket
from tillhouse.operators.changes import inserts
from tillhouse.operators.temporal import assign_run_ids
from tillhouse.plans.staging.cleaning import clean_feed
from tillhouse.schemas import BIGINT, TIMESTAMP_NTZ, TEXT, WEB_EVENTS, build_schema
from tillhouse.session import materialize
from tillhouse.sources.table import Table, build_changeset
from tillhouse.sources.warehouse import RawLayer, Warehouse
from tillhouse.streaming.running import Stream, make_patch_writer

# A visit ends when its user is idle for longer than this.
SESSION_GAP = timedelta(minutes=30)

_TABLE_NAME = "user_visits"
_KEY_COLUMNS = ("user_id", "visit_start")
_SCHEMA = build_schema(
    user_id=TEXT,
    visit_start=TIMESTAMP_NTZ,
    visit_end=TIMESTAMP_NTZ,
    events=BIGINT,
    purchases=BIGINT,
)


def table(warehouse: Warehouse) -> Table:
    """Return the table of visits, including those still in progress."""
    return warehouse.mart(_TABLE_NAME, _SCHEMA, _KEY_COLUMNS)


def extend_visits(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Build a changeset that adds ``events`` to the stored visits, extending and merging them.

    A user's events in the same 30-minute bucket always share a visit, so they are pre-aggregated.
    This limits even a crawler to 48 partial visits per day. Only stored visits within the session
    gap of the new events' time range are considered.
    """
    partial_visits_df = (
        events.groupBy("user_id", time_bucket("timestamp", SESSION_GAP).alias("bucket"))
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            count("*").alias("events"),
            expr("count_if(event_type = 'purchase') AS purchases"),
        )
        .selectExpr(*_SCHEMA.names, "true AS is_new")
    )
    gap = interval_literal(SESSION_GAP)
    bounds_df = events.groupBy("user_id").agg(
        (F.min("timestamp") - gap).alias("earliest"),
        (F.max("timestamp") + gap).alias("latest"),
    )
    candidates_df = stored.join(bounds_df, "user_id").filter(
        "visit_end >= earliest AND visit_start <= latest"
    )
    intervals_df = partial_visits_df.unionByName(
        candidates_df.selectExpr(*_SCHEMA.names, "false AS is_new")
    )
    affected_df = materialize(
        assign_run_ids(intervals_df, "user_id", "visit_start", "visit_end", SESSION_GAP)
        .withColumn(
            "affected", expr("bool_or(is_new) OVER (PARTITION BY user_id, run)")
        )
        .filter("affected")
    )
    visits_df = affected_df.groupBy("user_id", "run").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return build_changeset(
        affected_df.filter("NOT is_new").select(*_KEY_COLUMNS), visits_df
    )


def stream(source: RawLayer, warehouse: Warehouse, now: datetime | None) -> Stream:
    """Build a stream that merges each micro-batch's signed-in events into the stored visits."""
    events = clean_feed(
        WEB_EVENTS, inserts(source.change_log(WEB_EVENTS).stream()), now
    )
    signed_in_df = events.select("user_id", "timestamp", "event_type").dropna(
        subset="user_id"
    )
    write_batch = make_patch_writer(
        table(warehouse), lambda df: df.select("user_id"), extend_visits
    )
    return Stream(signed_in_df, write_batch, warehouse.checkpoint(_TABLE_NAME))
