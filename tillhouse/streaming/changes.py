"""Change data capture (CDC) streams that update the staging tables and refresh the marts."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import utc_now
from tillhouse.plans.marts.definitions import Mart
from tillhouse.plans.marts.refresh import refresh_marts
from tillhouse.plans.staging.applying import apply_batches
from tillhouse.schemas import Feed
from tillhouse.session import run_with_ordered_commit
from tillhouse.sources.changelog import PART_ID
from tillhouse.sources.warehouse import RawLayer, Warehouse
from tillhouse.streaming.running import Stream, run_streams


def apply_pending_changes(
    source: RawLayer,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    marts: Sequence[Mart],
    now: datetime | None,
) -> None:
    """Apply all pending changes, then refresh the marts even if there were no changes."""
    run_streams(build_staging_streams(source, warehouse, feeds, marts, now))
    refresh_marts(warehouse, marts, now or utc_now())


def build_staging_streams(
    source: RawLayer,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    marts: Sequence[Mart],
    now: datetime | None,
) -> list[Stream]:
    """Build the streams that apply the change logs of ``feeds`` and refresh ``marts``.

    The keyed feeds that the marts depend on share a stream, so each micro-batch commits them in
    ``feeds`` order and refreshes the marts only after all have committed. Events stream separately.

    Args:
        now: The reference time, or None to use each micro-batch's processing time.
    """
    streams = [
        _build_cdc_stream(source, warehouse, [feed], [], now)
        for feed in feeds
        if not feed.keys
    ]
    if keyed_feeds := [feed for feed in feeds if feed.keys]:
        streams.append(_build_cdc_stream(source, warehouse, keyed_feeds, marts, now))
    return streams


def _build_cdc_stream(
    source: RawLayer,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    marts: Sequence[Mart],
    now: datetime | None,
) -> Stream:
    logs = {feed: source.change_log(feed) for feed in feeds}

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        reference_time = now or utc_now()

        def apply_feed_changes(feed: Feed, wait_to_commit: Callable[[], None]) -> None:
            feed_df = batch_df.filter(col("feed") == feed.name).select(
                *logs[feed].schema.names, PART_ID
            )
            apply_batches(
                source, warehouse, feed, feed_df, reference_time, wait_to_commit
            )

        run_with_ordered_commit(warehouse.spark, apply_feed_changes, feeds)
        refresh_marts(warehouse, marts, reference_time)

    tagged_dfs = (
        log.arrivals().withColumn("feed", lit(feed.name)) for feed, log in logs.items()
    )
    changes_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    # A new backfill needs a new checkpoint so that the change log is replayed from the start.
    checkpoint_name = ".".join(
        f"{feed.name}-{warehouse.staging(feed).replaced_in()}" for feed in feeds
    )
    # Commit markers add a streaming source, which is incompatible with an older checkpoint.
    marker_suffix = "".join(
        f".{feed.name}-marked" for feed, log in logs.items() if log.commits
    )
    return Stream(
        changes_df, process_batch, warehouse.checkpoint(checkpoint_name + marker_suffix)
    )
