"""Streaming ingestion of files from the landing area into the raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_now
from tillhouse.plans.ingest.loading import load_incremental, next_run_number
from tillhouse.schemas import Feed
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.running import Stream


def build_ingestion_stream(
    landing: Landing,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    now: datetime | None,
    run_no: int | None = None,
) -> Stream:
    """Build a stream that appends all new files for ``feeds`` as one batch per trigger.

    The checkpoint avoids rereading old files. The load history guarantees that each file name is
    loaded at most once, even if a micro-batch is replayed or the checkpoint is lost.

    Args:
        now: The commit time of the batches, or None to use each batch's load time.
        run_no: The run number to record in the load history. Defaults to the last one plus one.
    """
    feed_names = [feed.name for feed in feeds]
    run_no = next_run_number(warehouse) if run_no is None else run_no

    def load_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        files = landing.landed(feed_names, batch_df)
        load_incremental(landing, files, warehouse, feeds, run_no, now or utc_now())

    load_versions = ".".join(
        f"{feed.name}-{warehouse.load_number(feed)}" for feed in feeds
    )
    return Stream(
        landing.arrivals(feed_names),
        load_batch,
        warehouse.checkpoint(f"arrivals.{load_versions}"),
    )
