"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.defaults import NOW
from tillhouse.session import cached
from tillhouse.sources.table import Table

# Metadata key for the epoch ID of the last micro-batch written to a table.
EPOCH_MARKER = "epoch"

# A streaming job's reference time: a fixed time, None for wall-clock time, or AUTO (the default).
AUTO = "auto"
ReferenceTime = datetime | Literal["auto"] | None

_POLL_SECONDS = 0.05


class Stream(NamedTuple):
    """The definition of a streaming query.

    Attributes:
        rows: The streaming DataFrame.
        write: The ``foreachBatch`` callback, called with each micro-batch and its epoch ID. It must
            be idempotent because a micro-batch is replayed after a failure.
        checkpoint: The checkpoint location, where Spark records the query's progress.
        output_mode: The output mode, which determines the aggregate rows in each micro-batch.
    """

    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    checkpoint: str
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def present(now: ReferenceTime, every: str | None) -> datetime | None:
    """Resolve the reference time. AUTO becomes None (wall clock) if ``every`` is set, else NOW."""
    if now == AUTO:
        return None if every else NOW
    return now


def run_streams(streams: Sequence[Stream], every: str | None = None) -> None:
    """Run the streams concurrently until they have caught up, or until stopped if ``every`` is set.

    A failure or an interrupt stops them all. They resume from their checkpoints on the next run.
    """
    queries: list[StreamingQuery] = []
    try:
        for stream in streams:
            queries.append(stream.start(every))
        active_queries = queries
        while active_queries:
            time.sleep(_POLL_SECONDS)
            active_queries = [
                query for query in active_queries if not _has_finished(query)
            ]
    finally:
        for query in queries:
            query.stop()


def make_patch_writer(
    table: Table,
    get_lookup_keys: Callable[[DataFrame], DataFrame],
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` writer that applies a changeset to ``table``.

    The changeset is ``compute_changes(stored, batch_df)``, where ``stored`` contains every table
    row matching a key in ``get_lookup_keys(batch_df)``. It may also include other lookup keys, but
    always has either all or none of the rows for a key.
    """

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        last_epoch_id = table.marks().get(EPOCH_MARKER, -1)
        if epoch_id < last_epoch_id:
            raise ValueError(
                f"{table.path} is ahead of its checkpoint; the two belong together."
            )
        if epoch_id > last_epoch_id:
            with cached(batch_df):
                existing_df = table.find(get_lookup_keys(batch_df))
                changes_df = compute_changes(
                    existing_df.select(*table.schema.names), batch_df
                )
                table.patch(changes_df, {EPOCH_MARKER: epoch_id}, existing_df)

    return write_batch


def _has_finished(query: StreamingQuery) -> bool:
    """Return whether the query has terminated, raising its exception if it failed."""
    if query.isActive:
        return False
    query.awaitTermination()
    return True
