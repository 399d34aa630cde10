"""Load files into raw tables, accepting or rejecting each file as a whole.

Each file's load status is committed together with its rows. The load history is therefore always
consistent with the table, and it prevents a file from being loaded twice.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from tillhouse.operators.changes import add_batch_metadata, to_change_records
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.plans.history.raw_tables import (
    sync_from_history,
    log_batch,
    init_history,
)
from tillhouse.plans.ingest.records import read_records
from tillhouse.schemas import BIGINT, FEEDS, INSERT, INTEGER, TEXT, Feed, build_schema
from tillhouse.session import cached, run_in_parallel, materialize
from tillhouse.sources.landing import Landing
from tillhouse.sources.warehouse import BATCH_MARKER, Warehouse

logger = logging.getLogger(__name__)

# Marker key for the number of the last run that appended to a raw table. The initial load is run 0.
RUN_MARKER = "run"

LOAD_HISTORY_SCHEMA = build_schema(
    file_name=TEXT,
    run_no=INTEGER,
    status=TEXT,
    rows_loaded=BIGINT,
    reason=TEXT,
    bad_records=BIGINT,
)


def load_full(
    landing: Landing, warehouse: Warehouse, feed: Feed, money_scale: int = 2
) -> None:
    """Overwrite the raw table of ``feed`` with its landed files and reset its change log."""
    records, file_statuses = _accepted(landing, feed, money_scale, run_no=0)
    init_history(warehouse, feed, records, files=file_statuses)


def load_incremental(
    landing: Landing,
    files: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    run_no: int,
    committed_at: datetime,
) -> None:
    """Append the given landed ``files`` as one batch, skipping any already processed."""
    batch_id = warehouse.last_batch() + 1
    processed_files = load_history(warehouse, feeds).select("file_name")
    with cached(files.join(processed_files, "file_name", "left_anti")) as new_files:

        def load_feed(feed: Feed) -> None:
            parts = landing.in_parts(new_files, feed.name)
            load_more(parts, warehouse, feed, run_no, batch_id, committed_at)

        run_in_parallel(warehouse.spark, load_feed, feeds)


def load_more(
    parts: Iterable[Landing],
    warehouse: Warehouse,
    feed: Feed,
    run_no: int,
    batch_id: int,
    committed_at: datetime,
    money_scale: int = 2,
) -> None:
    """Read all ``parts`` of a file delivery, then append them as one insert-only batch."""
    part_results = [_accepted(part, feed, money_scale, run_no) for part in parts]
    if not part_results:
        # A previous attempt may have failed after committing the files to the change log.
        sync_from_history(warehouse, feed)
        return
    records, file_statuses = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*part_results)
    )
    batch = add_batch_metadata(
        to_change_records(records, INSERT), batch_id, committed_at
    )
    log_batch(
        warehouse,
        feed,
        batch,
        {BATCH_MARKER: batch_id, RUN_MARKER: run_no},
        files=file_statuses,
    )


def next_run_number(warehouse: Warehouse) -> int:
    """Return the latest run number in the load history plus one."""
    return 1 + max(warehouse.history(feed).marks().get(RUN_MARKER, 0) for feed in FEEDS)


def load_history(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the load status of every file processed for ``feeds``."""
    histories = (
        warehouse.history(feed).report("files", LOAD_HISTORY_SCHEMA) for feed in feeds
    )
    return reduce(DataFrame.unionByName, histories)


def file_load_status(
    warehouse: Warehouse, feed: Feed, names: Sequence[str]
) -> DataFrame:
    """Return each named file's ``status`` and ``rows_loaded``, with the feed's ``table_rows``."""
    row_count_df = warehouse.stored_rows(feed).agg(count("*").alias("table_rows"))
    requested_files = row_count_df.withColumn("file_name", explode(lit(list(names))))
    processed_files = load_history(warehouse, [feed]).filter(
        col("file_name").isin(list(names))
    )
    return requested_files.join(processed_files, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(status, 'missing') AS status",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "table_rows",
    )


def load_summary(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the loaded and rejected file counts and the raw table row count for each feed."""

    def get_feed_stats(feed: Feed) -> DataFrame:
        row_count_df = warehouse.raw(feed).read().agg(count("*").alias("row_count"))
        file_statuses = load_history(warehouse, [feed]).select("status")
        stats = file_statuses.unionByName(row_count_df, allowMissingColumns=True)
        return stats.withColumn("feed", lit(feed.name))

    return (
        reduce(DataFrame.unionByName, map(get_feed_stats, feeds))
        .groupBy("feed")
        .agg(
            expr("count_if(status = 'loaded') AS files_loaded"),
            expr("count_if(status = 'rejected') AS files_rejected"),
            expr("sum(row_count) AS row_count"),
        )
    )


def _accepted(
    landing: Landing, feed: Feed, money_scale: int, run_no: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records from valid files and the status of every file, parsing each file once."""
    records = materialize(read_records(landing, feed, money_scale))
    file_statuses = materialize(
        _build_load_history(landing.file_names(feed.name), records, run_no)
    )
    rejected_files = file_statuses.filter("status = 'rejected'").select("file_name")
    if rejected_count := rejected_files.count():
        logger.warning(
            "Rejected %d %s file(s); the load history says why.",
            rejected_count,
            feed.name,
        )
        records = lookup(
            records,
            broadcast_if_small(rejected_files, rejected_count),
            ["file_name"],
            "left_anti",
        )
    return records, file_statuses


def _build_load_history(
    file_names: DataFrame, records: DataFrame, run_no: int
) -> DataFrame:
    return (
        records.selectExpr("file_name", "problem", "true AS is_record")
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            lit(run_no).alias("run_no"),
            expr("IF(count(problem) = 0, 'loaded', 'rejected') AS status"),
            expr("IF(count(problem) = 0, count(is_record), 0) AS rows_loaded"),
            expr("min(problem) AS reason"),
            expr("count(problem) AS bad_records"),
        )
    )
