"""Change data capture (CDC) operators based on signed row counts.

An INSERT has weight +1 and a DELETE -1. Summing the weights per distinct row gives a historical
snapshot, the net effect of a change log or the diff between two snapshots. The sums are partially
aggregated before the shuffle, so duplicates cost no more than a single row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    parse_json,
    to_json,
    when,
)

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.expand import repeat_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import USEFUL_KEYS, candidate_rows, non_candidate_rows
from tillhouse.schemas import (
    ACTION,
    BATCH_ID,
    CHANGE_COLUMNS,
    COMMIT_TS,
    DELETE,
    INSERT,
    IS_UPDATE,
    VARIANT,
)
from tillhouse.session import materialize


def to_change_records(rows: DataFrame, action: str) -> DataFrame:
    """Convert ``rows`` to INSERT or DELETE records that are not part of an update."""
    return rows.withColumns({ACTION: lit(action), IS_UPDATE: lit(False)})


def flag_updates(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag a change as an update if and only if its key has both an INSERT and a DELETE."""
    is_insert = f"{ACTION} = '{INSERT}'"
    updated_keys = (
        changes.groupBy(*keys)
        .agg(expr(f"bool_or({is_insert}) AND NOT bool_and({is_insert}) AS {IS_UPDATE}"))
        .filter(IS_UPDATE)
    )
    unflagged = changes.drop(IS_UPDATE)
    flagged = lookup(unflagged, updated_keys, keys, "left").fillna(False, IS_UPDATE)
    return flagged.select(*unflagged.columns, IS_UPDATE)


def add_batch_metadata(
    changes: DataFrame, batch_id: int, committed_at: datetime
) -> DataFrame:
    """Add the change log's batch id and commit timestamp columns to ``changes``."""
    return changes.withColumns(
        {
            BATCH_ID: lit(batch_id).cast("bigint"),
            COMMIT_TS: timestamp_ntz_literal(committed_at),
        }
    )


def inserts(changes: DataFrame) -> DataFrame:
    """Return the INSERT records, including update post-images."""
    return changes.filter(col(ACTION) == INSERT)


def filter_by_commit_time(
    change_log: DataFrame,
    *,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the changes committed between ``after`` (exclusive) and ``until`` (inclusive)."""
    if after is not None:
        change_log = change_log.filter(col(COMMIT_TS) > timestamp_ntz_literal(after))
    if until is not None:
        change_log = change_log.filter(col(COMMIT_TS) <= timestamp_ntz_literal(until))
    return change_log


def table_as_of(
    first_load: DataFrame, change_log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Reconstruct the table snapshot at ``as_of`` (inclusive), or the latest one if it is None."""
    return repeat_rows(row_counts_as_of(first_load, change_log, copies=as_of), "copies")


def row_counts_as_of(
    first_load: DataFrame, change_log: DataFrame, **timestamps: datetime | None
) -> DataFrame:
    """Return rows with one column per named timestamp, holding their multiplicity at that time.

    Unless there are too many deletes to prefilter on, only rows that may have been deleted are
    shuffled and aggregated. The rest pass through unaggregated, so a row can appear more than once.
    """

    def aggregate_counts(rows: DataFrame) -> DataFrame:
        clamped_counts = {name: greatest(name, lit(0)) for name in timestamps}
        return _sum_weights_by_row(rows, list(timestamps)).withColumns(clamped_counts)

    initial_counts = first_load.withColumns({name: lit(1) for name in timestamps})
    log_deltas = change_log.withColumns(
        {name: _row_count_delta(until=ts) for name, ts in timestamps.items()}
    )
    deltas = initial_counts.unionByName(log_deltas.drop(*CHANGE_COLUMNS))

    hashable_columns = (
        field.name for field in first_load.schema if field.dataType != VARIANT
    )
    deleted = deltas.filter(" OR ".join(f"{name} < 0" for name in timestamps)).select(
        *hashable_columns
    )
    if deleted.count() > USEFUL_KEYS:
        return aggregate_counts(deltas)
    return non_candidate_rows(deltas, deleted).unionByName(
        aggregate_counts(candidate_rows(deltas, deleted))
    )


def net_changes(change_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact ``change_log`` to its net changes; an INSERT and a DELETE of the same row cancel."""
    weighted = change_log.withColumn("copies", _row_count_delta()).drop(*CHANGE_COLUMNS)
    return _deltas_to_changes(_net_row_counts(weighted), keys)


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two full table snapshots into change records, accounting for duplicate rows."""
    return _deltas_to_changes(diff_row_counts(before, after), keys)


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the signed delta in ``copies``."""
    removed = before.withColumn("copies", lit(-1))
    added = after.withColumn("copies", lit(1))
    return _net_row_counts(removed.unionByName(added))


def undo_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll back ``changes``, all of which must have been applied to ``rows``."""
    deleted, inserted = (
        changes.filter(col(ACTION) == action).select(*rows.columns)
        for action in (DELETE, INSERT)
    )
    return rows.union(deleted).exceptAll(inserted)


def build_validity_periods(first_load: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return every contiguous period during which each distinct row was present in the table.

    ``valid_from`` is null for rows from the initial load, and the exclusive ``valid_to`` is null
    for current rows. Each window partition holds one entry per commit that affected its row.
    """
    columns = first_load.columns
    initial_counts = first_load.groupBy(*columns).agg(count("*").alias("copies"))
    log_deltas = change_log.groupBy(*columns, COMMIT_TS).agg(
        F.sum(_row_count_delta()).alias("copies")
    )
    # Co-partition both sides of the union so the windows need no additional shuffle.
    deltas = initial_counts.unionByName(
        log_deltas.repartition(*columns), allowMissingColumns=True
    )

    commit_window = Window.partitionBy(*columns).orderBy(asc_nulls_first(COMMIT_TS))
    transitions = deltas.withColumn("held", F.sum("copies").over(commit_window)).filter(
        "(held > 0) != (held - copies > 0)"
    )
    return (
        transitions.withColumn("valid_to", lead(COMMIT_TS).over(commit_window))
        .filter("held > 0")
        .select(*columns, col(COMMIT_TS).alias("valid_from"), "valid_to")
    )


def _row_count_delta(until: datetime | None = None) -> Column:
    """Return +1 for an INSERT, -1 for a DELETE, or 0 for a change committed after ``until``."""
    weight = expr(f"IF({ACTION} = '{INSERT}', 1, -1)")
    if until is None:
        return weight
    return when(col(COMMIT_TS) <= timestamp_ntz_literal(until), weight).otherwise(0)


def _sum_weights_by_row(weighted: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the ``weights`` columns per distinct row. Variants are compared as JSON strings."""
    variant_columns = [
        field.name for field in weighted.schema if field.dataType == VARIANT
    ]
    return (
        weighted.withColumns({name: to_json(name) for name in variant_columns})
        .groupBy(*(name for name in weighted.columns if name not in weights))
        .agg(*(F.sum(name).alias(name) for name in weights))
        .withColumns({name: parse_json(name) for name in variant_columns})
    )


def _net_row_counts(weighted: DataFrame) -> DataFrame:
    return materialize(_sum_weights_by_row(weighted, ["copies"]).filter("copies != 0"))


def _deltas_to_changes(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand distinct rows with signed ``copies`` into INSERT and DELETE records."""
    action = expr(f"IF(copies > 0, '{INSERT}', '{DELETE}')")
    change_counts = deltas.withColumns({ACTION: action, "copies": F.abs("copies")})
    return repeat_rows(flag_updates(change_counts, keys), "copies")
