"""Merge any number of change batches into a target table with a single scan of that table.

A batch's effect on a key depends on whether the key existed in the table before the batch:

=========  ===============================================  ==================================
Key        Changes in the batch                             Effect
=========  ===============================================  ==================================
absent     INSERTs, with or without the update flag         ``insert``: all of them are added
present    a non-update DELETE                              ``delete``: its rows are removed
present    update INSERTs with identical values             ``update``: each row is overwritten
present    both of these, or update INSERTs that differ     ``conflict``: no change
either     anything else                                    no change
=========  ===============================================  ==================================

The only state a batch needs from earlier batches is each key's row count. Changes are therefore
aggregated by key and batch, and the summaries are replayed per key. Replay uses one small summary
per batch, regardless of how many rows the key has.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, inline, sort_array, struct

from tillhouse.operators.changes import inserts
from tillhouse.operators.expand import repeat_rows
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ACTION, BATCH_ID, DELETE, INSERT, IS_UPDATE
from tillhouse.session import materialize

# The key's row count before its first batch and after each batch.
_ROW_COUNTS = """
    aggregate(batches, array(stored_rows), (counts, batch) -> array_append(counts,
        CASE WHEN element_at(counts, -1) = 0 THEN batch.inserts
             WHEN batch.if_present = 'delete' THEN 0
             ELSE element_at(counts, -1) END))
"""
_STEPS = """
    transform(batches, (batch, i) -> named_struct(
        'batch_id', batch.batch_id,
        'effect', CASE WHEN row_counts[i] > 0 THEN batch.if_present
                       WHEN batch.inserts > 0 THEN 'insert' END,
        'rows_before', row_counts[i],
        'rows_after', row_counts[i + 1],
        'new_values', batch.new_values))
"""
_LAST_WRITE = """
    try_element_at(filter(steps, step -> step.effect IN ('insert', 'update', 'delete')), -1)
"""


class MergeResult(NamedTuple):
    """The result of merging a sequence of change batches into a table.

    Attributes:
        removed_keys: The keys whose existing rows must be deleted.
        added_rows: The newly inserted rows and the replacements for removed rows.
        conflicts: The key and ``batch_id`` of each conflict.
        growth: The net change in the table's row count (``row_change``) per ``batch_id``.
    """

    removed_keys: DataFrame
    added_rows: DataFrame
    conflicts: DataFrame
    growth: DataFrame


def merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> MergeResult:
    """Compute the result of applying ``changes`` to ``target`` in ascending ``batch_id`` order.

    Only the key columns of ``target`` are read, and it may omit rows whose key has no changes.
    ``changes`` must not contain null keys.
    """
    value_columns = [name for name in target.columns if name not in keys]
    target_counts = target.groupBy(*keys).agg(count("*").alias("stored_rows"))
    replayed = materialize(
        _summarize_batches_per_key(changes, keys, value_columns)
        .join(target_counts, list(keys), "left")
        .fillna(0, "stored_rows")
        .withColumn("row_counts", expr(_ROW_COUNTS))
        .select(*keys, "stored_rows", expr(_STEPS).alias("steps"))
    )

    last_writes = replayed.select(
        *keys, "stored_rows", expr(f"inline(array({_LAST_WRITE}))")
    )
    insert_keys = last_writes.filter("effect = 'insert'").select(*keys, BATCH_ID)
    inserted = lookup(inserts(changes), insert_keys, [*keys, BATCH_ID], "left_semi")
    updates = last_writes.filter("effect = 'update'").select(
        *keys, "new_values.*", "rows_after"
    )
    steps = replayed.select(*keys, inline("steps"))
    return MergeResult(
        removed_keys=last_writes.filter(
            "effect IS NOT NULL AND stored_rows > 0"
        ).select(*keys),
        added_rows=inserted.select(*target.columns).unionByName(
            repeat_rows(updates, "rows_after")
        ),
        conflicts=steps.filter("effect = 'conflict'").select(*keys, BATCH_ID),
        growth=steps.groupBy(BATCH_ID).agg(
            expr("sum(rows_after - rows_before) AS row_change")
        ),
    )


def _summarize_batches_per_key(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each key's changes into a ``batches`` array of summaries sorted by batch id."""
    post_image = f"IF({ACTION} = '{INSERT}' AND {IS_UPDATE}, struct({', '.join(value_columns)}), NULL)"
    summaries = changes.groupBy(*keys, BATCH_ID).agg(
        expr(f"count_if({ACTION} = '{INSERT}') AS inserts"),
        expr(f"bool_or({ACTION} = '{DELETE}' AND NOT {IS_UPDATE}) AS removes"),
        expr(f"min({post_image}) AS new_values"),
        expr(f"min({post_image}) != max({post_image}) AS overwrites_differ"),
    )
    effect_if_present = expr("""
        CASE WHEN new_values IS NULL THEN IF(removes, 'delete', NULL)
             WHEN removes OR overwrites_differ THEN 'conflict'
             ELSE 'update' END
    """)
    batch = struct(
        BATCH_ID, "inserts", effect_if_present.alias("if_present"), "new_values"
    )
    return summaries.groupBy(*keys).agg(
        sort_array(collect_list(batch)).alias("batches")
    )
