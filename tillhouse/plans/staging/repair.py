"""Reconcile a merged staging table with its cleaned raw table.

The merge rules ignore some changes, such as an update to an invalid value, so the two drift apart.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.changes import diff_row_counts, table_as_of
from tillhouse.operators.expand import repeat_rows
from tillhouse.operators.joins import semi_join
from tillhouse.plans.staging.cleaning import validate_feed
from tillhouse.plans.staging.tables import quarantine
from tillhouse.schemas import BATCH_ID, BIGINT, Feed
from tillhouse.sources.table import build_changeset
from tillhouse.sources.warehouse import BATCH_MARKER, RawLayer, Warehouse


def repair_table(
    source: RawLayer, warehouse: Warehouse, feed: Feed, now: datetime
) -> DataFrame:
    """Repair the table in one commit; return corrected rows with their count delta in ``copies``.

    The raw table is read as of the last batch applied to staging. The batch marker is unchanged, so
    merging resumes from there. Only keys that differ are rewritten; if none do, nothing is written.
    """
    table = warehouse.staging(feed)
    columns = feed.staged.names
    last_applied = lit(table.marks().get(BATCH_MARKER)).cast(BIGINT)
    change_log = source.change_log(feed).read().filter(col(BATCH_ID) <= last_applied)
    validation = validate_feed(
        feed, table_as_of(source.first_load(feed), change_log), now
    )
    corrections = diff_row_counts(table.read(), validation.kept())
    if corrections.isEmpty():
        return corrections

    keys = corrections.select(*feed.keys)
    existing_df = table.find(keys)
    staged_df = semi_join(existing_df.select(*columns), keys, feed.keys).withColumn(
        "copies", lit(1)
    )
    corrected_df = (
        staged_df.unionByName(corrections)
        .groupBy(*columns)
        .agg(expr("sum(copies) copies"))
    )
    table.patch(
        build_changeset(keys, repeat_rows(corrected_df, "copies")),
        found=existing_df,
        quarantine=validation.quarantined().exceptAll(quarantine(warehouse, feed)),
        ledger=corrections.agg(
            last_applied.alias(BATCH_ID), F.sum("copies").alias("row_change")
        ),
    )
    return corrections
