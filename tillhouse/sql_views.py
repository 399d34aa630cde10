"""Temporary views over the shop's tables, for ad hoc Spark SQL.

=====================  ==========================================================================
``raw_<feed>``         The raw table.
``<feed>_changes``     Its change log, using the singular feed name, as in ``order_changes``.
``past_<feed>``        A point-in-time snapshot of the raw table at ``as_of``, if given.
``stg_<feed>``         The staging table, or the cleaned raw rows if it does not exist yet.
``quarantine_<feed>``  The rows and changes that did not conform to the staging schema.
``conflicts_<feed>``   The keys left unchanged because a batch had conflicting changes for them.
``load_history``       The load status of every landed file.
``<mart>``             Each stored mart, such as ``daily_revenue``.
=====================  ==========================================================================
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.defaults import NOW
from tillhouse.operators.changes import table_as_of
from tillhouse.plans.ingest.loading import load_history
from tillhouse.plans.marts.definitions import MARTS
from tillhouse.plans.marts.refresh import mart_table
from tillhouse.plans.staging.applying import conflicts
from tillhouse.plans.staging.tables import quarantine, staged
from tillhouse.schemas import FEEDS, TRACKED_FEEDS
from tillhouse.sources.warehouse import Warehouse, open_raw_layer


def register_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    as_of: datetime | None = None,
) -> list[str]:
    """Register temporary views over the current table snapshots and return their names."""
    source = open_raw_layer(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    views = {"load_history": load_history(warehouse, FEEDS)}
    for feed in FEEDS:
        views[f"raw_{feed.name}"] = source.stored_rows(feed)
        views[f"stg_{feed.name}"] = staged(spark, data_dir, feed, now)
        views[f"quarantine_{feed.name}"] = quarantine(warehouse, feed)
    for feed in TRACKED_FEEDS:
        views[feed.log_name] = changes_df = source.change_log(feed).read()
        if as_of:
            views[f"past_{feed.name}"] = table_as_of(
                source.first_load(feed), changes_df, as_of
            )
        if feed.keys:
            views[f"conflicts_{feed.name}"] = conflicts(warehouse, feed)
    for mart in MARTS:
        if (table := mart_table(warehouse, mart)).exists():
            views[mart.name] = table.read()

    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
