"""Reports derived from the change logs of the raw tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import (
    calendar_date,
    midnight_before,
    timestamp_ntz_literal,
)
from tillhouse.functions.numbers import line_amount, money_or_zero
from tillhouse.functions.text import upper_trimmed
from tillhouse.operators.changes import row_counts_as_of
from tillhouse.plans.staging.cleaning import validate_feed
from tillhouse.schemas import (
    ACTION,
    BATCH_ID,
    COMMIT_TS,
    DELETE,
    INSERT,
    IS_UPDATE,
    ORDER_ITEMS,
    ORDERS,
    Feed,
)
from tillhouse.sources.warehouse import RawLayer


def counts_by_commit(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return each table's row count after every commit in any of the change logs.

    ``tables`` maps each table name to its initial load and change log. Each window partition
    holds one row per commit, regardless of table size.
    """

    def get_change_records(table_name: str) -> DataFrame:
        initial_load, change_log = tables[table_name]
        initial_inserts = initial_load.select(lit(INSERT).alias(ACTION))
        changes = initial_inserts.unionByName(
            change_log.select(ACTION, COMMIT_TS), allowMissingColumns=True
        )
        return changes.withColumn("owner", lit(table_name))

    def count_action(action: str) -> Column:
        return expr(f"sum(IF(owner = table_name AND {ACTION} = '{action}', count, 0))")

    cumulative_window = Window.partitionBy("table_name").orderBy(
        asc_nulls_first(COMMIT_TS)
    )
    return (
        reduce(DataFrame.unionByName, map(get_change_records, tables))
        .groupBy("owner", COMMIT_TS, ACTION)
        .count()
        .withColumn("table_name", explode(lit(list(tables))))
        .groupBy("table_name", COMMIT_TS)
        .agg(
            count_action(INSERT).alias("inserted"),
            count_action(DELETE).alias("deleted"),
        )
        .withColumn(
            "row_count", F.sum(expr("inserted - deleted")).over(cumulative_window)
        )
        .dropna(subset=COMMIT_TS)
    )


def summarize_backlog(log_name: str, pending_changes: DataFrame) -> DataFrame:
    """Return a one-row summary of the pending changes in a change log."""
    return pending_changes.agg(
        lit(log_name).alias("log_name"),
        (count("*") > 0).alias("has_data"),
        count("*").alias("pending_rows"),
        count_distinct(BATCH_ID).alias("pending_batches"),
        F.min(COMMIT_TS).alias("oldest_pending"),
    )


def status_transitions(change_log: DataFrame) -> DataFrame:
    """Return the count and mean order age of each status transition in the logged updates.

    Rows within a batch are unordered, so an order updated twice in one batch cannot be sequenced
    and is excluded.
    """
    status = upper_trimmed("status")
    is_postimage = col(ACTION) == INSERT
    age_hours = (col(COMMIT_TS) - col("order_date")).cast("decimal(20,6)").cast(
        "double"
    ) / 3600
    return (
        change_log.filter(IS_UPDATE)
        .groupBy(BATCH_ID, "order_id")
        .agg(
            count_if(~is_postimage).alias("old_rows"),
            count_if(is_postimage).alias("new_rows"),
            F.max(when(~is_postimage, status)).alias("from_status"),
            F.max(when(is_postimage, status)).alias("to_status"),
            F.max(when(is_postimage & (age_hours >= 0), age_hours)).alias("age_hours"),
        )
        .filter("old_rows = 1 AND new_rows = 1 AND NOT from_status <=> to_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("orders"),
            avg("age_hours").alias("mean_age_hours"),
        )
    )


def restated_days(source: RawLayer, reported_at: datetime, now: datetime) -> DataFrame:
    """Return the days before ``reported_at`` whose revenue or order count has since changed.

    Both snapshots are computed in one pass: ``before`` and ``after`` hold the number of times a
    row occurs in each.
    """
    snapshot_times = {"before": reported_at, "after": now}

    def get_valid_rows(feed: Feed) -> DataFrame:
        row_counts = row_counts_as_of(
            source.first_load(feed), source.change_log(feed).read(), **snapshot_times
        )
        return validate_feed(feed, row_counts, now).kept(*snapshot_times)

    def build_snapshot_aggs(template: str) -> list[Column]:
        return [expr(template.format(state=state)) for state in snapshot_times]

    order_amounts = (
        get_valid_rows(ORDER_ITEMS)
        .withColumn("amount", line_amount())
        .groupBy("order_id")
        .agg(*build_snapshot_aggs("sum(amount * {state}) AS amount_{state}"))
    )
    return (
        get_valid_rows(ORDERS)
        .filter(
            col("order_date") < timestamp_ntz_literal(midnight_before(reported_at, 0))
        )
        .groupBy("order_id", calendar_date("order_date").alias("jour"))
        .agg(*build_snapshot_aggs("sum({state}) AS {state}"))
        .join(order_amounts, "order_id", "left")
        .groupBy("jour")
        .agg(
            *build_snapshot_aggs(
                "coalesce(sum(amount_{state} * {state}), 0) AS revenue_{state}"
            ),
            *build_snapshot_aggs("count_if({state} > 0) AS orders_{state}"),
        )
        .filter("revenue_before != revenue_after OR orders_before != orders_after")
        .selectExpr(
            "jour",
            "revenue_before",
            "revenue_after",
            "revenue_after - revenue_before AS revenue_change",
            "orders_before",
            "orders_after",
        )
    )


def recovered_days(damaged_mart: DataFrame, repaired_mart: DataFrame) -> DataFrame:
    """Return ``repaired_mart`` with each day's revenue and order gains over ``damaged_mart``."""
    baseline = damaged_mart.toDF("jour", "revenue_before", "orders_before")
    revenue_delta = money_or_zero("ca_jour") - money_or_zero("revenue_before")
    return repaired_mart.join(baseline, "jour", "left").select(
        *repaired_mart.columns,
        revenue_delta.alias("revenue_recovered"),
        expr("nb_commandes_jour - coalesce(orders_before, 0) AS orders_recovered"),
    )
