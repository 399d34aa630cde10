"""Read-only audits that report data quality issues."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, date_diff, expr, inline, lit

from tillhouse.functions.dates import calendar_date
from tillhouse.functions.numbers import line_amount, money_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.plans.staging.cleaning import validate_feed
from tillhouse.schemas import (
    BATCH_ID,
    COMMIT_TS,
    CUSTOMERS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)

# Maps each referenced table to its foreign key constraint name and referencing table.
FOREIGN_KEYS = {
    CUSTOMERS: ("orders_customer_fk", ORDERS),
    ORDERS: ("order_items_order_fk", ORDER_ITEMS),
    PRODUCTS: ("order_items_product_fk", ORDER_ITEMS),
}


def key_violations(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count null-key rows, violating keys and violating rows for each key constraint.

    A violation is a duplicate primary key or an orphaned foreign key.
    """
    return reduce(
        DataFrame.unionByName, (_check_key_constraints(feed, tables) for feed in tables)
    )


def _check_key_constraints(feed: Feed, tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Check a table's primary key and any foreign key referencing it by counting rows per key."""
    key_rows = tables[feed].selectExpr(*feed.keys, "true AS owns")
    checks = [_build_check_result(f"{feed.name}_pk", rows="owners", bad="owners > 1")]
    if feed in FOREIGN_KEYS:
        constraint_name, referencing_feed = FOREIGN_KEYS[feed]
        key_rows = key_rows.unionByName(
            tables[referencing_feed].selectExpr(*feed.keys, "false AS owns")
        )
        checks.append(
            _build_check_result(constraint_name, rows="referrers", bad="owners = 0")
        )
    return (
        key_rows.groupBy(*feed.keys)
        .agg(expr("count_if(owns) AS owners"), expr("count_if(NOT owns) AS referrers"))
        .withColumn(
            "has_null", expr(" OR ".join(f"{key} IS NULL" for key in feed.keys))
        )
        .select(inline(array(*checks)))
    )


def _build_check_result(name: str, rows: str, bad: str) -> Column:
    return expr(f"""
        struct('{name}' AS check_name,
               coalesce(sum({rows}) FILTER (WHERE has_null), 0) AS null_rows,
               count_if({bad} AND NOT has_null) AS bad_keys,
               coalesce(sum({rows}) FILTER (WHERE {bad} AND NOT has_null), 0) AS bad_rows)
    """)


def validation_outcome_counts(
    tables: Mapping[Feed, DataFrame], now: datetime
) -> DataFrame:
    """Count the rows accepted by staging and the rows rejected by each rule, per raw table."""
    outcomes = (
        validate_feed(feed, df, now).outcomes().withColumn("table_name", lit(feed.name))
        for feed, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def quarantined(tables: Mapping[Feed, DataFrame], now: datetime) -> DataFrame:
    """Return quarantined raw rows as JSON strings, with their table name and quarantine reason."""
    quarantined_dfs = (
        validate_feed(feed, df, now)
        .quarantined()
        .select(lit(feed.name).alias("table_name"), "*")
        for feed, df in tables.items()
    )
    return reduce(DataFrame.unionByName, quarantined_dfs)


def drifted_keys(
    expected: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose rows or duplicate counts differ between two tables, with the drift type."""
    combined = expected.selectExpr("*", "true AS expected").unionByName(
        staged.selectExpr("*", "false AS expected")
    )
    finding_expr = """
        CASE WHEN staged_rows = 0 THEN 'missing'
             WHEN expected_rows = 0 THEN 'stale'
             ELSE 'different' END AS finding
    """
    return (
        combined.groupBy(*staged.columns)
        .agg(
            expr("count_if(expected) AS wanted"), expr("count_if(NOT expected) AS held")
        )
        .groupBy(*keys)
        .agg(
            F.sum("wanted").alias("expected_rows"),
            F.sum("held").alias("staged_rows"),
            expr("bool_or(wanted != held) AS differs"),
        )
        .filter("differs")
        .selectExpr(*keys, "expected_rows", "staged_rows", finding_expr)
    )


def arrival_delays(logged_events: DataFrame) -> DataFrame:
    """Count ``events`` by batch and by calendar days between event time and commit time."""
    days_late = date_diff(calendar_date(COMMIT_TS), calendar_date("timestamp")).alias(
        "days_late"
    )
    return logged_events.groupBy(BATCH_ID, days_late).agg(count("*").alias("events"))


def total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order rows whose non-null ``total_amount`` differs from their priced lines' sum."""
    order_totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_if(line_amount().isNull()).alias("unpriced_lines"),
        F.sum(line_amount()).alias("line_total"),
    )
    return (
        lookup(
            orders.select("order_id", "total_amount").dropna(),
            order_totals,
            ["order_id"],
            "left",
        )
        .fillna(0, ["line_count", "unpriced_lines"])
        .withColumn("line_total", money_or_zero("line_total"))
        .withColumn("difference", expr("total_amount - line_total").cast(MONEY))
        .filter("difference != 0")
    )
