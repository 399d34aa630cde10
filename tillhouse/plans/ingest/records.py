"""Parse each feed's files into typed records and validate them for loading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, parse_json

from tillhouse.functions.dates import parse_date, parse_timestamp
from tillhouse.functions.jsons import json_array, json_subtree, json_text
from tillhouse.functions.numbers import parse_count, parse_money
from tillhouse.functions.text import fits_widths
from tillhouse.operators.rules import Rule, first_failed_rule
from tillhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, WEB_EVENTS, Feed
from tillhouse.sources.formats import read_csv, read_json, read_json_lines, record_text
from tillhouse.sources.landing import UNREADABLE, Landing


def read_records(landing: Landing, feed: Feed, money_scale: int = 2) -> DataFrame:
    """Read a feed's landed records, returning its raw columns, ``file_name`` and ``problem``.

    ``problem`` is null for valid records. Amounts have ``money_scale`` decimal places. Trimming
    and case normalization of strings are left to staging.
    """
    return _READERS[feed](landing, money_scale)


def _parse_customers(landing: Landing, _money_scale: int) -> DataFrame:
    records = landing.parquet_records(CUSTOMERS.name)
    fields = (
        col(name) if name in records.columns else lit(None)
        for name in CUSTOMERS.raw.names
    )
    untyped_df = records.select(
        "file_name", UNREADABLE, *(field.cast("string") for field in fields)
    )
    untyped_df = untyped_df.toDF("file_name", UNREADABLE, *CUSTOMERS.raw.names)
    casts = {"signup_date": parse_date(col("signup_date"))}
    readable_rule = Rule("unreadable Parquet", ~col(UNREADABLE))
    return _cast_and_validate(
        untyped_df, CUSTOMERS, casts, readable_rule, _not_null_rule("customer_id")
    )


def _parse_orders(landing: Landing, money_scale: int) -> DataFrame:
    untyped_df = read_csv(landing.lines_after_header(ORDERS.name), ORDERS.raw.names)
    casts = {
        "order_date": parse_timestamp(col("order_date")),
        "total_amount": parse_money(col("total_amount"), money_scale),
    }
    return _cast_and_validate(untyped_df, ORDERS, casts, _not_null_rule("order_id"))


def _parse_order_items(landing: Landing, money_scale: int) -> DataFrame:
    untyped_df = read_csv(
        landing.lines_after_header(ORDER_ITEMS.name), ORDER_ITEMS.raw.names
    )
    casts = {
        "quantity": parse_count(col("quantity")),
        "unit_price": parse_money(col("unit_price"), money_scale),
    }
    return _cast_and_validate(untyped_df, ORDER_ITEMS, casts)


def _parse_products(landing: Landing, money_scale: int) -> DataFrame:
    records = read_json(landing.documents(PRODUCTS.name))
    untyped_df = records.withColumn("record", parse_json(record_text())).withColumns(
        {
            **{name: json_text("record", name) for name in (*PRODUCTS.widths, "price")},
            "attributes": json_subtree("record", "attributes"),
            "tags": json_array("record", "tags"),
        }
    )
    casts = {"price": parse_money(col("price"), money_scale)}
    return _cast_and_validate(
        untyped_df, PRODUCTS, casts, _valid_json_rule(), _not_null_rule("product_id")
    )


def _parse_web_events(landing: Landing, _money_scale: int) -> DataFrame:
    is_jsonl = col("file_name").endswith(".jsonl")
    json_records = read_json(landing.only(~is_jsonl).documents(WEB_EVENTS.name))
    records = json_records.unionByName(
        read_json_lines(landing.only(is_jsonl).lines(WEB_EVENTS.name))
    )
    problem = first_failed_rule([_valid_json_rule()]).alias("problem")
    return records.select(record_text().alias("event"), "file_name", problem)


def _not_null_rule(column_name: str) -> Rule:
    return Rule(f"missing {column_name}", isnotnull(column_name))


def _valid_json_rule() -> Rule:
    return Rule("malformed JSON", isnotnull("record"))


def _cast_and_validate(
    untyped_df: DataFrame, feed: Feed, casts: Mapping[str, Column], *rules: Rule
) -> DataFrame:
    """Apply ``casts`` to string columns and validate ``rules``, maximum lengths and types."""
    length_rules = (
        Rule(f"{name} too long", fits_widths({name: n}))
        for name, n in feed.widths.items()
    )
    type_rules = (
        Rule(f"unreadable {name}", isnull(name) | value.isNotNull())
        for name, value in casts.items()
    )
    validated_df = untyped_df.withColumns(
        {**casts, "problem": first_failed_rule([*rules, *length_rules, *type_rules])}
    )
    return validated_df.select(*feed.raw.names, "file_name", "problem")


_READERS = {
    CUSTOMERS: _parse_customers,
    PRODUCTS: _parse_products,
    ORDERS: _parse_orders,
    ORDER_ITEMS: _parse_order_items,
    WEB_EVENTS: _parse_web_events,
}
