"""Data profiling for semi-structured columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    map_entries,
    when,
)

from tillhouse.functions.jsons import as_variant, json_fields, json_type
from tillhouse.functions.numbers import format_plain_number
from tillhouse.operators.expand import with_columns_evaluated_once
from tillhouse.sources.splits import rebalance_if_needed


def field_profile(df: DataFrame, column: str) -> DataFrame:
    """Compute occurrences and max string length per ``path`` and JSON type, up to depth two."""
    top_level = rebalance_if_needed(df.select(column)).select(
        _explode_fields(df, column).alias("name", "held")
    )
    parent_entry = expr("array(named_struct('key', string(NULL), 'value', held))")
    child_entries = map_entries(json_fields(col("held")))
    fields = top_level.select(
        "name", inline(coalesce(concat(parent_entry, child_entries), parent_entry))
    )
    return (
        with_columns_evaluated_once(fields, json_type=json_type("value"))
        .groupBy(concat_ws(".", "name", "key").alias("path"), "json_type")
        .agg(
            count("*").alias("occurrences"),
            expr(
                "bigint(max(length(string(value))) FILTER (WHERE json_type = 'string'))"
            ),
        )
        .toDF("path", "json_type", "occurrences", "max_length")
    )


def attribute_facets(catalogue: DataFrame) -> DataFrame:
    """Count distinct products per category, attribute and value, for scalar attributes only."""
    attributes = _explode_fields(catalogue, "attributes").alias("attribute", "held")
    fields = rebalance_if_needed(catalogue).select("category", "product_id", attributes)
    typed_fields = with_columns_evaluated_once(
        fields, kind=json_type("held"), text=col("held").cast("string")
    )
    value = when(col("kind") == "number", format_plain_number(col("text"))).otherwise(
        col("text")
    )
    return (
        typed_fields.filter("kind IN ('string', 'number', 'boolean')")
        .groupBy("category", "attribute", value.alias("value"))
        .agg(count_distinct("product_id").alias("products"))
    )


def _explode_fields(df: DataFrame, column: str) -> Column:
    """Explode a JSON object into one key-value row per field. Non-objects produce no rows."""
    return explode(json_fields(as_variant(df, column)))
