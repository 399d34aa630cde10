"""Product sales performance and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from tillhouse.functions.numbers import money_or_zero
from tillhouse.functions.text import lower_trimmed
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordering import add_running_totals, top_n_per_group
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.plans.sales.facts import product_categories, sales_per_product
from tillhouse.session import materialize

# Per-task sketches are merged into this many buckets so that no single task merges them all.
_NUM_SKETCHES = 256


def category_leaders(
    orders: DataFrame, items: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` products by revenue per category, breaking ties by lowest id."""
    product_sales = sales_per_product(orders, items).join(
        product_categories(products), "product_id", "left"
    )
    top_products = top_n_per_group(
        product_sales, ["category"], [desc("revenue"), "product_id"], count
    )
    return top_products.select("category", "position", "product_id", "revenue")


def abc_classes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank sold products by descending revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    ranked = add_running_totals(
        sales_per_product(orders, items).drop("units"),
        [desc("revenue"), "product_id"],
        position=lit(1),
        running_revenue=col("revenue"),
    )
    abc_class_expr = """
        CASE WHEN (running_revenue - revenue) * 100 < running_revenue_overall * 80 THEN 'A'
             WHEN (running_revenue - revenue) * 100 < running_revenue_overall * 95 THEN 'B'
             ELSE 'C' END AS abc_class
    """
    return ranked.selectExpr(
        "product_id", "revenue", "position", "running_revenue", abc_class_expr
    )


def revenue_by_tag(
    orders: DataFrame, items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate product count, units and revenue by tag. Tags are trimmed and lowercased."""
    tags = catalogue.select("product_id", explode("tags").alias("tag"))
    return (
        tags.withColumn("tag", lower_trimmed("tag"))
        .filter("tag != ''")
        .distinct()
        .join(sales_per_product(orders, items), "product_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("products"),
            expr("coalesce(sum(units), 0) AS units"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def basket_pairs(orders: DataFrame, items: DataFrame, min_baskets: int) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` orders."""
    lines = semi_join(items.select("order_id", "product_id"), orders, ["order_id"])
    return frequent_pairs(lines.toDF("group", "member"), min_baskets).selectExpr(
        "first AS product_a",
        "second AS product_b",
        "shared AS baskets",
        "shared / first_groups AS confidence_ab",
        "shared / second_groups AS confidence_ba",
        "shared / first_groups / (second_groups / all_groups) AS lift",
    )


def frequent_products(items: DataFrame, min_share: float) -> DataFrame:
    """Estimate which products are on at least ``min_share`` of lines, in one pass and fixed memory.

    A frequent-items sketch with *m* counters has an error below 6 / *m* of its input row count, and
    the same bound holds for a sum of sketches. With the error below ``min_share / 4``, a threshold
    of ``0.75 * min_share`` gives no false negatives and excludes products below ``min_share / 2``.
    """
    num_counters = math.ceil(6 / (min_share / 4))
    sketches = materialize(
        items.groupBy(spark_partition_id() % _NUM_SKETCHES).agg(
            expr(
                f"approx_top_k(product_id, {num_counters}, {num_counters}) AS estimates"
            ),
            F.count("*").alias("lines"),
        )
    )
    return (
        sketches.select(inline("estimates"))
        .groupBy(col("item").alias("product_id"))
        .agg(F.sum("count").alias("line_count"))
        .withColumn("total_lines", sketches.agg(F.sum("lines")).scalar())
        .filter(col("line_count") >= col("total_lines") * (0.75 * min_share))
    )
