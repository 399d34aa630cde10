"""Product recommendations based on groups of customers with similar purchases.

Customers are clustered by label propagation on the customer-product graph. A product's score for a
customer is the share of their group that bought it, smoothed towards its share among all buyers.
Every step is linear in the number of purchases: customers are never cross joined with each other
or with the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, try_divide

from tillhouse.operators.expand import explode_range
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_running_totals, top_n_per_group
from tillhouse.session import materialize

# Smoothing prior: each group gets this many pseudo-members with average purchase rates.
PRIOR_MEMBERS = 20

# Label of the global ranking, which holds only the prior. All other labels derive from product IDs.
_GLOBAL_GROUP = "shop"


def recommend_products(orders: DataFrame, items: DataFrame, top_n: int) -> DataFrame:
    """Return each buyer's ``top_n`` highest-scoring products that only others have purchased."""
    order_customers = orders.select("order_id", "customer_id").distinct()
    purchases = materialize(
        lookup(items, order_customers, ["order_id"])
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("times"))
    )
    buyer_count = purchases.select("customer_id").distinct().count()
    share = try_divide(count("*"), lit(buyer_count)).alias("share")
    popularity = materialize(purchases.groupBy("product_id").agg(share))

    members = materialize(_cluster_customers(purchases, popularity))
    candidates = (
        _top_candidates(
            _rank_products_by_group(purchases, popularity, members), members, top_n
        )
        .groupBy("customer_id", "product_id")
        .agg(expr(f"max(votes / (peers + {PRIOR_MEMBERS})) AS score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _cluster_customers(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's ``group`` and number of distinct products purchased (``owned``).

    Each customer's label is seeded from one of their products, preferring one that is popular but
    not universal. Products then take the label with the highest total weight among their buyers,
    and customers take the one with the highest total weight among their products. Edge weights
    increase with repeat purchases and product rarity, and decrease with the buyer's total purchases.
    """
    edges = lookup(purchases, popularity, ["product_id"]).selectExpr(
        "customer_id",
        "product_id",
        "times",
        "times * -ln(share) AS weight",
        "times * share * pow(ln(share), 4) AS appeal",
    )
    seed_labels = edges.groupBy("customer_id").agg(
        expr("'like ' || max(struct(appeal, product_id)).product_id AS group"),
        expr("1 / sqrt(sum(times)) AS voice"),
    )
    normalized_edges = lookup(edges, seed_labels, ["customer_id"]).withColumn(
        "weight", expr("weight * voice")
    )
    product_labels = _top_weighted_group(normalized_edges, "product_id")
    members = _top_weighted_group(
        lookup(edges, product_labels, ["product_id"]), "customer_id"
    )
    return members.withColumnRenamed("links", "owned")


def _top_weighted_group(edges: DataFrame, node_column: str) -> DataFrame:
    # Integer sums do not depend on row order, so tie-breaking is deterministic.
    return (
        edges.groupBy(node_column, "group")
        .agg(expr("sum(bigint(weight * 10000)) AS weight"), count("*").alias("links"))
        .groupBy(node_column)
        .agg(
            expr("max(struct(weight, group)).group AS group"),
            F.sum("links").alias("links"),
        )
    )


def _rank_products_by_group(
    purchases: DataFrame, popularity: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank each group's products by descending ``votes``, with ``slot`` as a global row number.

    A product that no group member bought has only its prior votes in the global ranking.
    """
    buyer_counts = (
        lookup(purchases, members, ["customer_id"])
        .groupBy("group", "product_id")
        .count()
    )
    smoothed_counts = (
        lookup(buyer_counts, popularity, ["product_id"])
        .unionByName(
            popularity.selectExpr("*", f"'{_GLOBAL_GROUP}' AS group", "0L AS count")
        )
        .selectExpr("group", "product_id", f"count + {PRIOR_MEMBERS} * share AS votes")
    )
    sort_keys = ["group", desc("votes"), "product_id"]
    return materialize(add_running_totals(smoothed_counts, sort_keys, slot=lit(1)))


def _top_candidates(rankings: DataFrame, members: DataFrame, top_n: int) -> DataFrame:
    """Return the top-ranked products of each customer's group as candidates.

    A customer's best ``top_n`` unpurchased products are among the first ``owned + top_n``, even
    for an account that has bought almost everything. If the group's ranking is shorter than that,
    candidates are also taken from the global ranking.
    """
    group_sizes = members.groupBy("group").agg(count("*").alias("peers"))
    slot_ranges = rankings.groupBy("group").agg(
        F.min("slot").alias("start"), count("*").alias("size")
    )
    groups_expr = (
        f"IF(size < owned + {top_n}, array(group, '{_GLOBAL_GROUP}'), array(group))"
    )
    candidate_groups = lookup(
        members, group_sizes.join(slot_ranges, "group"), ["group"]
    ).selectExpr("customer_id", "owned", "peers", f"explode({groups_expr}) AS group")
    candidate_ranges = lookup(candidate_groups, slot_ranges, ["group"]).selectExpr(
        "customer_id", "peers", "start", f"least(size, owned + {top_n}) AS place"
    )
    candidate_slots = explode_range(candidate_ranges, "place").withColumn(
        "slot", expr("start + place - 1")
    )
    return lookup(candidate_slots, rankings, ["slot"])
