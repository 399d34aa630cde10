"""The five tiles of the sales dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    desc,
    try_divide,
)

from tillhouse.functions.dates import calendar_date
from tillhouse.functions.text import full_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.marts.definitions import product_sort_order
from tillhouse.session import materialize

LATEST_ORDER_COUNT = 20

# How many of the newest orders are tried first for the table of latest orders.
INITIAL_CANDIDATE_LIMIT = 200


def revenue_last_days(daily_revenue: DataFrame, days: int) -> DataFrame:
    """The latest rows of the daily revenue mart, newest first. Gaps are not filled."""
    return daily_revenue.orderBy(desc("jour")).limit(days)


def top_products_head(top_products: DataFrame, count: int) -> DataFrame:
    """The leading rows of the top products mart."""
    return top_products.orderBy(*product_sort_order()).limit(count)


def latest_orders(
    orders: DataFrame,
    customers: DataFrame,
    count: int,
    first_look: int = INITIAL_CANDIDATE_LIMIT,
) -> DataFrame:
    """The newest orders of known customers, once for each row that the customer has.

    The ``first_look`` newest orders nearly always fill the tile, and finding them takes no shuffle.
    Only if they do not are all orders joined.
    """
    newest = materialize(
        orders.orderBy(desc("order_date"), "order_id").limit(first_look)
    )
    # The limit may have cut through the rows of the last order among them.
    last = newest.orderBy("order_date", desc("order_id")).limit(1)
    whole = newest.join(broadcast(last), ["order_date", "order_id"], "left_anti")
    buyers = customers.join(
        broadcast(newest.select("customer_id")), "customer_id", "left_semi"
    )
    tile = materialize(_latest_orders_with_customers(whole, buyers, count))
    if tile.count() < count:
        tile = _latest_orders_with_customers(orders, customers, count)
    return tile.orderBy(*_newest_first()).selectExpr(
        "order_date",
        "status AS order_status",
        "total_amount AS order_total_amount",
        "customer",
    )


def _latest_orders_with_customers(
    orders: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    names = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer")
    )
    # One order can fill the tile at most once over, so later names of a customer never show.
    names = top_n_per_group(names, ["customer_id"], [asc_nulls_last("customer")], count)
    return lookup(orders, names, ["customer_id"]).orderBy(*_newest_first()).limit(count)


def _newest_first() -> list[Column]:
    ties = ("order_id", "status", "total_amount", "customer")
    return [desc("order_date"), *map(asc_nulls_last, ties)]


def latest_day_order_count(orders: DataFrame) -> DataFrame:
    """The number of orders on the latest day that has any; no row without orders.

    The day is found first, so that only its order ids are shuffled to be counted.
    """
    dated = orders.select("order_id", calendar_date("order_date").alias("day"))
    return (
        dated.filter(col("day") == dated.agg(F.max("day")).scalar())
        .groupBy("day")
        .agg(count_distinct("order_id").alias("nb_orders"))
        .drop("day")
    )


def average_order_value(orders: DataFrame) -> DataFrame:
    """The mean of the orders' own amounts, exact to six decimals; null if there are none.

    ``avg`` would pass through doubles for a decimal this narrow.
    """
    mean = try_divide(
        F.sum(col("total_amount").cast("decimal(16,2)")), F.count("total_amount")
    )
    return orders.agg(mean.cast("decimal(14,6)").alias("acg_cart"))
