"""Data mart definitions.

Each mart is defined in two steps. Its *totals* are additive aggregates to which each order id or
customer id contributes independently; its final rows are derived from those totals. An incremental
refresh can therefore subtract the old contributions of changed ids and add their new ones.

All order statuses are included, and duplicate rows multiply results as they would in a plain join.
To get that result without join fan-out, each side is pre-aggregated to one row per key with its
row count.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_first, expr, lit
from pyspark.sql.types import DecimalType, StructType

from tillhouse.defaults import RANKING_DAYS
from tillhouse.functions.dates import (
    calendar_date,
    midnight_before,
    timestamp_ntz_literal,
    month_key,
)
from tillhouse.functions.numbers import line_amount, money_or_zero, percent
from tillhouse.operators.joins import skew_left_join
from tillhouse.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    Feed,
    build_schema,
)

TOP_PRODUCT_COUNT = 20


@dataclass(frozen=True)
class Mart:
    """The definition of a mart.

    Attributes:
        name: Output table name.
        schema: Output table schema.
        facts: Staging tables passed to ``totals``.
        unit: Key column for incremental refresh. Each key's fact rows contribute to the totals
            independently.
        totals: Returns the grouping key as the first column, followed by additive measures. These
            include ``support``, which is 0 if and only if the group is empty.
        present: Builds the final rows from the totals, followed by the ``dimensions`` tables.
        dimensions: Staging tables used only by ``present``.
        window_days: Optional lookback window for orders, in days.
    """

    name: str
    schema: StructType
    facts: tuple[Feed, ...]
    unit: str
    totals: Callable[..., DataFrame]
    present: Callable[..., DataFrame]
    dimensions: tuple[Feed, ...] = ()
    window_days: int | None = None

    @property
    def inputs(self) -> tuple[Feed, ...]:
        """All staging tables that the mart depends on."""
        return (*self.facts, *self.dimensions)

    def window_start(self, now: datetime) -> datetime | None:
        """Return the start of the lookback window, or None if the mart has no window."""
        return (
            None if self.window_days is None else midnight_before(now, self.window_days)
        )

    def totals_at(self, now: datetime, staged: Mapping[Feed, DataFrame]) -> DataFrame:
        """Compute the totals from the staged rows as of ``now``."""
        if self.window_days is not None:
            staged = {
                **staged,
                ORDERS: recent_orders(staged[ORDERS], now, self.window_days),
            }
        return self.totals(*(staged[feed] for feed in self.facts))

    def rows_from(
        self, totals: DataFrame, staged: Mapping[Feed, DataFrame]
    ) -> DataFrame:
        """Build the mart's final rows from its totals and staged dimension tables."""
        return self.present(totals, *(staged[feed] for feed in self.dimensions))


def recent_orders(
    orders: DataFrame, as_of: datetime, days: int = RANKING_DAYS
) -> DataFrame:
    """Filter to orders since midnight ``days`` days before ``as_of``, with no upper bound."""
    return orders.filter(
        col("order_date") >= timestamp_ntz_literal(midnight_before(as_of, days))
    )


def daily_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate ``revenue``, ``priced`` line count and distinct orders (``support``) by date."""
    order_totals = items.groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount"), count(line_amount()).alias("priced")
    )
    return (
        orders.groupBy("order_id", calendar_date("order_date").alias("jour"))
        .agg(count("*").alias("copies"))
        .join(order_totals, "order_id", "left")
        .groupBy("jour")
        .agg(
            money_or_zero(expr("sum(amount * copies)")).alias("revenue"),
            expr("coalesce(sum(priced), 0) AS priced"),
            count("*").alias("support"),
        )
    )


def _finalize_daily_revenue(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "jour",
        "IF(priced > 0, revenue, NULL) AS ca_jour",
        "support AS nb_commandes_jour",
    )


DAILY_REVENUE = Mart(
    name="daily_revenue",
    schema=build_schema(jour=DATE, ca_jour=MONEY, nb_commandes_jour=BIGINT),
    facts=(ORDERS, ORDER_ITEMS),
    unit="order_id",
    totals=daily_totals,
    present=_finalize_daily_revenue,
)


def product_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate ``revenue``, ``priced`` line count and total line count (``support``) by product.

    An order without lines counts as one unpriced line with a null product id.
    """
    return (
        orders.groupBy("order_id")
        .agg(count("*").alias("copies"))
        .join(items, "order_id", "left")
        .groupBy("product_id")
        .agg(
            money_or_zero(F.sum(line_amount() * col("copies"))).alias("revenue"),
            count(line_amount()).alias("priced"),
            count("*").alias("support"),
        )
    )


def product_sort_order() -> list[Column]:
    """Return the top products sort order. Null revenue sorts first so that it gets noticed."""
    return [desc_nulls_first("total_price"), asc("product_id"), asc("product_name")]


def _finalize_top_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    product_names = products.groupBy("product_id", "name").agg(
        count("*").alias("copies")
    )
    product_revenue = skew_left_join(totals, product_names, ["product_id"]).selectExpr(
        "product_id",
        "name AS product_name",
        "IF(priced > 0, revenue * coalesce(copies, 1), NULL) AS total_price",
    )
    return product_revenue.orderBy(*product_sort_order()).limit(TOP_PRODUCT_COUNT)


TOP_PRODUCTS = Mart(
    name="top_products",
    schema=build_schema(product_id=TEXT, product_name=TEXT, total_price=MONEY),
    facts=(ORDERS, ORDER_ITEMS),
    unit="order_id",
    totals=product_totals,
    present=_finalize_top_products,
    dimensions=(PRODUCTS,),
    window_days=RANKING_DAYS,
)


def cohort_members(customers: DataFrame) -> DataFrame:
    """Return distinct customer ids per signup month (``mois_inscription``), skipping null dates."""
    signup_month = month_key("signup_date").alias("mois_inscription")
    return (
        customers.dropna(subset="signup_date")
        .select("customer_id", signup_month)
        .distinct()
    )


def cohort_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers with orders (``buyers``) and all customers (``support``) by signup month."""
    buyers = orders.select("customer_id").distinct().withColumn("ordered", lit(True))
    return (
        cohort_members(customers)
        .join(buyers, "customer_id", "left")
        .groupBy("mois_inscription")
        .agg(count("ordered").alias("buyers"), count("*").alias("support"))
    )


def _finalize_cohorts(totals: DataFrame) -> DataFrame:
    return totals.filter("buyers > 0").select(
        "mois_inscription",
        col("support").alias("inscrits_depart"),
        col("buyers").alias("clients_actifs"),
        percent("buyers", "support").alias("taux_retention"),
    )


CUSTOMER_COHORTS = Mart(
    name="customer_cohorts",
    schema=build_schema(
        mois_inscription=TEXT,
        inscrits_depart=BIGINT,
        clients_actifs=BIGINT,
        taux_retention=DecimalType(4, 1),
    ),
    facts=(CUSTOMERS, ORDERS),
    unit="customer_id",
    totals=cohort_totals,
    present=_finalize_cohorts,
)

MARTS = (DAILY_REVENUE, TOP_PRODUCTS, CUSTOMER_COHORTS)
