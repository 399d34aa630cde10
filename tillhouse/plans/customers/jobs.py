"""Jobs that report on customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.plans.customers import identity, retention, value
from tillhouse.plans.staging.tables import staged, read_staged_feeds
from tillhouse.schemas import CUSTOMERS, ORDERS, WEB_EVENTS


def cohort_retention_by_month(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Extend the cohort mart with the share of each cohort ordering in each month since signup."""
    return retention.retention_by_month(
        *read_staged_feeds(spark, data_dir, (CUSTOMERS, ORDERS), now)
    )


def customers_without_orders(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List the registered customers who never ordered (the cohort mart's inactive customers)."""
    return retention.never_ordered(
        *read_staged_feeds(spark, data_dir, (CUSTOMERS, ORDERS), now)
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.add_rfm_scores(
        value.buyer_profiles(staged(spark, data_dir, ORDERS, now), now)
    )


def customer_identity_groups(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Group the accounts that are linked, directly or transitively, by an email or a session."""
    return identity.resolve_identities(
        *read_staged_feeds(spark, data_dir, (CUSTOMERS, WEB_EVENTS), now)
    )
