"""Cohort retention and customers with no orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import percent
from tillhouse.operators.joins import anti_join
from tillhouse.plans.marts.definitions import cohort_members


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Count the distinct customers per signup month as ``inscrits_depart``."""
    members = cohort_members(customers)
    return members.groupBy("mois_inscription").agg(count("*").alias("inscrits_depart"))


def cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per cohort member and order month, expressed as ``months_since`` signup."""
    active_months = orders.select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    months_since_sql = (
        "int(months_between(month, date(mois_inscription))) AS months_since"
    )
    joined = cohort_members(customers).join(active_months, "customer_id")
    return joined.selectExpr("mois_inscription", "customer_id", months_since_sql)


def retention_by_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each cohort's monthly buyer count and retention rate, from its signup month on."""
    return (
        cohort_activity(customers, orders)
        .filter("months_since >= 0")
        .groupBy("mois_inscription", "months_since")
        .agg(count("*").alias("clients_actifs"))
        .join(cohort_sizes(customers), "mois_inscription")
        .select("mois_inscription", "months_since", "inscrits_depart", "clients_actifs")
        .withColumn("taux_retention", percent("clients_actifs", "inscrits_depart"))
    )


def never_ordered(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customer rows that have no matching order."""
    contacts = customers.select("customer_id", "email", "signup_date")
    return anti_join(contacts, orders, ["customer_id"])
