"""Identity resolution for accounts that probably belong to one person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.session import materialize


def resolve_identities(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each account with its group's id (the smallest customer id) and size.

    Accounts are linked by a shared email or session. Each is linked to the smallest customer id
    with the same identifier, so a placeholder email used by millions adds one edge per account.
    """
    emails = customers.filter("email != ''").selectExpr(
        "customer_id", "'email:' || email AS clue"
    )
    sessions = events.selectExpr(
        "user_id AS customer_id", "'session:' || session_id AS clue"
    )
    sessions = semi_join(sessions.dropna().distinct(), customers, ["customer_id"])
    identifiers = materialize(emails.unionByName(sessions))
    shared_identifiers = (
        identifiers.groupBy("clue")
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("largest"),
        )
        .filter("smallest != largest")
    )
    components = connected_components(
        lookup(identifiers, shared_identifiers, ["clue"]).select(
            "customer_id", "smallest"
        )
    )

    components = components.toDF("customer_id", "group_id")
    non_root_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return lookup(accounts, non_root_counts, ["group_id"], "left").selectExpr(
        "customer_id", "group_id", "1 + coalesce(others, 0) AS group_size"
    )
