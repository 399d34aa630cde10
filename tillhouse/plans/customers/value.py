"""Recency, frequency and monetary value (RFM) scoring of buyers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_diff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import calendar_date
from tillhouse.functions.numbers import money_or_zero
from tillhouse.operators.ordering import add_running_totals
from tillhouse.schemas import MONEY
from tillhouse.session import materialize

NUM_SCORE_BANDS = 5

# The metric that each score ranks buyers by; higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "spend_score": "spend",
}


def buyer_profiles(orders: DataFrame, now: datetime) -> DataFrame:
    """Return each buyer's days since last order, distinct order count and total spend."""
    return orders.groupBy("customer_id").agg(
        date_diff(lit(now.date()), F.max(calendar_date("order_date"))).alias(
            "recency_days"
        ),
        count_distinct("order_id").alias("orders"),
        money_or_zero(F.sum("total_amount")).alias("spend"),
    )


def add_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add three scores from 1 to 5, each 1 plus the number of full quintiles below the buyer.

    Ties get equal scores. The four exact quintile boundaries of each score are computed first,
    which avoids sorting the buyers or joining them on skewed metric values.
    """
    profiles = materialize(profiles)
    metrics = {
        name: expr(metric_sql).cast(MONEY) for name, metric_sql in _RFM_METRICS.items()
    }
    boundaries = _quintile_boundaries(profiles, metrics).collect()
    scores = {name: lit(1) for name in metrics}
    for name, threshold, num_bands in boundaries:
        scores[name] += when(metrics[name] > threshold, num_bands).otherwise(0)
    return profiles.withColumns(scores)


def _quintile_boundaries(profiles: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return the quintile upper bounds, at most five rows per ``score``.

    ``merit`` is the boundary value and ``bands`` is the number of quintiles that end at it.
    """
    entries = (
        struct(lit(name).alias("score"), metric.alias("merit"))
        for name, metric in metrics.items()
    )
    histogram = (
        profiles.select(inline(array(*entries))).groupBy("score", "merit").count()
    )
    # Every score covers all buyers, so each spans exactly five bands of the combined running total.
    band_template = f"div(({{}}) * {NUM_SCORE_BANDS * len(metrics)}, reached_overall)"
    bands_sql = f"int({band_template.format('reached')} - {band_template.format('reached - count')}) AS bands"
    running_totals = add_running_totals(
        histogram, ["score", "merit"], reached=col("count")
    )
    return running_totals.selectExpr("score", "merit", bands_sql).filter("bands > 0")
