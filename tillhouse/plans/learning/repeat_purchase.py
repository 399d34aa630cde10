"""Predict repeat purchase probability with logistic regression."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, expr, lit, when

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.session import materialize

_DAY = timedelta(days=1)


def predict_reorder_probabilities(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each prior buyer's ``probability`` of ordering within ``horizon`` after ``cutoff``.

    ``reordered`` is the actual outcome. To avoid label leakage, the model is trained on the same
    task shifted one horizon earlier, whose labels were known by the cutoff.
    """
    training_df = materialize(_build_buyer_features(orders, cutoff - horizon, horizon))
    scoring_df = _build_buyer_features(orders, cutoff, horizon)

    total_count, positive_count = training_df.agg(
        count("*"), count_if("reordered")
    ).first()
    if positive_count in (0, total_count):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        probability = lit((positive_count + 1) / (total_count + 2))
    else:
        labelled_df = training_df.withColumn("label", col("reordered").cast("double"))
        scoring_df = (
            LogisticRegression(regParam=0.001, tol=1e-4)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    return scoring_df.select(
        "customer_id", probability.alias("probability"), "reordered"
    )


def _build_buyer_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each prior buyer's ``features`` as of ``cutoff`` and their ``reordered`` label."""
    age_days = (timestamp_ntz_literal(cutoff) - col("order_date")).cast(
        "bigint"
    ) / _DAY.total_seconds()
    is_before_cutoff = col("order_date") < timestamp_ntz_literal(cutoff)
    buyer_stats = (
        orders.filter(col("order_date") < timestamp_ntz_literal(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            F.min(when(is_before_cutoff, age_days)).alias("idle_days"),
            F.max(when(is_before_cutoff, age_days)).alias("tenure_days"),
            count_if(is_before_cutoff).alias("purchases"),
            bool_or(~is_before_cutoff).alias("reordered"),
        )
        .filter("purchases > 0")
    )
    log_active_order_rate = expr(
        f"ln(purchases / (tenure_days - idle_days + {horizon / _DAY}))"
    )
    log_orders_overdue = expr("log1p(idle_days * purchases / (tenure_days + 1))")
    features = array_to_vector(
        array("idle_days", log_active_order_rate, log_orders_overdue)
    )
    return buyer_stats.select("customer_id", features.alias("features"), "reordered")
