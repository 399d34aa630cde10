"""Jobs that train models on orders. By default, the most recent weeks are held out for testing."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import (
    FORECAST_START,
    NOW,
    RECOMMENDATION_CUTOFF,
    REORDER_CUTOFF,
)
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.plans.customers.value import buyer_profiles
from tillhouse.plans.learning.forecast import category_daily_revenue, forecast_revenue
from tillhouse.plans.learning.recommendations import recommend_products
from tillhouse.plans.learning.repeat_purchase import predict_reorder_probabilities
from tillhouse.plans.learning.segments import segment_buyers
from tillhouse.plans.staging.tables import staged, read_staged_feeds
from tillhouse.schemas import ORDER_ITEMS, ORDERS, PRODUCTS


def customer_segments(
    spark: SparkSession, data_dir: str, now: datetime = NOW, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        buyer_profiles(staged(spark, data_dir, ORDERS, now), now), segments
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    cutoff: datetime = REORDER_CUTOFF,
    days: int = 60,
) -> DataFrame:
    """Predict each buyer's reorder probability within ``days`` after ``cutoff``, for retention."""
    orders = staged(spark, data_dir, ORDERS, now)
    return predict_reorder_probabilities(orders, cutoff, timedelta(days=days))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    cutoff: datetime = RECOMMENDATION_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on orders before ``cutoff``."""
    orders, items = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS), now)
    return recommend_products(
        orders.filter(col("order_date") < timestamp_ntz_literal(cutoff)), items, count
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    start: date = FORECAST_START,
    days: int = 14,
) -> DataFrame:
    """Forecast daily revenue per category from ``start``, with actuals for comparison."""
    tables = read_staged_feeds(spark, data_dir, (ORDERS, ORDER_ITEMS, PRODUCTS), now)
    return forecast_revenue(category_daily_revenue(*tables), start, days)
