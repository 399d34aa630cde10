"""Web analytics jobs built on the staged events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.plans.staging.tables import staged, read_staged_feeds
from tillhouse.plans.web import journeys, sessions
from tillhouse.schemas import ORDER_ITEMS, ORDERS, WEB_EVENTS


def web_session_summary(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarise the events into one row per browsing session."""
    return sessions.session_summaries(staged(spark, data_dir, WEB_EVENTS, now))


def conversion_funnel(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the sessions that go from product view to cart, checkout and purchase, in that order.

    Sessions are grouped by the date of their first event and their minimum ``device`` value.
    """
    return sessions.session_funnel(staged(spark, data_dir, WEB_EVENTS, now))


def approx_daily_visitors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate distinct sessions and signed-in users per day, and users over the trailing week."""
    return sessions.daily_visitors(staged(spark, data_dir, WEB_EVENTS, now))


def order_attribution(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 7
) -> DataFrame:
    """Attribute each order to its customer's last referrer within a lookback window of ``days``."""
    orders, events = read_staged_feeds(spark, data_dir, (ORDERS, WEB_EVENTS), now)
    return journeys.last_touch_attribution(orders, events, timedelta(days=days))


def product_view_conversion(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 7
) -> DataFrame:
    """Measure how many signed-in viewers of each product ordered it within ``days`` of a view."""
    tables = read_staged_feeds(spark, data_dir, (WEB_EVENTS, ORDERS, ORDER_ITEMS), now)
    return journeys.view_conversion(*tables, timedelta(days=days))


def product_browse_rank(
    spark: SparkSession, data_dir: str, now: datetime = NOW, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank over the transitions between product pages."""
    return journeys.product_page_rank(
        staged(spark, data_dir, WEB_EVENTS, now), iterations
    )
