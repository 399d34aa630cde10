"""Forecast daily revenue per category as a recent level multiplied by weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.dates import calendar_date
from tillhouse.functions.numbers import money_or_zero
from tillhouse.plans.sales.facts import sales_per_order_and_category
from tillhouse.session import materialize

# Lookback window, in days before the forecast starts, for estimating a category's level.
LEVEL_DAYS = 28


def category_daily_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``revenue`` per non-null category and day (``jour``), omitting days without sales."""
    sales = sales_per_order_and_category(
        orders, items, products, calendar_date("order_date").alias("jour")
    )
    categorized_sales = sales.dropna(subset="category")
    return categorized_sales.groupBy("category", "jour").agg(
        F.sum("revenue").alias("revenue")
    )


def forecast_revenue(
    daily_revenue: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` revenue for categories with sales before ``start``.

    Only days before ``start`` are used for training. Weekday seasonality is pooled across
    categories, which are too noisy individually. Level and seasonality both use medians, so they
    are robust to outlier orders.
    """
    daily_revenue = materialize(daily_revenue)
    is_training = col("jour") < lit(start)
    seasonality = _weekday_seasonality(daily_revenue.filter(is_training))

    date_range = sequence(
        lit(start - timedelta(LEVEL_DAYS)), lit(start + timedelta(horizon_days - 1))
    )
    categories = daily_revenue.filter(is_training).select("category").distinct()
    date_spine = (
        categories.withColumn("jour", explode(date_range))
        .join(daily_revenue, ["category", "jour"], "left")
        .withColumn("actual", money_or_zero("revenue"))
    )
    level = median(try_divide(col("actual").cast("double"), seasonality))
    levels = (
        date_spine.filter(is_training)
        .groupBy("category")
        .agg(zeroifnull(level).alias("level"))
    )
    return (
        date_spine.filter(~is_training)
        .join(levels, "category")
        .select(
            "category", "jour", (col("level") * seasonality).alias("forecast"), "actual"
        )
    )


def _weekday_seasonality(training_df: DataFrame) -> Column:
    """Return the median total daily revenue for the weekday of ``jour``, or 0 if it had no sales."""
    daily_totals = training_df.groupBy("jour").agg(F.sum("revenue").alias("revenue"))
    median_by_weekday = dict(
        daily_totals.groupBy(F.weekday("jour")).agg(median("revenue")).collect()
    )
    return lit([median_by_weekday.get(weekday, 0.0) for weekday in range(7)])[
        F.weekday("jour")
    ]
