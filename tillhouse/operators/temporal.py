"""Temporal joins that avoid a Cartesian product within each key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.dates import interval_literal, time_bucket
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_previous_value
from tillhouse.session import materialize


def in_time_range(
    time_col: str, reference: DataFrame, reference_time_col: str, horizon: timedelta
) -> Column:
    """Check if ``time_col`` is between the first ``reference`` time and ``horizon`` after the last.

    Times outside this range cannot follow a reference row within the horizon.
    """
    min_time, max_time = (
        reference.agg(agg_func(reference_time_col)).scalar()
        for agg_func in (F.min, F.max)
    )
    return (
        col(time_col)
        .between(min_time, max_time + interval_literal(horizon))
        .eqNullSafe(True)
    )


def flag_followed_within(
    start_events: DataFrame,
    start_time_col: str,
    follow_ups: DataFrame,
    follow_up_time_col: str,
    keys: Sequence[str],
    horizon: timedelta,
) -> DataFrame:
    """Add ``followed``: whether a follow-up with the same key is 0 to ``horizon`` after the row.

    Time is split into buckets of length ``horizon``. A start event is followed if and only if the
    last follow-up in its bucket is not before it, or the first one in the next bucket is within the
    horizon. Follow-ups thus reduce to two timestamps per key and bucket, and each start event joins
    to a single row.
    """
    follow_up_time = col(follow_up_time_col)
    bucket = time_bucket(follow_up_time_col, horizon)
    bounds = (
        follow_ups.select(
            *keys,
            follow_up_time,
            posexplode(array(bucket, bucket - 1)).alias("ahead", "bucket")
        )
        .groupBy(*keys, "bucket")
        .agg(
            F.max(when(col("ahead") == 0, follow_up_time)).alias("last_here"),
            F.min(when(col("ahead") == 1, follow_up_time)).alias("first_ahead"),
        )
    )
    start_time = col(start_time_col)
    is_followed = (col("last_here") >= start_time) | (
        col("first_ahead") <= start_time + interval_literal(horizon)
    )
    bucketed = start_events.withColumn("bucket", time_bucket(start_time_col, horizon))
    return lookup(bucketed, bounds, [*keys, "bucket"], "left").select(
        *start_events.columns, coalesce(is_followed, lit(False)).alias("followed")
    )


def as_of_join(
    df: DataFrame,
    time_col: str,
    history: DataFrame,
    history_time_col: str,
    key: str,
    horizon: timedelta,
) -> DataFrame:
    """Join each row to the latest ``history`` entry for its key that is 0 to ``horizon`` old.

    The added columns are null for unmatched rows. ``history`` must be unique per key and time.
    History entries and the distinct lookup times are unioned into one timeline, and the entries
    are forward-filled along it.
    """
    history = materialize(history)
    value_cols = [name for name in history.columns if name != key]
    entries = history.select(
        key, col(history_time_col).alias(time_col), struct(*value_cols).alias("entry")
    )
    in_range = in_time_range(time_col, history, history_time_col, horizon)
    lookup_keys = df.filter(in_range).select(key, time_col).dropna().distinct()
    timeline = entries.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "asks", isnull("entry")
    )
    within_horizon = col("latest")[history_time_col] + interval_literal(horizon) >= col(
        time_col
    )
    matches = (
        add_previous_value(timeline, key, [time_col, "asks"], "entry", "latest")
        .filter(col("asks") & within_horizon)
        .select(key, time_col, "latest.*")
    )
    joined = lookup(df.filter(in_range), matches, [key, time_col], "left")
    return joined.unionByName(df.filter(~in_range), allowMissingColumns=True)


def assign_run_ids(
    intervals: DataFrame, key: str, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add a ``run`` id shared by a key's intervals that overlap or are at most ``max_gap`` apart.

    All intervals for a key go to one task. Callers first merge them per :func:`time_bucket` of
    length ``max_gap``, which preserves the runs and bounds the interval count by the time range
    rather than the data volume.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col(start_col) > previous_max_end + interval_literal(max_gap)
        )
        .withColumn("run", count_if("after_pause").over(window))
        .drop("after_pause")
    )
