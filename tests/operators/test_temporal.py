"""Tests for temporal operators against brute-force pairwise comparison."""

from datetime import datetime, timedelta
from random import Random

from tests.helpers import bag, make_df, collect_rows
from tillhouse.operators.temporal import (
    as_of_join,
    flag_followed_within,
    assign_run_ids,
)

HOUR = timedelta(hours=1)


def make_keyed_timestamps(seed, count):
    """Generate ``(key, timestamp)`` rows, many exactly an hour apart or off by one microsecond."""
    choice = Random(seed).choice
    midnight = datetime(2026, 3, 8)
    offsets = [
        timedelta(minutes=20 * n, microseconds=micros)
        for n in range(60)
        for micros in (0, 1)
    ]
    return [
        (choice(["a", "a", "b", None]), midnight + choice(offsets))
        for _ in range(count)
    ]


def times_between(rows, key, start, end):
    return [ts for row_key, ts in rows if key and row_key == key and start <= ts <= end]


def test_flag_followed_within_uses_inclusive_bounds(shuffling_spark):
    events = make_keyed_timestamps(1, 300)
    follow_ups = make_keyed_timestamps(2, 30)
    left, right = (
        make_df(shuffling_spark, "key, at time", rows) for rows in (events, follow_ups)
    )
    expected = [
        (key, str(ts), bool(times_between(follow_ups, key, ts, ts + HOUR)))
        for key, ts in events
    ]
    assert bag(flag_followed_within(left, "at", right, "at", ["key"], HOUR)) == bag(
        expected
    )


def test_as_of_join_matches_latest_record_within_tolerance(shuffling_spark):
    rows = make_keyed_timestamps(3, 300)
    history = set(make_keyed_timestamps(4, 30))
    left = make_df(shuffling_spark, "key, at time", rows)
    right = make_df(shuffling_spark, "key, seen time", history)
    expected = [
        (
            key,
            str(ts),
            max(map(str, times_between(history, key, ts - HOUR, ts)), default=None),
        )
        for key, ts in rows
    ]
    assert bag(as_of_join(left, "at", right, "seen", "key", HOUR)) == bag(expected)


def test_assign_run_ids_measures_gap_from_latest_interval_end(spark):
    times = [
        ("00:00", "05:00"),
        ("01:00", "01:10"),
        ("06:00", "06:00"),
        ("07:01", "08:00"),
    ]
    intervals = [
        ("a", f"2026-01-01 {start}", f"2026-01-01 {end}") for start, end in times
    ]
    intervals = make_df(spark, "key, start time, end time", intervals)
    runs = assign_run_ids(intervals, "key", "start", "end", HOUR)
    assert collect_rows(runs.orderBy("start").select("run")) == [(0,), (0,), (0,), (1,)]
