"""Tests for change data capture (CDC) operators against expected row multisets."""

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import parse_json, to_json

from tests.helpers import CDC_METADATA_SCHEMA, bag, make_df
from tillhouse.operators import changes

COLUMNS = "id, value"
ROWS = st.tuples(st.sampled_from("ab"), st.sampled_from([None, "x", "X"]))
TABLES = st.lists(ROWS, max_size=8)
ACTIONS = st.sampled_from(["INSERT", "DELETE"])
CHANGE_LOGS = st.lists(st.tuples(ROWS, ACTIONS, st.integers(1, 3)), min_size=4)

few_examples = settings(max_examples=8, deadline=None, derandomize=True)


def make_change_log(spark, entries):
    rows = [
        (*row, action, False, day, f"2026-01-0{day}") for row, action, day in entries
    ]
    return make_df(spark, f"{COLUMNS}, {CDC_METADATA_SCHEMA}", rows)


@few_examples
@given(initial_rows=TABLES, entries=CHANGE_LOGS)
def test_table_as_of_applies_commits_up_to_timestamp(spark, initial_rows, entries):
    expected = Counter(initial_rows)
    for row, action, day in entries:
        if day <= 2:
            expected[row] += 1 if action == "INSERT" else -1
    history = make_df(spark, COLUMNS, initial_rows), make_change_log(spark, entries)
    assert bag(changes.table_as_of(*history, datetime(2026, 1, 2))) == +expected


@few_examples
@given(before=TABLES, after=TABLES)
def test_replaying_captured_changes_reproduces_target_snapshot(spark, before, after):
    before_df = make_df(spark, COLUMNS, before)
    changes_df = changes.capture_changes(
        before_df, make_df(spark, COLUMNS, after), ["id"]
    )
    assert bag(changes.table_as_of(before_df, changes_df)) == bag(after)


def test_table_as_of_is_correct_when_deletes_exceed_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr(changes, "USEFUL_KEYS", 1)
    retained, deleted = ("a", None), ("b", "x")
    log = make_change_log(
        spark, [(retained, "DELETE", 1), (deleted, "DELETE", 1), (deleted, "DELETE", 2)]
    )
    assert bag(
        changes.table_as_of(make_df(spark, COLUMNS, [retained, retained, deleted]), log)
    ) == {retained: 1}


def test_net_changes_collapses_successive_updates_to_one_delete_insert_pair(spark):
    entries = [
        (("a", "1"), "DELETE", 1),
        (("a", "2"), "INSERT", 1),
        (("a", "2"), "DELETE", 2),
        (("a", "3"), "INSERT", 2),
        (("b", None), "DELETE", 1),
        (("b", None), "INSERT", 3),
        *[(("c", "1"), "INSERT", 3)] * 2,
    ]
    assert bag(changes.net_changes(make_change_log(spark, entries), ["id"])) == {
        ("a", "1", "DELETE", True): 1,
        ("a", "3", "INSERT", True): 1,
        ("c", "1", "INSERT", False): 2,
    }


def test_validity_period_ends_when_last_duplicate_is_deleted(spark):
    row = ("a", None)
    log = make_change_log(
        spark, [(row, "DELETE", 1), (row, "DELETE", 2), (row, "INSERT", 3)]
    )
    assert bag(
        changes.build_validity_periods(make_df(spark, COLUMNS, [row, row]), log)
    ) == {
        (*row, None, "2026-01-02 00:00:00"): 1,
        (*row, "2026-01-03 00:00:00", None): 1,
    }


def test_variants_are_compared_by_value(spark):
    initial_df = make_df(spark, COLUMNS, [("a", '{"x": 1, "y": 2}'), ("a", "[1]")])
    log = make_change_log(spark, [(("a", '{"y":2,"x":1}'), "DELETE", 1)])
    parsed_dfs = (
        df.withColumn("value", parse_json("value")) for df in (initial_df, log)
    )
    assert bag(changes.table_as_of(*parsed_dfs).select(to_json("value"))) == {
        ("[1]",): 1
    }
