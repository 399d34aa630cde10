"""Tests for versioned tables: read visibility and write atomicity."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error

from tests.helpers import bag, make_df
from tillhouse.schemas import BIGINT, DATE, TEXT, build_schema
from tillhouse.sources import folders
from tillhouse.sources.table import Table, build_changeset

SCHEMA = build_schema(id=TEXT, amount=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a [strange], {{odd}} name", SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "id, amount int", records)


def test_new_table_is_empty(table):
    assert table.read().schema == SCHEMA
    assert (table.read().count(), table.latest(), table.marks()) == (0, 0, {})


def test_patch_deletes_only_previously_written_rows(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.append(rows(("a", 5), ("c", 6)))
    table.patch(build_changeset(rows(("a", 0), (None, 0)).select("id"), rows(("a", 7))))
    table.append(rows((None, 8)))
    expected = bag([("a", 7), ("b", 3), ("c", 6), (None, 8)])
    assert bag(table.read()) == expected
    assert bag(table.find(rows(("a", 0)).select("id")).select("amount")) == {(7,): 1}
    assert bag(table.changes_after(2).drop("id")) == bag(
        [(1, "DELETE"), (2, "DELETE"), (4, "DELETE"), (5, "DELETE"), (7, "INSERT")]
    )


def test_patch_rewrites_only_partitions_with_deletes(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema(id=TEXT, day=DATE), ["id"], "day")
    records = [
        ("a", "2026-07-01"),
        ("b", "2026-08-01"),
        ("c", "2026-08-02"),
        ("d", "2026-09-01"),
    ]
    table.replace(make_df(spark, "id, day date", records))
    updates_df = make_df(spark, "id, day date", [("b", "2026-07-31")])
    table.patch(build_changeset(make_df(spark, "id", [("b",), ("d",)]), updates_df))

    superseded_paths = table.superseded()
    assert [path.split("/")[-2] for path in superseded_paths] == [
        "month=202608",
        "month=202609",
    ]
    for path in superseded_paths:
        shutil.rmtree(path.removeprefix("file:"))
    assert bag(table.read()) == bag([records[0], ("b", "2026-07-31"), records[2]])
    assert table.last_month() == datetime(2026, 8, 1)
    assert bag(table.read(since=datetime(2026, 8, 20))) == {records[2]: 1}


def test_reads_are_snapshot_isolated(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (bag(snapshot_df), bag(table.read())) == ({("a", 1): 1}, {("a", 2): 1})


def test_markers_and_reports_persist_until_table_is_replaced(table, rows):
    table.replace(rows(), {"load": 1}, notes=rows(("first", 1)))
    table.append(rows(), {"batch": -2}, notes=rows(("second", 2)))
    assert (table.marks(), table.report("notes", SCHEMA).count()) == (
        {"load": 1, "batch": -2},
        2,
    )

    table.replace(rows())
    assert (table.marks(), table.report("notes", SCHEMA).count()) == ({}, 0)


def test_write_is_atomic_on_partial_failure(table, rows):
    table.replace(rows(("a", 1)), {"batch": 1})
    failing_df = table.spark.range(1).select(
        raise_error("lost").cast("string").alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(rows(("b", 2)), {"batch": 2}, notes=failing_df)
    assert (bag(table.read()), table.marks()) == ({("a", 1): 1}, {"batch": 1})


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    for name in ("draft", "taken"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="another job"):
        folders.publish_dir(spark, f"{tmp_path}/draft", f"{tmp_path}/taken")
