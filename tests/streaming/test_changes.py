"""Staging tables and marts converge regardless of change log batching, restarts or replays."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import add_parquet_file, bag, run_sql
from tests.messy_shop import IncrementalExport
from tillhouse.defaults import NOW
from tillhouse.plans.marts import refresh
from tillhouse.plans.staging import applying
from tillhouse.plans.staging.jobs import stage_orders
from tillhouse.schemas import ORDER_ITEMS, ORDERS, TRACKED_FEEDS, WEB_EVENTS
from tillhouse.sources.export import ExportSource
from tillhouse.sources.warehouse import BATCH_MARKER, Warehouse
from tillhouse.specs import load_spec
from tillhouse.streaming import changes, jobs


@pytest.fixture
def deliveries(tmp_path):
    return IncrementalExport(tmp_path / "export")


def assert_tables_up_to_date(warehouse, data_dir, marts=()):
    actual_by_spec = {
        "merged_orders": warehouse.staging(ORDERS).read(),
        "merged_order_items": warehouse.staging(ORDER_ITEMS).read(),
        "appended_web_events": warehouse.staging(WEB_EVENTS).read(),
        "order_conflicts": applying.conflicts(warehouse, ORDERS),
        "staging_run_log": applying.build_run_log(warehouse, TRACKED_FEEDS),
        **{
            f"refreshed_{mart.name}": refresh.mart_table(warehouse, mart).read()
            for mart in marts
        },
    }
    for spec, df in actual_by_spec.items():
        assert bag(df) == bag(run_sql(data_dir, load_spec(spec))), spec


def test_large_backlog_is_merged_in_multiple_commits(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(applying, "BATCHES_PER_MERGE", 4)
    merged_df = jobs.stream_merge_orders(spark, messy_dir, warehouse_dir)
    assert bag(merged_df) == bag(run_sql(messy_dir, load_spec("merged_orders")))
    assert Warehouse(spark, warehouse_dir).staging(ORDERS).latest() == 3


def test_run_resumes_after_failure_between_steps(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    original_apply_batches = changes.apply_batches

    def fail_on_order_items(source, warehouse, feed, *args):
        if feed is ORDER_ITEMS:
            raise RuntimeError("cluster lost")
        original_apply_batches(source, warehouse, feed, *args)

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(changes, "apply_batches", fail_on_order_items)
        jobs.scheduled_staging_run(spark, messy_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert BATCH_MARKER in warehouse.staging(ORDERS).marks()
    assert BATCH_MARKER not in warehouse.staging(ORDER_ITEMS).marks()

    for _ in range(2):
        jobs.scheduled_staging_run(spark, messy_dir, warehouse_dir)
    assert_tables_up_to_date(warehouse, messy_dir)
    assert [warehouse.staging(feed).latest() for feed in TRACKED_FEEDS] == [2, 2, 2]


def test_order_items_are_not_committed_before_orders(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    original_apply_batches = changes.apply_batches

    def fail_on_orders(source, warehouse, feed, *args):
        if feed is ORDERS:
            raise RuntimeError("cluster lost")
        original_apply_batches(source, warehouse, feed, *args)

    monkeypatch.setattr(changes, "apply_batches", fail_on_orders)
    with pytest.raises(StreamingQueryException, match="lost"):
        jobs.refresh_daily_revenue(spark, messy_dir, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).staging(ORDER_ITEMS).latest() == 1


def test_each_late_partial_batch_is_applied_in_single_commit(
    spark, deliveries, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    first_part = slice(0, 30)
    second_part = slice(30, None)
    partial_batches = [
        ([2], first_part),
        ([5, 10], first_part),
        ([2], second_part),
        ([5, 10], second_part),
    ]
    for num_runs, (batch_ids, part) in enumerate(partial_batches, start=1):
        deliveries.log(batch_ids, part=part)
        jobs.scheduled_staging_run(spark, deliveries.folder, warehouse_dir)
        assert_tables_up_to_date(warehouse, deliveries.folder)
        for table in map(warehouse.staging, TRACKED_FEEDS):
            assert table.replaced_in() == 1 and table.latest() <= 1 + num_runs


def test_multi_file_batch_waits_for_commit_marker(spark, deliveries, warehouse_dir):
    commits_dir = Path(deliveries.folder, "order_changes.commits")
    commits_dir.mkdir()
    table = Warehouse(spark, warehouse_dir).staging(ORDERS)
    for part in (slice(0, 30), slice(30, None)):
        deliveries.log([1], part=part)
        jobs.stream_merge_orders(spark, deliveries.folder, warehouse_dir)
        assert table.latest() == 1

    (commits_dir / "1").touch()
    merged_df = jobs.stream_merge_orders(spark, deliveries.folder, warehouse_dir)
    assert bag(merged_df) == bag(run_sql(deliveries.folder, load_spec("merged_orders")))
    assert table.latest() == 2


def test_only_change_log_rows_are_staged_without_backfill(spark, deliveries):
    order_insert = (
        "O1",
        "C1",
        "2026-09-01",
        "paid",
        None,
        "INSERT",
        False,
        1,
        "2026-09-02",
    )
    add_parquet_file(deliveries.folder, "order_changes", [order_insert])
    row_counts = dict(
        jobs.refresh_warehouse(spark, deliveries.folder, backfill=False).collect()
    )
    assert (
        row_counts["stg_orders"],
        row_counts["stg_order_items"],
        row_counts["daily_revenue"],
    ) == (1, 0, 1)
    assert row_counts["stg_customers"] > 0


@pytest.mark.parametrize("marked", [False, True])
def test_scheduled_stream_processes_batches_on_arrival(
    spark, deliveries, warehouse_dir, marked
):
    commits_dir = Path(deliveries.folder, "order_changes.commits")
    if marked:
        commits_dir.mkdir()
        deliveries.log([1, 2])
    stage_orders(spark, deliveries.folder, warehouse_dir)
    source = ExportSource(spark, deliveries.folder)
    warehouse = Warehouse(spark, warehouse_dir)
    (stream,) = changes.build_staging_streams(source, warehouse, [ORDERS], [], NOW)
    query = stream.start(every="1 second")
    deadline = time.monotonic() + 120
    try:
        for batch_id in (1, 2):
            if marked:
                (commits_dir / str(batch_id)).touch()
            else:
                deliveries.log([batch_id])
            while warehouse.staging(ORDERS).marks().get(BATCH_MARKER) != batch_id:
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    expected = run_sql(deliveries.folder, load_spec("merged_orders"))
    assert bag(warehouse.staging(ORDERS).read()) == bag(expected)
