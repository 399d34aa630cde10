"""Streaming views are correct after every incremental run, regardless of batch arrival order."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import add_parquet_file, bag, run_sql
from tests.messy_shop import IncrementalExport
from tillhouse.sources.table import Table
from tillhouse.specs import load_spec
from tillhouse.streaming.views import carts, jobs

parametrize_views = pytest.mark.parametrize(
    ("job", "spec"),
    [
        (jobs.stream_traffic_windows, "traffic_windows"),
        (jobs.stream_unique_web_events, "first_arrivals"),
        (jobs.stream_user_visits, "user_visits"),
        (jobs.stream_abandoned_carts, "abandoned_carts"),
    ],
)


@parametrize_views
def test_late_batches_update_view(spark, tmp_path, warehouse_dir, job, spec):
    export = IncrementalExport(tmp_path / "export")
    for event_batch_ids, order_batch_ids in [
        ([12, 5], [1]),
        ([1, 10], []),
        ([2, 4], [2, 5, 10, 11, 12]),
    ]:
        export.log(event_batch_ids, ["web_event_changes"])
        export.log(order_batch_ids, ["order_changes"])
        actual_df = job(spark, export.folder, warehouse_dir)
        assert bag(actual_df) == bag(run_sql(export.folder, load_spec(spec))) != {}


@parametrize_views
def test_batch_replay_is_idempotent(
    spark, messy_dir, warehouse_dir, monkeypatch, job, spec
):
    original_patch = Table.patch

    def fail_after_writing(*args):
        original_patch(*args)
        raise RuntimeError("cluster lost")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patcher.setattr(Table, "patch", fail_after_writing)
        job(spark, messy_dir, warehouse_dir)
    assert bag(job(spark, messy_dir, warehouse_dir)) == bag(
        run_sql(messy_dir, load_spec(spec))
    )


def make_add_to_cart_event(event_time, batch_id):
    event = f"""{{"event_id": "E{batch_id}", "event_type": "add_to_cart", "user_id": "C1",
        "product_id": "P1", "timestamp": "2026-09-01 {event_time}"}}"""
    return event, "INSERT", False, batch_id, f"2026-09-0{batch_id}"


def test_late_event_merges_two_visits(spark, tmp_path, warehouse_dir):
    def count_events_per_visit():
        return bag(
            jobs.stream_user_visits(spark, str(tmp_path), warehouse_dir).select(
                "events"
            )
        )

    add_parquet_file(
        tmp_path,
        "web_event_changes",
        [make_add_to_cart_event("10:00", 1), make_add_to_cart_event("11:00", 1)],
    )
    assert count_events_per_visit() == {(1,): 2}
    add_parquet_file(
        tmp_path, "web_event_changes", [make_add_to_cart_event("10:30", 2)]
    )
    assert count_events_per_visit() == {(3,): 1}


def test_late_order_permanently_clears_abandoned_cart(spark, tmp_path, warehouse_dir):
    def count_abandoned_carts():
        return jobs.stream_abandoned_carts(spark, str(tmp_path), warehouse_dir).count()

    add_parquet_file(tmp_path, "order_changes", [])
    add_parquet_file(
        tmp_path, "web_event_changes", [make_add_to_cart_event("10:00", 1)]
    )
    assert count_abandoned_carts() == 1
    order_insert = (
        "O1",
        "C1",
        "2026-09-01 11:00",
        None,
        None,
        "INSERT",
        False,
        2,
        "2026-09-02",
    )
    add_parquet_file(tmp_path, "order_changes", [order_insert])
    assert count_abandoned_carts() == 0
    add_parquet_file(
        tmp_path, "web_event_changes", [make_add_to_cart_event("10:00", 3)]
    )
    assert count_abandoned_carts() == 0


def test_high_volume_user_loads_state_only_for_adjacent_hours(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    original_settle_carts = carts.settle_carts
    state_row_counts = []

    def record_state_size(state_df, activity_df):
        state_row_counts.append(state_df.count())
        return original_settle_carts(state_df, activity_df)

    monkeypatch.setattr(carts, "settle_carts", record_state_size)
    add_parquet_file(tmp_path, "order_changes", [])
    for event_times in ([f"{hour:02d}:00" for hour in range(24)], ["12:30"]):
        add_parquet_file(
            tmp_path,
            "web_event_changes",
            [make_add_to_cart_event(event_time, 1) for event_time in event_times],
        )
        jobs.stream_abandoned_carts(spark, str(tmp_path), warehouse_dir)
    assert state_row_counts == [0, 3]
