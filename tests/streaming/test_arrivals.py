"""New landing files are loaded exactly once and propagated to the marts. All data is synthetic."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    CUSTOMER_SCHEMA,
    make_arrow_table,
    bag,
    land_packed,
    collect_rows,
    run_sql,
    write_files,
)
from tillhouse.cli import sql
from tillhouse.functions.dates import utc_now
from tillhouse.plans.history.jobs import rebuild_dropped_orders
from tillhouse.plans.ingest import loading
from tillhouse.plans.ingest.jobs import ingest_all_feeds, load_orders
from tillhouse.plans.marts import refresh
from tillhouse.schemas import ORDER_ITEMS, ORDERS
from tillhouse.sources import landing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import load_spec
from tillhouse.streaming import jobs, running

MONDAY_FILES = {
    "orders/monday.csv": "id\nO1,C1,2026-09-07,paid,20\n",
    "order_items/monday.csv": "id\nO1,P1,2,10\nO2,P1,1,7\n",
}
TUESDAY_FILES = {
    "orders/tuesday.csv": "id\nO2,C1,2026-09-07,paid,7\nO3,C1,2026-09-08,paid,5\n",
    "orders/resent.csv": MONDAY_FILES["orders/monday.csv"],
    "orders/empty.csv": "",
    "order_items/broken.csv": "id\nO3,P1,many,5\n",
    "web_events/tuesday.jsonl": '{"event_id": "E1", "timestamp": "2026-09-08", "context": 1}\n',
}


@pytest.mark.parametrize("land", [write_files, land_packed])
def test_each_file_name_is_loaded_once(spark, tmp_path, warehouse_dir, land):
    for files in (MONDAY_FILES, TUESDAY_FILES, MONDAY_FILES):
        history_df = jobs.load_new_files(
            spark, land(tmp_path / "landing", files), warehouse_dir
        )
    assert sorted(collect_rows(history_df.drop("reason", "bad_records"))) == [
        ("order_items/broken.csv", 2, "rejected", 0),
        ("order_items/monday.csv", 1, "loaded", 2),
        ("orders/empty.csv", 2, "loaded", 0),
        ("orders/monday.csv", 1, "loaded", 1),
        ("orders/resent.csv", 2, "loaded", 1),
        ("orders/tuesday.csv", 2, "loaded", 2),
        ("web_events/tuesday.jsonl", 2, "loaded", 1),
    ]
    change_log_df = Warehouse(spark, warehouse_dir).change_log(ORDERS).read()
    assert bag(change_log_df.select("meta_action", "meta_isupdate", "batch_id")) == {
        ("INSERT", False, 1): 1,
        ("INSERT", False, 2): 3,
    }


def test_top_level_files_are_matched_to_feeds_by_name(spark, tmp_path, warehouse_dir):
    landing_dir = write_files(
        tmp_path / "in", {"orders.csv": "id\nO1", "ordersX.csv": "id\nX"}
    )
    load_orders(spark, landing_dir, warehouse_dir)
    write_files(landing_dir, {"orders_day2.csv": "id\nO2", "orders_old/a.csv": "id\nX"})
    jobs.load_new_files(spark, landing_dir, warehouse_dir)
    stored_df = Warehouse(spark, warehouse_dir).stored_rows(ORDERS)
    assert bag(stored_df.select("order_id")) == {("O1",): 1, ("O2",): 1}


def test_partially_loaded_batch_completes_on_retry(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    landing_dir = write_files(tmp_path / "landing", MONDAY_FILES)
    original_load_more = loading.load_more

    def fail_on_order_items(delivery, warehouse, feed, *args):
        if feed is ORDER_ITEMS:
            raise RuntimeError("cluster lost")
        original_load_more(delivery, warehouse, feed, *args)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patcher.setattr(loading, "load_more", fail_on_order_items)
        jobs.load_new_files(spark, landing_dir, warehouse_dir)
    jobs.load_new_files(spark, landing_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert [warehouse.stored_rows(feed).count() for feed in (ORDERS, ORDER_ITEMS)] == [
        1,
        2,
    ]


def test_later_batch_updates_marts(spark, tmp_path, warehouse_dir):
    def refresh_daily_revenue():
        mart_df = jobs.landing_to_marts(
            spark, warehouse_dir, warehouse_dir, landing_dir=landing_dir
        )
        return collect_rows(mart_df)

    landing_dir = write_files(tmp_path / "landing", MONDAY_FILES)
    ingest_all_feeds(spark, landing_dir, warehouse_dir)
    assert refresh_daily_revenue() == [("2026-09-07", "20.00", 1)]

    write_files(landing_dir, TUESDAY_FILES)
    for _ in range(2):
        assert refresh_daily_revenue() == [
            ("2026-09-07", "27.00", 2),
            ("2026-09-08", None, 1),
        ]
    summary_sql = """SELECT (SELECT event_id FROM stg_web_events), (SELECT count(*) FROM top_products),
        (SELECT reason FROM load_history WHERE status = 'rejected')"""
    assert sql(spark, warehouse_dir, summary_sql).first() == (
        "E1",
        2,
        "unreadable quantity",
    )


def test_rebuilt_table_does_not_reload_processed_files(spark, tmp_path, warehouse_dir):
    landing_dir = write_files(tmp_path / "landing", MONDAY_FILES)
    jobs.load_new_files(spark, landing_dir, warehouse_dir)
    shutil.rmtree(f"{warehouse_dir}/raw/orders")
    rebuild_dropped_orders(spark, warehouse_dir, warehouse_dir)
    jobs.load_new_files(spark, landing_dir, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).stored_rows(ORDERS).count() == 1


def test_staging_rebuild_preserves_exported_initial_load(
    spark, messy_dir, warehouse_dir
):
    jobs.stream_merge_orders(spark, messy_dir, warehouse_dir)
    mart_df = jobs.landing_to_marts(spark, messy_dir, warehouse_dir)
    assert bag(mart_df) == bag(
        run_sql(messy_dir, load_spec("daily_revenue_after_delivery"))
    )


def test_single_run_can_process_all_feeds(spark, messy_dir, warehouse_dir):
    mart_df = jobs.landing_to_marts(spark, messy_dir, warehouse_dir, all_feeds=True)
    assert bag(mart_df) == bag(
        run_sql(messy_dir, load_spec("daily_revenue_after_delivery"))
    )
    state_sql = load_spec("state_with_new_customers_and_products")
    expected_sql = (
        f"SELECT customer_id, email FROM ({state_sql}) WHERE section = 'customers'"
    )
    staged_df = sql(
        spark, warehouse_dir, "SELECT customer_id, email FROM stg_customers"
    )
    assert bag(staged_df) == bag(run_sql(messy_dir, expected_sql))


def test_chunked_load_commits_as_single_batch_after_crash(
    spark, tmp_path, empty_dir, warehouse_dir, monkeypatch
):
    item_files = {f"order_items/{n}.csv": "id\nO1,P1,1,10\n" for n in range(3)}
    landing_dir = write_files(
        tmp_path / "in",
        {"orders/a.csv": MONDAY_FILES["orders/monday.csv"], **item_files},
    )
    original_accepted = loading._accepted
    feeds_read = []

    def fail_on_second_items_chunk(chunk, feed, *args):
        feeds_read.append(feed)
        if feed is ORDER_ITEMS and feeds_read.count(feed) == 2:
            raise RuntimeError("cluster lost")
        return original_accepted(chunk, feed, *args)

    monkeypatch.setattr(landing, "FILES_PER_READ", 1)
    monkeypatch.setattr(loading, "_accepted", fail_on_second_items_chunk)
    with pytest.raises(StreamingQueryException, match="lost"):
        jobs.landing_to_marts(spark, empty_dir, warehouse_dir, landing_dir=landing_dir)
    assert Warehouse(spark, warehouse_dir).change_log(ORDER_ITEMS).read().isEmpty()
    mart_df = jobs.landing_to_marts(
        spark, empty_dir, warehouse_dir, landing_dir=landing_dir
    )
    assert collect_rows(mart_df) == [("2026-09-07", "30.00", 1)]


def test_scheduled_run_uses_wall_clock_time(
    spark, tmp_path, empty_dir, warehouse_dir, monkeypatch
):
    now = utc_now()
    monkeypatch.setattr(running, "NOW", now - timedelta(days=30))
    # Stop each run once it has caught up, simulating an interruption.
    monkeypatch.setattr(
        jobs, "run_streams", lambda streams, _=None: running.run_streams(streams)
    )
    for order_id in ("O1", "O2"):
        landing_dir = write_files(
            tmp_path / "in", {f"orders/{order_id}.csv": f"id\n{order_id},C1,{now}"}
        )
        mart_df = jobs.landing_to_marts(
            spark, empty_dir, warehouse_dir, every="1 hour", landing_dir=landing_dir
        )
    assert collect_rows(mart_df) == [(str(now.date()), None, 2)]
    change_log_df = Warehouse(spark, warehouse_dir).change_log(ORDERS).read()
    first, second = change_log_df.orderBy("batch_id").collect()
    assert now < first.commit_ts < second.commit_ts


def test_order_joins_to_late_arriving_customer(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    def refresh_state():
        state_df = jobs.append_customers_and_products(
            spark, warehouse_dir, warehouse_dir, landing_dir=landing_dir
        )
        return bag(
            [
                tuple(value for value in row if value is not None)
                for row in collect_rows(state_df)
            ]
        )

    monkeypatch.setattr(refresh, "FULL_REFRESH_SHARE", 100)
    landing_dir = write_files(tmp_path / "in", MONDAY_FILES)
    ingest_all_feeds(spark, landing_dir, warehouse_dir)
    assert refresh_state() == {("top_products", "P1", "20.00"): 1}

    customer_table = make_arrow_table(
        CUSTOMER_SCHEMA, [("C1", None, " A@shop.example", "Ana", "Roy", "2026-01-10")]
    )
    pq.write_table(customer_table, f"{landing_dir}/customers_tuesday.parquet")
    write_files(
        landing_dir,
        {"products/new.json": '{"product_id": "P1", "name": "Mouse"}', **TUESDAY_FILES},
    )
    for _ in range(2):
        assert refresh_state() == {
            ("customers", "C1", "a@shop.example"): 1,
            ("products", "P1", "Mouse"): 1,
            ("top_products", "P1", "Mouse", "20.00"): 1,
            ("customer_cohorts", "2026-01", 1, 1, "100.0"): 1,
            ("latest_orders", "2026-09-07 00:00:00", "PAID", "20.00", "Ana Roy"): 1,
        }
