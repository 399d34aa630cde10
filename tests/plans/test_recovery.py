"""Tests for deletes, restores and rollbacks, and the change log records they produce."""

import shutil
from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    ORDER_SCHEMA,
    add_parquet_file,
    bag,
    make_df,
    collect_rows,
    write_export,
)
from tillhouse.plans.history import jobs
from tillhouse.plans.marts.jobs import dashboard_revenue_last_days
from tillhouse.schemas import MUTABLE_FEEDS, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.jobs import (
    recover_warehouse,
    repair_staging,
    stream_merge_orders,
)

NOW = datetime(2026, 9, 15)


def order(order_id, amount="10.00"):
    return order_id, "C1", "2026-09-01 00:00:00", "PAID", amount


INITIAL_LOAD = [order("O1"), order("O1"), order("O2"), order("O3")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write an export that deletes O3 5 days ago, then deletes O1 and upserts O2 and O4 20s ago."""
    recent_commit = (2, "2026-09-14 23:59:40")
    changes = [
        (*order("O3"), "DELETE", False, 1, "2026-09-10 00:00:00"),
        *[(*order("O1"), "DELETE", False, *recent_commit)] * 2,
        (*order("O2"), "DELETE", True, *recent_commit),
        (*order("O2", "20.00"), "INSERT", True, *recent_commit),
        (*order("O4"), "INSERT", False, *recent_commit),
    ]
    return write_export(
        tmp_path_factory.mktemp("export"),
        raw_orders=INITIAL_LOAD,
        order_changes=changes,
    )


def logged(spark, warehouse_dir):
    change_log_df = Warehouse(spark, warehouse_dir).change_log(ORDERS).read()
    return bag(change_log_df.select("order_id", "meta_action", "meta_isupdate"))


def test_restore_preserves_later_changes_and_is_idempotent(
    spark, data_dir, warehouse_dir
):
    expected = [order("O1"), order("O1"), order("O2", "20.00"), order("O4")]
    for restored_ids in (["O1"], []):
        result_df = jobs.restore_deleted_orders(spark, data_dir, warehouse_dir)
        assert bag(result_df) == bag(
            [(*row, row[0] in restored_ids) for row in expected]
        )
    assert logged(spark, warehouse_dir) == {("O1", "INSERT", False): 2}


def test_rollback_reverts_all_change_types_and_is_idempotent(
    spark, data_dir, warehouse_dir
):
    for _ in range(2):
        result_df = jobs.roll_back_orders(
            spark, data_dir, warehouse_dir, seconds_ago=60
        )
        assert bag(result_df) == bag(INITIAL_LOAD[:3])
    assert logged(spark, warehouse_dir) == {
        ("O1", "INSERT", False): 2,
        ("O2", "DELETE", True): 1,
        ("O2", "INSERT", True): 1,
        ("O4", "DELETE", False): 1,
    }


def test_delete_reads_keys_from_path(spark, data_dir, tmp_path):
    make_df(spark, "order_id", [("O3",), ("O9",), (None,)]).write.parquet(
        f"{tmp_path}/ids"
    )
    remaining_df = jobs.delete_orders_by_key(
        spark, data_dir, keys_path=f"{tmp_path}/ids"
    )
    assert bag(remaining_df) == bag(INITIAL_LOAD[:3])


def test_delete_and_restore_propagate_to_staging(spark, data_dir, warehouse_dir):
    remaining_df = jobs.delete_orders_by_key(spark, data_dir, warehouse_dir, count=1)
    assert bag(remaining_df) == bag(INITIAL_LOAD[2:])
    assert logged(spark, warehouse_dir) == {("O1", "DELETE", False): 2}
    assert bag(stream_merge_orders(spark, warehouse_dir, warehouse_dir)) == bag(
        remaining_df
    )

    later = NOW + timedelta(seconds=30)
    assert collect_rows(jobs.row_count_as_of(spark, warehouse_dir, later)) == [(4,)]
    jobs.restore_deleted_orders(spark, warehouse_dir, warehouse_dir, later)
    assert bag(stream_merge_orders(spark, warehouse_dir, warehouse_dir)) == bag(
        INITIAL_LOAD
    )
    assert bag(jobs.orders_as_of(spark, warehouse_dir, later, seconds_ago=10)) == bag(
        remaining_df
    )


def test_rebuilding_dropped_table_preserves_history(spark, data_dir, warehouse_dir):
    jobs.delete_orders_by_key(spark, data_dir, warehouse_dir, count=1)
    shutil.rmtree(f"{warehouse_dir}/raw")
    with pytest.raises(FileNotFoundError, match="dropped"):
        Warehouse(spark, warehouse_dir).stored_rows(ORDERS)

    rebuilt_df = jobs.rebuild_dropped_orders(spark, warehouse_dir, warehouse_dir)
    assert bag(rebuilt_df) == bag(INITIAL_LOAD[2:])
    assert bag(jobs.orders_as_of(spark, warehouse_dir)) == bag(INITIAL_LOAD)
    restored_df = jobs.restore_deleted_orders(spark, warehouse_dir, warehouse_dir)
    assert bag(restored_df.drop("restored")) == bag(INITIAL_LOAD)

    shutil.rmtree(f"{warehouse_dir}/history")
    with pytest.raises(FileNotFoundError, match="no history"):
        jobs.rebuild_dropped_orders(spark, warehouse_dir, warehouse_dir)


def test_each_cdc_run_writes_a_batch_consumed_by_staging(
    spark, data_dir, warehouse_dir, tmp_path
):
    extracts = [[*INITIAL_LOAD, order("O4")], [order("O2", "5.00"), order("O4")]]
    for index, rows in enumerate(extracts):
        path = f"{tmp_path}/extract{index}"
        make_df(spark, ORDER_SCHEMA, rows).write.parquet(path)
        jobs.capture_order_changes(spark, data_dir, warehouse_dir, extract_path=path)
    change_log_df = Warehouse(spark, warehouse_dir).change_log(ORDERS).read()
    assert bag(change_log_df.select("batch_id")) == {(1,): 1, (2,): 5}
    assert bag(stream_merge_orders(spark, warehouse_dir, warehouse_dir)) == bag(
        extracts[-1]
    )


def versions(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    layers = (warehouse.history, warehouse.staging)
    return [layer(feed).latest() for layer in layers for feed in MUTABLE_FEEDS]


def test_recovery_restores_revenue_and_is_idempotent(spark, tmp_path, warehouse_dir):
    items = [("O1", "P1", 1, "7.00"), ("O2", "P1", 1, "3.00"), ("O2", None, 1, "1.00")]
    delete_metadata = ("DELETE", False, 1, "2026-09-14 23:59:30")
    export_dir = write_export(
        tmp_path / "export",
        raw_orders=INITIAL_LOAD,
        raw_order_items=items,
        order_changes=[(*order("O1"), *delete_metadata)] * 2,
        order_item_changes=[
            (*items[0], *delete_metadata),
            (*items[2], *delete_metadata),
        ],
    )
    for recovered in (("14.00", 1), ("0.00", 0)):
        result_df = recover_warehouse(spark, export_dir, warehouse_dir)
        assert collect_rows(result_df) == [("2026-09-01", "17.00", 3, *recovered)]
        assert versions(spark, warehouse_dir) == [2, 2, 3, 3]
    stored_dfs = map(Warehouse(spark, warehouse_dir).stored_rows, MUTABLE_FEEDS)
    assert list(map(bag, stored_dfs)) == [bag(INITIAL_LOAD), bag(items)]


def test_staging_merges_new_changes_after_repair(spark, tmp_path, warehouse_dir):
    item = ("O2", "P1", 2, "3.00")
    update_metadata = (True, 1, "2026-09-10")
    changes = [
        (*item, "DELETE", *update_metadata),
        ("O2", "P1", 0, "3.00", "INSERT", *update_metadata),
    ]
    export_dir = write_export(
        tmp_path / "export",
        raw_orders=INITIAL_LOAD,
        raw_order_items=[item],
        order_item_changes=changes,
    )
    for corrections in ([("order_items", "O2", *[None] * 4, *item[1:], -1)], []):
        assert (
            collect_rows(repair_staging(spark, export_dir, warehouse_dir))
            == corrections
        )
        assert (
            collect_rows(dashboard_revenue_last_days(spark, warehouse_dir))[0][1]
            is None
        )

    add_parquet_file(
        export_dir, "order_item_changes", [(*item, "INSERT", False, 2, "2026-09-11")]
    )
    assert repair_staging(spark, export_dir, warehouse_dir).isEmpty()
    assert (
        collect_rows(dashboard_revenue_last_days(spark, warehouse_dir))[0][1] == "6.00"
    )
