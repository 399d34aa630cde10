"""Tests for staging backfills, quarantine and CDC catch-up. Events and addresses are synthetic."""

import json

from tests.helpers import add_parquet_file, bag, collect_rows, run_sql, write_export
from tillhouse.plans.history.jobs import pending_changes
from tillhouse.plans.quality.jobs import quarantined_rows
from tillhouse.plans.staging import jobs
from tillhouse.plans.staging.applying import conflicts
from tillhouse.plans.staging.tables import quarantine
from tillhouse.schemas import ORDERS, WEB_EVENTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import load_spec


def order(order_id, amount="10.00", customer_id="C1"):
    return order_id, customer_id, "2026-09-01 00:00:00", "PAID", amount


def make_change_record(row, action, batch_id):
    return *row, action, False, batch_id, f"2026-09-0{batch_id}"


def test_quarantines_only_otherwise_valid_rows_that_violate_schema(
    spark, tmp_path, warehouse_dir
):
    too_large = "100000000.00"
    raw_rows = [
        order("O1"),
        order("O2", too_large),
        order("O3", too_large, None),
        order("O4", "-1.00"),
    ]
    data_dir = write_export(tmp_path / "export", raw_orders=raw_rows)
    for _ in range(2):
        assert collect_rows(jobs.stage_orders(spark, data_dir, warehouse_dir)) == [
            order("O1")
        ]

    ((reason, raw_row),) = collect_rows(
        quarantine(Warehouse(spark, warehouse_dir), ORDERS)
    )
    assert (reason, json.loads(raw_row)["order_id"]) == ("amount_too_large", "O2")


def test_events_are_flattened_or_quarantined_with_raw_payload(
    spark, tmp_path, warehouse_dir
):
    valid = '{"event_id": 7, "timestamp": "2026-09-01T10:00:00Z", "context": {"ip": "192.0.2.1"}}'
    invalid_timestamp = '{"event_id": "E2", "timestamp": "soon"}'
    oversized = json.dumps(
        {"event_id": "E3", "timestamp": "2026-09-01", "device": "x" * 21}
    )
    future_dated = oversized.replace("2026", "2027")
    raw_rows = [
        (event,) for event in (valid, invalid_timestamp, oversized, future_dated, None)
    ]
    data_dir = write_export(tmp_path / "export", raw_web_events=raw_rows)

    staged_df = jobs.stage_web_events(spark, data_dir, warehouse_dir)
    assert collect_rows(staged_df) == [
        ("7", "192.0.2.1", *[None] * 6, "2026-09-01 10:00:00")
    ]
    quarantine_df = quarantine(Warehouse(spark, warehouse_dir), WEB_EVENTS)
    payloads = {
        reason: json.loads(raw_row)["event"]
        for reason, raw_row in collect_rows(quarantine_df)
    }
    assert payloads == {"unreadable_date": invalid_timestamp, "too_wide": oversized}


def test_quarantine_report_includes_all_schema_violations(spark, messy_dir):
    expected_sql = f"""FROM ({load_spec("staging_outcomes")})
        WHERE outcome IN ('amount_too_large', 'unreadable_date', 'too_wide')"""
    counts_df = (
        quarantined_rows(spark, messy_dir).groupBy("table_name", "reason").count()
    )
    assert bag(counts_df) == bag(run_sql(messy_dir, expected_sql)) != {}


def test_catch_up_applies_net_changes_and_consumes_backlog(
    spark, tmp_path, warehouse_dir
):
    changes = [
        make_change_record(order("restored"), "DELETE", 1),
        make_change_record(order("restored"), "INSERT", 2),
        make_change_record(order("disputed"), "DELETE", 1),
        make_change_record(order("disputed", "1.00"), "INSERT", 1),
        make_change_record(order("disputed", "2.00"), "INSERT", 2),
    ]
    raw_rows = [order("restored"), order("disputed")]
    data_dir = write_export(
        tmp_path / "export", raw_orders=raw_rows, order_changes=changes
    )
    warehouse = Warehouse(spark, warehouse_dir)

    assert bag(jobs.catch_up_orders(spark, data_dir, warehouse_dir)) == bag(raw_rows)
    assert collect_rows(conflicts(warehouse, ORDERS)) == [("disputed", 2)]

    version = warehouse.staging(ORDERS).latest()
    jobs.catch_up_orders(spark, data_dir, warehouse_dir)
    assert warehouse.staging(ORDERS).latest() == version

    add_parquet_file(
        data_dir, "order_changes", [make_change_record(order("restored"), "DELETE", 3)]
    )
    backlog_df = pending_changes(spark, data_dir, warehouse_dir=warehouse_dir).filter(
        "has_data"
    )
    assert collect_rows(backlog_df) == [
        ("order_changes", True, 1, 1, "2026-09-03 00:00:00")
    ]
    assert collect_rows(jobs.catch_up_orders(spark, data_dir, warehouse_dir)) == [
        order("disputed")
    ]
