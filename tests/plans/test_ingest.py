"""Tests for loading and inspecting landing files. All records, valid or not, are synthetic."""

import json
from collections import Counter

import pytest

from tests.helpers import bag, collect_rows, run_sql, write_files
from tillhouse.plans.ingest import jobs
from tillhouse.plans.ingest.loading import load_history
from tillhouse.schemas import FEEDS, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import load_spec
from tillhouse.streaming.jobs import load_new_files

FILES = {
    "orders/a.csv": "id,buyer\nO1,C1,2026-09-01,paid,18.50\nO2\n",
    "orders/again.csv": 'key\r\nO2,NULL\r\n\r\n"O1",C1,2026-09-01T00:00:00,paid,18.5\r\n',
    "orders/bad.csv": "id\nO3,C1,,paid,1\nO4,C1,,paid,abc\n,C1\nNULL,C2\n",
    "orders/header_only.csv": "id\n",
    "products/one.json": '{"product_id": 7, "price": "1.005", "attributes": {"a": 1}, "tags": "x"}',
    "web_events/cut.json": '[{"event_id": "E1"}, {"event',
}


@pytest.fixture
def landing_dir(tmp_path):
    return write_files(tmp_path / "landing", FILES)


def test_file_loads_are_atomic_and_recorded_in_history(
    spark, landing_dir, warehouse_dir
):
    loaded_df = jobs.load_orders(spark, landing_dir, warehouse_dir)
    assert bag(loaded_df) == {
        ("O1", "C1", "2026-09-01 00:00:00", "paid", "18.50"): 2,
        ("O2", None, None, None, None): 2,
    }
    assert sorted(
        collect_rows(load_history(Warehouse(spark, warehouse_dir), [ORDERS]))
    ) == [
        ("orders/a.csv", 0, "loaded", 2, None, 0),
        ("orders/again.csv", 0, "loaded", 2, None, 0),
        ("orders/bad.csv", 0, "rejected", 0, "missing order_id", 3),
        ("orders/header_only.csv", 0, "loaded", 0, None, 0),
    ]


def test_amounts_can_be_rounded_to_whole_units(spark, landing_dir):
    amounts_df = jobs.load_orders(spark, landing_dir, money_scale=0).select(
        "total_amount"
    )
    assert set(collect_rows(amounts_df)) == {("19.00",), (None,)}


def test_rerunning_initial_load_overwrites_tables(spark, landing_dir, warehouse_dir):
    first, second = (
        bag(jobs.ingest_all_feeds(spark, landing_dir, warehouse_dir)) for _ in "12"
    )
    assert first == second
    assert ("orders", 3, 1, 4) in second
    warehouse = Warehouse(spark, warehouse_dir)
    for feed in FEEDS:
        (version,) = warehouse.history(feed).versions()
        assert spark.read.parquet(f"{version.path}/rows").schema == feed.raw
        assert len(warehouse.raw(feed).versions()) == 1


def test_rejected_files_lists_all_rejection_reasons(spark, landing_dir):
    assert sorted(collect_rows(jobs.rejected_files(spark, landing_dir))) == [
        ("orders/bad.csv", "missing order_id", 2),
        ("orders/bad.csv", "unreadable total_amount", 1),
        ("web_events/cut.json", "malformed JSON", 1),
    ]


def test_rejected_files_matches_load_rejections(spark, messy_dir):
    rejected_sql = (
        f"SELECT file_name FROM ({load_spec('file_verdicts')}) WHERE NOT loads"
    )
    rejected_df = jobs.rejected_files(spark, messy_dir).select("file_name").distinct()
    assert bag(rejected_df) == bag(run_sql(messy_dir, rejected_sql)) != {}


def test_detects_duplicate_files_by_parsed_records(spark, landing_dir):
    write_files(
        landing_dir, {"orders/other.csv": "id\nO1,C1,2026-09-01,paid,18.51\nO2\n"}
    )
    duplicates_df = jobs.resent_files(spark, landing_dir)
    assert collect_rows(duplicates_df) == [("orders/again.csv", "orders/a.csv", 2)]


def test_preview_returns_up_to_ten_raw_records_per_file(spark, messy_dir):
    def to_preview_row(record):
        non_null = {name: value for name, value in record.items() if value is not None}
        return non_null.pop("file_name"), json.dumps(non_null, sort_keys=True)

    landed = list(
        map(to_preview_row, run_sql(messy_dir, "FROM landing_customers").to_pylist())
    )
    preview = collect_rows(jobs.preview_customer_files(spark, messy_dir))
    counts = Counter(name for name, _ in landed)
    assert bag(preview) < bag(landed)
    assert Counter(name for name, _ in preview) == {
        name: min(n, 10) for name, n in counts.items()
    }


def test_text_preview_uses_file_extension_or_explicit_format(
    spark, landing_dir, caplog
):
    write_files(landing_dir, {"notes/n.txt": "[1.50]\n\n2\n3"})
    previews = {
        x.file_name: x
        for x in jobs.preview_landed_files(spark, landing_dir, 1).collect()
    }
    assert FILES.keys() - previews.keys() == {
        "orders/header_only.csv",
        "web_events/cut.json",
    }
    assert previews["orders/again.csv"].fields == ["O2", None]
    assert "web_events/cut.json cannot be read" in caplog.text

    jsonl_rows = jobs.preview_landed_files(
        spark, landing_dir, 2, "notes/%", "jsonl"
    ).collect()
    assert sorted((row.record_no, row.record) for row in jsonl_rows) == [
        (1, "[1.50]"),
        (2, "2"),
    ]


def test_loads_only_named_files_exactly_once(
    spark, landing_dir, warehouse_dir, empty_dir
):
    file_names = [
        "orders/a.csv",
        "orders/bad.csv",
        "orders/a.csv",
        "order_items/none.csv",
    ]
    for _ in range(2):
        result_df = jobs.load_named_files(
            spark, empty_dir, file_names, warehouse_dir, landing_dir=landing_dir
        )
        assert sorted(collect_rows(result_df)) == [
            ("order_items/none.csv", "missing", 0, 0),
            ("orders/a.csv", "loaded", 2, 2),
            ("orders/bad.csv", "rejected", 0, 2),
        ]
    load_new_files(spark, landing_dir, warehouse_dir)
    change_log_df = Warehouse(spark, warehouse_dir).change_log(ORDERS).read()
    assert bag(change_log_df.select("meta_action", "batch_id")) == {
        ("INSERT", 1): 2,
        ("INSERT", 2): 2,
    }
