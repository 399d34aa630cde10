"""Tests for audits and reports on a synthetic shop, with hand-calculated expected values."""

import json

import pytest

from tests.helpers import bag, write_export
from tillhouse.cli import discover_jobs

OLD_ORDER = ("O1", "C1", "2026-08-01 10:00:00", "paid", "10.00")
RECENT_ORDER = ("O2", "C1", "2026-09-01 10:00:00", "paid", "30.00")
MOUSE_ORDER_ITEM = ("O1", "P1", 1, "10.00")
EARLY = (1, "2026-09-09 00:00:00")
LATE = (2, "2026-09-12 00:00:00")


def event(**fields):
    return json.dumps(
        {"event_id": "E", "timestamp": "2026-09-08 23:00", "user_id": "C1", **fields}
    )


SHOP_TABLES = {
    "raw_customers": [
        ("C1", None, None, None, None, "2026-02-01"),
        ("C1", None, None, None, None, "2026-01-01"),
        ("C2", None, " B@shop.example", None, None, None),
        ("C3", None, None, None, None, "2026-09-16"),
    ],
    "raw_products": [
        ("P1", " Mouse", "Input", None, "9.00", None, None),
        ("P2", "Cable", "Audio", None, None, None, None),
        ("P3", "Gift", "Audio", None, "-1.00", None, None),
    ],
    "raw_orders": [
        OLD_ORDER,
        RECENT_ORDER,
        RECENT_ORDER,
        ("O3", "C2", "2026-09-01 11:00:00", "paid", "-5.00"),
        ("O4", "C9", "2026-09-02 11:00:00", "paid", None),
        ("O5", None, None, None, None),
    ],
    "raw_order_items": [
        MOUSE_ORDER_ITEM,
        ("O2", "P2", 1, "5.00"),
        ("O2", "P3", 2, "4.00"),
        ("O2", "P9", 1, "8.00"),
        ("O7", "P1", 0, "1.00"),
        (None, "P9", 1, "1.00"),
    ],
    "raw_web_events": [
        (event(session_id="S1"),),
        (event(session_id="S1", timestamp="2026-09-01"),),
        (event(timestamp="soon"),),
        ("[]",),
    ],
    "order_changes": [
        ("O6", "C1", "2026-09-03 00:00:00", "paid", None, "INSERT", False, *EARLY),
        (*RECENT_ORDER, "DELETE", False, *LATE),
    ],
    "order_item_changes": [
        (*MOUSE_ORDER_ITEM, "DELETE", True, *LATE),
        ("O1", "P1", 3, "10.00", "INSERT", True, *LATE),
    ],
    "web_event_changes": [
        (event(), "INSERT", False, *commit) for commit in (EARLY, LATE, LATE)
    ],
}

# Maps each job name to (columns to compare, expected rows).
EXPECTED = {
    "audit_keys": (
        "check_name, null_rows, bad_keys, bad_rows",
        [
            ("customers_pk", 0, 1, 2),
            ("products_pk", 0, 0, 0),
            ("orders_pk", 0, 1, 2),
            ("order_items_pk", 1, 0, 0),
            ("orders_customer_fk", 1, 1, 1),
            ("order_items_order_fk", 1, 1, 1),
            ("order_items_product_fk", 0, 1, 2),
        ],
    ),
    "staging_reject_counts": (
        "table_name, outcome, row_count",
        [
            ("customers", "kept", 3),
            ("customers", "future_date", 1),
            ("products", "kept", 2),
            ("products", "negative_amount", 1),
            ("orders", "kept", 4),
            ("orders", "negative_amount", 1),
            ("orders", "missing_id", 1),
            ("order_items", "kept", 4),
            ("order_items", "bad_quantity", 1),
            ("order_items", "missing_id", 1),
            ("web_events", "kept", 2),
            ("web_events", "unreadable_date", 1),
            ("web_events", "missing_id", 1),
        ],
    ),
    "revenue_restatement": (
        "jour, revenue_before, revenue_after, revenue_change, orders_before, orders_after",
        [
            ("2026-08-01", "10.00", "30.00", "20.00", 1, 1),
            ("2026-09-01", "42.00", "21.00", "-21.00", 1, 1),
        ],
    ),
    "row_counts_by_commit": (
        "table_name, commit_ts, inserted, deleted, row_count",
        [
            ("orders", EARLY[1], 1, 0, 7),
            ("orders", LATE[1], 0, 1, 6),
            ("order_items", EARLY[1], 0, 0, 6),
            ("order_items", LATE[1], 1, 1, 6),
            ("web_events", EARLY[1], 1, 0, 5),
            ("web_events", LATE[1], 2, 0, 7),
        ],
    ),
    "event_arrival_delays": ("batch_id, days_late, events", [(1, 1, 1), (2, 4, 2)]),
    "order_line_facts": (
        "order_id, product_id, product_name, line_amount",
        [
            ("O1", "P1", "Mouse", "10.00"),
            *[("O2", "P2", "Cable", "5.00")] * 2,
            *[("O2", "P3", None, "8.00"), ("O2", "P9", None, "8.00")] * 2,
            ("O4", None, None, None),
        ],
    ),
    "top_products_per_category": (
        "category, position, product_id, revenue",
        [
            ("Audio", 1, "P2", "10.00"),
            (None, 1, "P3", "16.00"),
            (None, 2, "P9", "16.00"),
        ],
    ),
    "customers_without_orders": ("customer_id, email", [("C2", "b@shop.example")]),
    "mart_customer_profiles": (
        "customer_id, signup_date, orders, revenue, top_category, sessions, last_seen_at",
        [
            ("C1", "2026-01-01", 2, "52.00", "Audio", 1, "2026-09-08 23:00:00"),
            ("C2", None, 0, "0.00", None, 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("worked"), **SHOP_TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop_dir, job):
    columns, expected = EXPECTED[job]
    assert bag(
        discover_jobs()[job](spark, shop_dir).select(*columns.split(", "))
    ) == bag(expected)


def test_recovery_drill_deletes_all_rows_for_selected_keys(spark, shop_dir):
    intact_rows = [
        (phase, 6, 5, "65.00")
        for phase in ("start", "past", "restored", "restored_again")
    ]
    metrics_df = discover_jobs()["recovery_drill"](spark, shop_dir, count=2)
    assert bag(metrics_df) == bag([*intact_rows, ("deleted", 3, 3, "-5.00")])
