"""Edge case tests for the sales, customer, web and quality reports.

Expected values are calculated by hand. All people, addresses and events are synthetic.
"""

from datetime import datetime, timedelta

from tests.helpers import (
    CDC_METADATA_SCHEMA,
    ORDER_SCHEMA,
    ORDER_ITEM_SCHEMA,
    bag,
    make_df,
    collect_rows,
)
from tillhouse.plans.customers import identity, retention, value
from tillhouse.plans.history import reports
from tillhouse.plans.quality import audits, profiles
from tillhouse.plans.sales import products, revenue
from tillhouse.plans.web import journeys, sessions

WEEK = timedelta(days=7)


def make_sales(spark, *sales):
    """Build order and item DataFrames with one single-item order per (day, product, price)."""
    orders = [(f"O{n}", "C1", day, None, None) for n, (day, _, _) in enumerate(sales)]
    items = [
        (f"O{n}", product, 1, price) for n, (_, product, price) in enumerate(sales)
    ]
    return make_df(spark, ORDER_SCHEMA, orders), make_df(
        spark, ORDER_ITEM_SCHEMA, items
    )


def test_product_starting_at_abc_threshold_gets_lower_class(spark):
    prices = {"P1": "80.00", "P2": "10.00", "P3": "5.00", "P4": "5.00"}
    tables = make_sales(spark, *(("2026-01-01", *sale) for sale in prices.items()))
    classes_df = products.abc_classes(*tables).select("product_id", "abc_class")
    assert dict(collect_rows(classes_df)) == {
        "P1": "A",
        "P2": "B",
        "P3": "B",
        "P4": "C",
    }


def test_daily_trend_fills_missing_dates_and_resets_month_to_date(spark):
    tables = make_sales(
        spark, ("2026-01-28", "P1", "10.00"), ("2026-02-04", "P1", "3.00")
    )
    trend = sorted(collect_rows(revenue.daily_trend(*tables)))
    assert len(trend) == 8
    assert trend[-2:] == [
        ("2026-02-03", "0.00", "10.00", "0.00", None),
        ("2026-02-04", "3.00", "3.00", "3.00", "-7.00"),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    amounts = [None, "5.00", "5.00", "5.00", "9.00"]
    rows = [
        (f"O{n}", f"C{n}", "2026-01-01", None, amount)
        for n, amount in enumerate(amounts)
    ]
    profiles_df = value.buyer_profiles(
        make_df(spark, ORDER_SCHEMA, rows), datetime(2026, 1, 2)
    )
    scores_df = value.add_rfm_scores(profiles_df).select("recency_score", "spend_score")
    assert bag(scores_df) == {(1, 1): 1, (1, 2): 3, (1, 5): 1}


def test_retention_excludes_orders_before_signup_month(spark):
    customers_df = make_df(
        spark, "customer_id, signup_date date", [("C1", "2025-12-31")]
    )
    order_dates = ["2025-11-30", "2025-12-01", "2026-01-01", "2026-01-31"]
    orders_df = make_df(
        spark, "customer_id, order_date time", [("C1", day) for day in order_dates]
    )
    assert sorted(
        collect_rows(retention.retention_by_month(customers_df, orders_df))
    ) == [
        ("2025-12", 0, 1, 1, "100.0"),
        ("2025-12", 1, 1, 1, "100.0"),
    ]


def test_identity_resolution_ignores_unknown_users_and_blank_emails(spark):
    emails = [("A", "a@x.example"), ("B", "a@x.example"), ("C", ""), ("D", "")]
    events = [
        ("B", "s1"),
        ("C", "s1"),
        ("stranger", "s1"),
        ("stranger", "s2"),
        ("D", "s2"),
    ]
    identities_df = identity.resolve_identities(
        make_df(spark, "customer_id, email", emails),
        make_df(spark, "user_id, session_id", events),
    )
    assert sorted(collect_rows(identities_df)) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]


def test_funnel_counts_steps_only_in_sequence(spark):
    event_types = {
        "v": "product_view",
        "a": "add_to_cart",
        "c": "checkout",
        "p": "purchase",
    }
    steps_reached = {
        "vacp": 4,
        "cavacpc": 4,
        "vapc": 3,
        "vcapc": 3,
        "vcap": 2,
        "avcp": 1,
        "acp": 0,
    }
    events = [
        (path, path, event_types[code], f"2026-01-01 00:0{minute}")
        for path in steps_reached
        for minute, code in enumerate(path)
    ]
    funnel_df = sessions.session_funnel(
        make_df(spark, "session_id, device, event_type, timestamp time", events)
    )
    assert {
        path: sum(steps) for _, path, _, *steps in collect_rows(funnel_df)
    } == steps_reached


def test_attribution_window_is_inclusive_and_ties_use_smallest_referrer(spark):
    touches = [
        ("C1", "2026-01-01", "b"),
        ("C1", "2026-01-01", "a"),
        ("C1", "2026-01-02", None),
    ]
    expected = {
        "2025-12-31 23:59:59": None,
        "2026-01-01 00:00:00": "a",
        "2026-01-08 00:00:00": "a",
        "2026-01-08 00:00:01": None,
    }
    orders_df = make_df(
        spark, ORDER_SCHEMA, [("O1", "C1", ts, None, None) for ts in expected]
    )
    events_df = make_df(spark, "user_id, timestamp time, referrer", touches)
    result_df = journeys.last_touch_attribution(orders_df, events_df, WEEK).select(
        "order_date", "referrer"
    )
    assert dict(collect_rows(result_df)) == expected


def test_status_transitions_include_only_unambiguous_updates(spark):
    def make_update_records(order_id, old_status, new_status):
        status_actions = ((old_status, "DELETE"), (new_status, "INSERT"))
        return [
            (
                order_id,
                "C1",
                "2026-01-01",
                status,
                None,
                action,
                True,
                1,
                "2026-01-01 01:30",
            )
            for status, action in status_actions
        ]

    changes = [
        *make_update_records("O1", None, "paid"),
        *make_update_records("O2", "paid", " PAID"),
        *make_update_records("O3", "a", "b") * 2,
    ]
    result_df = reports.status_transitions(
        make_df(spark, f"{ORDER_SCHEMA}, {CDC_METADATA_SCHEMA}", changes)
    )
    assert collect_rows(result_df) == [(None, "PAID", 1, 1, 1.5)]


def test_drift_check_counts_duplicates_and_is_null_safe(spark):
    expected_df = make_df(
        spark, "id, value", [("same", None), ("lost", "1"), *[("twice", "1")] * 2]
    )
    staged_df = make_df(
        spark, "id, value", [("same", None), ("left", "1"), ("twice", "1")]
    )
    assert sorted(
        collect_rows(audits.drifted_keys(expected_df, staged_df, ["id"]))
    ) == [
        ("left", 0, 1, "stale"),
        ("lost", 1, 0, "missing"),
        ("twice", 2, 1, "different"),
    ]


def test_field_profile_stops_at_depth_two_and_at_arrays(spark):
    payloads = [
        '{"a": {"b": {"c": 1}, "t": "NULL"}, "l": [{"x": 1}]}',
        '{"a": null}',
        '[{"a": 1}]',
    ]
    assert sorted(
        collect_rows(
            profiles.field_profile(make_df(spark, "event", zip(payloads)), "event")
        )
    ) == [
        ("a", "null", 1, None),
        ("a", "object", 1, None),
        ("a.b", "object", 1, None),
        ("a.t", "string", 1, 4),
        ("l", "array", 1, None),
    ]


def test_facets_normalize_numeric_values(spark):
    sizes = ["1500", "1.5e3", "1500.00", '"1500"', "0.00000001", "1e-8", "[1500]"]
    rows = [(f"P{n}", None, f'{{"size": {size}}}') for n, size in enumerate(sizes)]
    facets_df = profiles.attribute_facets(
        make_df(spark, "product_id, category, attributes", rows)
    )
    assert dict(collect_rows(facets_df.select("value", "products"))) == {
        "1500": 4,
        "0.00000001": 2,
    }
