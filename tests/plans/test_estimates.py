"""Tests that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.helpers import collect_rows, run_sql
from tillhouse.plans.sales.jobs import (
    approx_basket_percentiles,
    approx_frequent_products,
)
from tillhouse.plans.sales.products import frequent_products
from tillhouse.plans.sales.revenue import basket_percentiles
from tillhouse.plans.web.jobs import approx_daily_visitors
from tillhouse.specs import load_spec


@pytest.fixture(params=["larger_sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_frequency_estimates(df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        product: count
        for product, count, total_lines in collect_rows(df)
        if total_lines == total
    }
    assert estimates.keys() >= {
        product for product, n in exact_counts.items() if n >= 0.001 * total
    }
    for product, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[product])
            <= 0.0005 * total
            <= exact_counts[product]
        )


def test_all_frequent_products_are_reported(spark, folder):
    exact_sql = f"SELECT product_id, count(*) FROM ({load_spec('staged_order_items')}) GROUP BY ALL"
    assert_frequency_estimates(
        approx_frequent_products(spark, folder),
        dict(collect_rows(run_sql(folder, exact_sql))),
    )


def test_frequent_products_are_reported_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1500 < 30 THEN id % 1500 DIV 3 ELSE id END"
    items = spark.range(0, 600_000, 1, 4).selectExpr(
        f"string({product_expr}) AS product_id"
    )
    assert_frequency_estimates(
        frequent_products(items, 0.001), dict(collect_rows(items.groupBy(1).count()))
    )


def test_percentiles_are_observed_amounts_within_rank_error(spark, folder):
    exact_sql = f"""SELECT strftime(order_date, '%Y-%m'), list(total_amount ORDER BY total_amount)
        FROM ({load_spec("staged_orders")}) WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(collect_rows(run_sql(folder, exact_sql)))
    actual = collect_rows(approx_basket_percentiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (month, len(values)) for month, values in amounts.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), map(Decimal, estimates)):
            lower, upper = (
                bisect(amounts[month], estimate)
                for bisect in (bisect_left, bisect_right)
            )
            ranks = range(lower + 1, upper + 1)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_percentiles_stay_within_error_bound_when_month_spans_many_partitions(spark):
    orders = spark.range(0, 10**6, 1, 40).selectExpr(
        "DATE '2026-01-01' AS order_date",
        "decimal(id * 7919 % 1000000) AS total_amount",
    )
    ((_, count, *estimates),) = basket_percentiles(orders).collect()
    expected = [quantile * count for quantile in (0.5, 0.9, 0.99)]
    assert list(map(int, estimates)) == pytest.approx(expected, abs=0.001 * count)


def test_visitor_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        WITH events AS (SELECT *, "timestamp"::DATE AS day FROM ({load_spec("staged_web_events")}))
        SELECT day, count(*), count(DISTINCT session_id), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM events WHERE day BETWEEN e.day - 6 AND e.day)
        FROM events e GROUP BY day"""
    expected = {row[:2]: row[2:] for row in collect_rows(run_sql(folder, exact_sql))}
    actual = {
        row[:2]: row[2:] for row in collect_rows(approx_daily_visitors(spark, folder))
    }
    assert actual == {
        day: pytest.approx(counts, rel=0.05) for day, counts in expected.items()
    }
