"""Query plan tests for performance at scale: predicate pushdown, pruning and shuffle avoidance."""

import re

import pytest

from tillhouse.defaults import NOW
from tillhouse.plans.marts.definitions import TOP_PRODUCTS
from tillhouse.plans.marts.jobs import (
    dashboard_average_basket,
    dashboard_latest_day_orders,
)
from tillhouse.plans.sales.jobs import top_products_per_category
from tillhouse.plans.staging.tables import staged
from tillhouse.schemas import ORDER_ITEMS, ORDERS, WEB_EVENTS
from tillhouse.streaming.jobs import refresh_top_products


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_filters_are_pushed_down_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(staged(spark, sample_dir, ORDER_ITEMS, NOW))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "(unit_price,99999999.99)" in pushed_filters
    )
    assert "Exchange" not in plan


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: .*", plan_of(dashboard_average_basket(spark, sample_dir))
    )
    assert "status" not in read_schema


def test_each_event_is_parsed_once(spark, sample_dir, plan_of):
    purchases_df = staged(spark, sample_dir, WEB_EVENTS, NOW).filter(
        "event_type = 'purchase'"
    )
    assert plan_of(purchases_df).count("from_json") == 1


@pytest.fixture(scope="module")
def merged_dir(spark, sample_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("merged"))
    refresh_top_products(spark, sample_dir, warehouse_dir)
    return warehouse_dir


def test_merged_table_is_read_without_join(shuffling_spark, merged_dir, plan_of):
    plan = plan_of(dashboard_average_basket(shuffling_spark, merged_dir))
    assert "Join" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "month"),
    [
        (top_products_per_category, 202608),
        (
            lambda *args: staged(*args, ORDERS, NOW, TOP_PRODUCTS.window_start(NOW)),
            202608,
        ),
        (dashboard_latest_day_orders, 202609),
    ],
)
def test_recent_order_queries_prune_older_partitions(
    shuffling_spark, merged_dir, plan_of, job, month
):
    scans = re.findall(
        r"Location: .*/orders/.*\n(.*)", plan_of(job(shuffling_spark, merged_dir))
    )
    assert scans and all(
        re.match(f"PartitionFilters: .* >= {month}", scan) for scan in scans
    )
