"""Jobs stay correct and fast when every table is skewed by a hot key.

A naive join of these tables would produce at least ten billion rows. The data is synthetic: one
point-of-sale account repeats the same order for one product and views it in a single long session.
"""

import pytest

from tests.helpers import bag
from tillhouse.cli import discover_jobs

NUM_ROWS = 100_000

_EVENT_SQL = """to_json(named_struct(
    'event_id', id, 'timestamp', TIMESTAMP_NTZ '2026-09-01' - id * INTERVAL 1 SECOND,
    'event_type', 'product_view', 'product_id', 'P1', 'session_id', 'S1', 'user_id', 'C1',
    'context', named_struct('referrer', 'ad ' || id))) AS event"""
_ORDER_SQL = """'O1' AS order_id, 'C1' AS customer_id, 'PAID' AS status,
    TIMESTAMP_NTZ '2026-09-01' + id * INTERVAL 1 MILLISECOND AS order_date,
    CAST(2 AS DECIMAL(38, 2)) AS total_amount"""
_CDC_METADATA_SQL = """'INSERT' AS meta_action, true AS meta_isupdate, 1L AS batch_id,
    TIMESTAMP_NTZ '2026-09-08' AS commit_ts"""
TABLES = {
    "raw_customers": """IF(id % 2 = 0, 'C1', 'C' || id) AS customer_id, 'A' AS first_name,
        string(id) AS last_name, 'till@shop.example' AS email, DATE '2026-01-01' AS signup_date""",
    "raw_products": "'P1' AS product_id, 'Cable' AS name, 'Audio' AS category, array('a') AS tags",
    "raw_orders": _ORDER_SQL,
    "raw_order_items": """'O1' AS order_id, 'P1' AS product_id, 1L AS quantity,
        CAST(2 AS DECIMAL(38, 2)) AS unit_price""",
    "raw_web_events": _EVENT_SQL,
    "order_changes": f"{_ORDER_SQL}, {_CDC_METADATA_SQL}",
    "web_event_changes": f"{_EVENT_SQL}, {_CDC_METADATA_SQL}",
}

# Maps each job name to the columns to check and their expected rows.
EXPECTED = {
    "mart_daily_revenue": (
        "ca_jour, nb_commandes_jour",
        [(f"{2 * NUM_ROWS**2}.00", 1)],
    ),
    "mart_top_products": (
        "product_name, total_price",
        [("Cable", f"{2 * NUM_ROWS**3}.00")],
    ),
    "mart_customer_cohorts": ("inscrits_depart, clients_actifs", [(NUM_ROWS // 2, 1)]),
    "dashboard_latest_orders": ("order_date", [("2026-09-01 00:01:39.999000",)] * 20),
    "category_revenue_rollup": ("units, orders", [(NUM_ROWS**2, 1)] * 3),
    "tag_revenue": ("products, units", [(1, NUM_ROWS**2)]),
    "order_total_mismatches": ("line_count", [(NUM_ROWS,)] * NUM_ROWS),
    "order_attribution": ("referrer", [("ad 0",)] * NUM_ROWS),
    "product_view_conversion": ("views, viewers, buyers", [(NUM_ROWS, 1, 1)]),
    "web_session_summary": (
        "events, entry_referrer",
        [(NUM_ROWS, f"ad {NUM_ROWS - 1}")],
    ),
    "customer_identity_groups": (
        "group_id, group_size",
        [("C1", NUM_ROWS // 2)] * (NUM_ROWS // 2),
    ),
    "order_merge_conflicts": ("order_id, batch_id", [("O1", 1)]),
    "stream_user_visits": ("user_id, events", [("C1", NUM_ROWS)]),
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    for name, columns in TABLES.items():
        spark.sql(f"SELECT {columns} FROM range({NUM_ROWS})").write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_hot_keys_do_not_cause_join_explosion(spark, hot_dir, job):
    columns, expected = EXPECTED[job]
    actual_df = discover_jobs()[job](spark, hot_dir).select(*columns.split(", "))
    assert bag(actual_df) == bag(expected)
