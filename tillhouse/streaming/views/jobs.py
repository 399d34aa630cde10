"""Jobs that maintain streaming views. They run and resume like :mod:`tillhouse.streaming.jobs`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.sources.warehouse import Warehouse, open_raw_layer
from tillhouse.streaming.running import AUTO, ReferenceTime, present, run_streams
from tillhouse.streaming.views import carts, traffic, unique_events, visits


def stream_traffic_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Maintain event counts per five-minute window and event type, including late events."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)
    run_streams(
        [traffic.stream(open_raw_layer(spark, data_dir), warehouse, now)], every
    )
    return traffic.table(warehouse).read()


def stream_unique_web_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate events by ID, keeping the first arrival, since staging retains resent events."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)
    run_streams(
        [unique_events.stream(open_raw_layer(spark, data_dir), warehouse, now)], every
    )
    return unique_events.table(warehouse).read()


def stream_user_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each signed-in user's events into visits using a 30-minute inactivity gap."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)
    run_streams([visits.stream(open_raw_layer(spark, data_dir), warehouse, now)], every)
    return visits.table(warehouse).read()


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: ReferenceTime = AUTO,
    every: str | None = None,
) -> DataFrame:
    """Find cart additions with no order in the following hour. Late-arriving orders still count."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    now = present(now, every)
    run_streams([carts.stream(open_raw_layer(spark, data_dir), warehouse, now)], every)
    return carts.get_abandoned_cart_items(warehouse, now or utc_now())
