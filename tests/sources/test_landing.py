"""Unpacked landing files load the same way as landing files packed into tables."""

import json
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id, struct, to_json

from tests.helpers import (
    EXPORT_TABLES,
    add_parquet_file,
    make_arrow_table,
    bag,
    land_packed,
    write_files,
)
from tests.messy_shop import generate_messy_shop
from tillhouse.plans.ingest import jobs
from tillhouse.plans.ingest.records import read_records
from tillhouse.plans.staging.jobs import stage_web_events
from tillhouse.schemas import FEEDS, ORDERS, WEB_EVENTS
from tillhouse.sources import landing
from tillhouse.sources.landing import open_landing


@pytest.fixture(scope="module")
def unpacked_dir(tmp_path_factory):
    shop = generate_messy_shop()
    landing_dir = tmp_path_factory.mktemp("unpacked")
    (landing_dir / "customers").mkdir()
    sorted_records = sorted(shop["landing_customers"], key=lambda record: record[0])
    for name, records in groupby(sorted_records, key=lambda record: record[0]):
        table = make_arrow_table(EXPORT_TABLES["landing_customers"], list(records))
        pq.write_table(table.drop_columns("file_name"), landing_dir / name)
    return write_files(
        landing_dir, {name: body for name, _, body in shop["landing_files"]}
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_packed_and_unpacked_formats_yield_same_records(
    spark, messy_dir, unpacked_dir, feed
):
    packed, unpacked = (
        bag(
            read_records(open_landing(spark, landing_dir), feed).select(
                to_json(struct("*"))
            )
        )
        for landing_dir in (messy_dir, unpacked_dir)
    )
    assert unpacked == packed != {}


def test_list_landing_returns_unescaped_names_and_byte_sizes(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in [box]", {"orders/a+b 100%.csv": "é\n", "x/y/é.json": "1"}
    )
    listing_df = jobs.list_landing(spark, landing_dir).select("file_name", "size_bytes")
    assert bag(listing_df) == bag([("orders/a+b 100%.csv", 3), ("x/y/é.json", 1)])


def test_large_csv_is_split_and_only_header_is_skipped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    landing_dir = write_files(
        tmp_path, {"orders/large.csv": "order_id\n" + "O1,C1\n" * 1000}
    )
    records_df = read_records(open_landing(session, landing_dir), ORDERS)
    assert len(bag(records_df.select(spark_partition_id()))) > 1
    assert bag(records_df.select("order_id")) == {("O1",): 1000}


@pytest.mark.parametrize(
    ("feed", "body"),
    [(ORDERS, "id" + "\nO1" * 999), (WEB_EVENTS, str([1] * 999))],
    ids=["csv", "json"],
)
def test_single_packed_file_is_distributed_across_partitions(
    spark, tmp_path, feed, body
):
    add_parquet_file(
        tmp_path, "landing_files", [(f"{feed.name}/large", "2026-09-15", body)]
    )
    records_df = read_records(open_landing(spark, str(tmp_path)), feed)
    partition_sizes = bag(records_df.select(spark_partition_id()))
    assert (len(partition_sizes), partition_sizes.total()) == (
        spark.sparkContext.defaultParallelism,
        999,
    )


def test_file_name_filter_prunes_other_files(spark, tmp_path):
    # The archive is deliberately corrupt, so the test fails if it is opened.
    landing_dir = write_files(
        tmp_path, {"web_events/a.json": "1", "web_events/b.gz": "no archive"}
    )
    filtered_df = (
        open_landing(spark, landing_dir)
        .documents("web_events")
        .filter("file_name LIKE '%.json'")
    )
    assert bag(filtered_df.drop("place")) == {("web_events/a.json", "1"): 1}


def test_feeds_without_directory_load_as_empty_tables(spark, tmp_path):
    summary_df = jobs.ingest_all_feeds(
        spark, write_files(tmp_path, {"orders/a.csv": "id\nO1\n"})
    )
    assert bag(summary_df.drop("feed")) == {(1, 0, 1): 1, (0, 0, 0): 4}


parametrize_landing_formats = pytest.mark.parametrize(
    "land", [write_files, land_packed]
)


@parametrize_landing_formats
def test_handles_empty_files_and_blank_first_lines(spark, tmp_path, land):
    landing_dir = land(
        tmp_path, {"orders/blank.csv": "\nO1\r\n  \n\nO2", "orders/empty.csv": ""}
    )
    assert bag(jobs.list_landing(spark, landing_dir).select("size_bytes")) == {
        (11,): 1,
        (0,): 1,
    }
    loaded_df = jobs.load_orders(spark, landing_dir).select("order_id")
    assert bag(loaded_df) == bag([("O1",), ("  ",), ("O2",)])
    assert open_landing(spark, landing_dir).file_names("orders").count() == 2


@parametrize_landing_formats
def test_json_numbers_keep_original_formatting(spark, tmp_path, warehouse_dir, land):
    ids = ["1.50", "10.0", "1e400", "-1E+3", "9" * 20]
    events = [
        f'{{"device":[0.10,"\\":1.50,"],"event_id":{x},"n":0.{"1" * 41},"timestamp":"2026-09-01"}}'
        for x in ids
    ]
    files = {
        "web_events/a.json": f"[{', '.join(events)}]",
        "web_events/bad.jsonl": "[1.5, 01.5]",
    }
    loaded_rows = jobs.load_web_events(
        spark, land(tmp_path / "in", files), warehouse_dir
    ).collect()
    assert {row.event_id: row.event for row in loaded_rows} == dict(zip(ids, events))

    add_parquet_file(tmp_path, "raw_web_events", [(event,) for event in events])
    for data_dir in (warehouse_dir, str(tmp_path)):
        staged_df = stage_web_events(spark, data_dir).select("event_id", "device")
        assert bag(staged_df) == bag([(x, '[0.10,"\\":1.50,"]') for x in ids])


def test_only_corrupt_parquet_file_is_rejected(spark, tmp_path):
    # One file is deliberately truncated; the other two have conflicting column types.
    landing_dir = write_files(tmp_path, {"customers/cut.parquet": "PAR1 and no footer"})
    pq.write_table(
        make_arrow_table("customer_id", [("C1",)]), tmp_path / "customers/text.parquet"
    )
    pq.write_table(
        make_arrow_table("customer_id int", [(2,)]),
        tmp_path / "customers/number.parquet",
    )
    assert bag(jobs.load_customers(spark, landing_dir).select("customer_id")) == {
        ("C1",): 1,
        ("2",): 1,
    }
    rejected = bag(jobs.rejected_files(spark, landing_dir))
    assert rejected == {("customers/cut.parquet", "unreadable Parquet", 1): 1}


def test_large_json_array_is_read_in_splits(spark, tmp_path, monkeypatch):
    nested = {"a": [{"b": 1}, {"c": {}}], "d": '}, {"\\'}
    brackets = {"e": "[{" * 90 + "},{"}
    edge_cases = [nested, brackets, 7, [{}, {}], {}]
    array = json.dumps(
        [{"n": n, "x": x} if n % 4 else x for n, x in enumerate(edge_cases * 40)]
    )
    documents = [
        array,
        array[:-9],
        array[:-1] + ",]",
        json.dumps({"one": edge_cases}),
        array + ", {}",
    ]
    landing_dir = write_files(
        tmp_path, {f"web_events/{n}.json": text for n, text in enumerate(documents)}
    )
    unsplit_rows = bag(jobs.load_web_events(spark, landing_dir))

    monkeypatch.setattr(landing, "LARGEST_WHOLE_DOCUMENT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert (
        bag(jobs.load_web_events(session, landing_dir)) == unsplit_rows
        and unsplit_rows.total() == 201
    )
    documents_df = open_landing(session, landing_dir).documents("web_events")
    assert documents_df.agg(F.max(length("body"))).first()[0] < 600
