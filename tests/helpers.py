"""Helpers for building small test inputs and comparing results.

Dates, timestamps and amounts are strings in both inputs and expected rows, to keep tests readable.
"""

import json
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

CUSTOMER_SCHEMA = "customer_id, city, email, first_name, last_name, signup_date date"
PRODUCT_SCHEMA = (
    "product_id, name, category, brand, price money, attributes, tags texts"
)
ORDER_SCHEMA = "order_id, customer_id, order_date time, status, total_amount money"
ORDER_ITEM_SCHEMA = "order_id, product_id, quantity int, unit_price money"
CDC_METADATA_SCHEMA = "meta_action, meta_isupdate flag, batch_id int, commit_ts time"

EXPORT_TABLES = {
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_products": PRODUCT_SCHEMA,
    "raw_orders": ORDER_SCHEMA,
    "raw_order_items": ORDER_ITEM_SCHEMA,
    "raw_web_events": "event",
    "order_changes": f"{ORDER_SCHEMA}, {CDC_METADATA_SCHEMA}",
    "order_item_changes": f"{ORDER_ITEM_SCHEMA}, {CDC_METADATA_SCHEMA}",
    "web_event_changes": f"event, {CDC_METADATA_SCHEMA}",
    "order_extract": ORDER_SCHEMA,
    "landing_customers": "file_name, customer_id, first_name, last_name, email, signup_date, city",
    "landing_files": "file_name, modified_at time, body",
}

_ARROW_TYPES = {
    "": pa.string(),
    "int": pa.int64(),
    "flag": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "money": pa.decimal128(38, 2),
    "texts": pa.list_(pa.string()),
}

# JSON string columns, compared ignoring whitespace and key order.
_JSON_COLUMNS = ("event", "attributes", "record", "raw_row")


def make_arrow_table(schema, rows):
    """Build an Arrow table from a schema like ``"id, price money"``; types default to string."""
    fields = (column.partition(" ") for column in schema.split(", "))
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[type_name])
            for index, (name, _, type_name) in enumerate(fields)
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from ``rows`` with the given schema string."""
    table = make_arrow_table(schema, list(rows))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def add_parquet_file(folder, table_name, rows):
    """Atomically add a Parquet file containing ``rows`` to an export table."""
    table_dir = Path(folder, f"{table_name}.parquet")
    file_name = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(EXPORT_TABLES[table_name], rows), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_export(folder, **tables):
    """Write an export and return its path. Tables that are not provided are written empty."""
    for table_name in EXPORT_TABLES:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_files(folder, bodies):
    """Write ``bodies`` (relative path to text) as files under ``folder`` and return its path."""
    for name, body in bodies.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(body.encode())
    return str(folder)


def land_packed(folder, bodies):
    """Like ``write_files``, but append each file as a row of the ``landing_files`` table."""
    add_parquet_file(
        folder,
        "landing_files",
        [(name, "2026-09-15", body) for name, body in bodies.items()],
    )
    return str(folder)


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples of normalized values, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [_normalize_value(name, v) for v in table[name].to_pylist()]
        for name in table.column_names
    )
    return list(zip(*columns))


def bag(result):
    """Return the rows of a result or list as a multiset, for order-independent comparison."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def run_sql(folder, query):
    """Run ``query`` in DuckDB against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def get_executed_plan(df, capsys):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out


def _normalize_value(column, value):
    if column in _JSON_COLUMNS and value is not None:
        return json.dumps(
            json.loads(value, parse_float=_normalize_number), sort_keys=True
        )
    if isinstance(value, date | Decimal):
        return str(value)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def _normalize_number(number):
    return int(float(number)) if float(number).is_integer() else float(number)
