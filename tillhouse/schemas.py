"""Definitions of the shop's five feeds and the schemas of their raw and staging tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
BIGINT = LongType()
INTEGER = IntegerType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VARIANT = VariantType()
MONEY = DecimalType(38, 2)
STAGED_MONEY = DecimalType(10, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


# CDC metadata columns, which follow the table's columns in a change log. An INSERT adds one copy
# of its row and a DELETE removes one. An update is a DELETE and an INSERT in the same batch, both
# flagged with IS_UPDATE.
ACTION = "meta_action"
IS_UPDATE = "meta_isupdate"
BATCH_ID = "batch_id"
COMMIT_TS = "commit_ts"
CHANGE_COLUMNS = {
    ACTION: TEXT,
    IS_UPDATE: BOOLEAN,
    BATCH_ID: BIGINT,
    COMMIT_TS: TIMESTAMP_NTZ,
}
INSERT = "INSERT"
DELETE = "DELETE"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source dataset delivered by the shop.

    Attributes:
        name: Name of the landing directory and of the feed's tables.
        keys: Key columns. Uniqueness is not enforced, so duplicate keys and rows may occur.
        raw: Schema of the raw table.
        staged: Schema of the staging table.
        widths: Maximum length of each string column, in characters.
        log_name: Name of the change log, if changes are tracked.
        dated_by: Column used to partition the staging table by month, if any.
    """

    name: str
    keys: tuple[str, ...]
    raw: StructType
    staged: StructType
    widths: Mapping[str, int]
    log_name: str | None = None
    dated_by: str | None = None

    @property
    def editable(self) -> bool:
        """Whether rows can be updated and deleted by key. Other feeds are append-only."""
        return bool(self.keys and self.log_name)


_CUSTOMER_SCHEMA = build_schema(
    customer_id=TEXT,
    city=TEXT,
    email=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    signup_date=DATE,
)
CUSTOMERS = Feed(
    name="customers",
    keys=("customer_id",),
    raw=_CUSTOMER_SCHEMA,
    staged=_CUSTOMER_SCHEMA,
    widths={
        "customer_id": 20,
        "city": 40,
        "email": 40,
        "first_name": 40,
        "last_name": 40,
    },
)

_PRODUCT_BASE_SCHEMA = build_schema(
    product_id=TEXT, name=TEXT, category=TEXT, brand=TEXT
)
PRODUCTS = Feed(
    name="products",
    keys=("product_id",),
    raw=extend_schema(
        _PRODUCT_BASE_SCHEMA, price=MONEY, attributes=VARIANT, tags=ArrayType(TEXT)
    ),
    staged=extend_schema(_PRODUCT_BASE_SCHEMA, price=STAGED_MONEY),
    widths={"product_id": 20, "name": 50, "category": 30, "brand": 30},
)

_ORDER_BASE_SCHEMA = build_schema(
    order_id=TEXT, customer_id=TEXT, order_date=TIMESTAMP_NTZ, status=TEXT
)
ORDERS = Feed(
    name="orders",
    keys=("order_id",),
    raw=extend_schema(_ORDER_BASE_SCHEMA, total_amount=MONEY),
    staged=extend_schema(_ORDER_BASE_SCHEMA, total_amount=STAGED_MONEY),
    widths={"order_id": 20, "customer_id": 20, "status": 20},
    log_name="order_changes",
    dated_by="order_date",
)

_ORDER_ITEM_BASE_SCHEMA = build_schema(order_id=TEXT, product_id=TEXT, quantity=BIGINT)
ORDER_ITEMS = Feed(
    name="order_items",
    keys=("order_id", "product_id"),
    raw=extend_schema(_ORDER_ITEM_BASE_SCHEMA, unit_price=MONEY),
    staged=extend_schema(_ORDER_ITEM_BASE_SCHEMA, unit_price=STAGED_MONEY),
    widths={"order_id": 20, "product_id": 20},
    log_name="order_item_changes",
)

_EVENT_WIDTHS = {
    "event_id": 20,
    "ip": 20,
    "referrer": 50,
    "device": 20,
    "event_type": 20,
    "product_id": 20,
    "session_id": 50,
    "user_id": 20,
}
WEB_EVENTS = Feed(
    name="web_events",
    keys=(),
    # Store events as JSON strings, since VARIANT would round their numbers.
    raw=build_schema(file_name=TEXT, event=TEXT),
    staged=build_schema(**dict.fromkeys(_EVENT_WIDTHS, TEXT), timestamp=TIMESTAMP_NTZ),
    widths=_EVENT_WIDTHS,
    log_name="web_event_changes",
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, WEB_EVENTS)
TRACKED_FEEDS = tuple(feed for feed in FEEDS if feed.log_name)
MUTABLE_FEEDS = tuple(feed for feed in FEEDS if feed.editable)
