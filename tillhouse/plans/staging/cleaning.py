"""Validation and normalisation rules for staging each raw feed.

The backfill, the change streams and the reject counts share these rules. Rows that violate a
business rule are dropped. Otherwise valid rows that do not fit the staging types are quarantined.
Rows are not deduplicated, and change log metadata columns pass through unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from tillhouse.functions.dates import is_not_future, parse_timestamp
from tillhouse.functions.jsons import as_struct, unescape_numbers
from tillhouse.functions.text import (
    fits_widths,
    lower_trimmed,
    null_if_token,
    upper_trimmed,
)
from tillhouse.operators.expand import with_columns_evaluated_once
from tillhouse.operators.rules import (
    Rule,
    passes_all_rules,
    first_failed_rule,
    needs_quarantine,
)
from tillhouse.schemas import (
    CHANGE_COLUMNS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAGED_MONEY,
    TEXT,
    WEB_EVENTS,
    Feed,
    build_schema,
)
from tillhouse.session import materialize
from tillhouse.sources.splits import rebalance_if_needed

MAX_STAGED_AMOUNT = "99999999.99"

QUARANTINE_SCHEMA = build_schema(reason=TEXT, raw_row=TEXT)

_CONTEXT_FIELDS = ("ip", "referrer")
_EVENT_FIELDS = build_schema(
    **{name: TEXT for name in WEB_EVENTS.staged.names if name not in _CONTEXT_FIELDS},
    context=build_schema(**dict.fromkeys(_CONTEXT_FIELDS, TEXT)),
)


@dataclass(frozen=True)
class FeedValidation:
    """A feed's raw rows and the rules to validate them against.

    Attributes:
        feed: The feed that the rows belong to.
        raw_columns: Names of the original input columns.
        rows: The input rows, plus any derived columns that the rules need.
        rules: Ordered validation rules; a row's outcome is the first rule it fails.
        tidied: Expressions for the staging columns that differ from their raw values.
        parsed: Whether ``rows`` require parsing, which makes them too expensive to recompute.
    """

    feed: Feed
    raw_columns: Sequence[str]
    rows: DataFrame
    rules: Sequence[Rule]
    tidied: Mapping[str, Column]
    parsed: bool = False

    def kept(self, *extra_columns: str) -> DataFrame:
        """Return the valid rows in the staging schema, plus the raw ``extra_columns``."""
        return self.rows.filter(passes_all_rules(self.rules)).select(
            *self._staging_form(), *extra_columns
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows as JSON strings, each with its ``reason``."""
        return self.rows.filter(needs_quarantine(self.rules)).select(
            *self._quarantine_form()
        )

    def outcomes(self) -> DataFrame:
        """Return each row's ``outcome``: the first rule it fails, or ``kept``."""
        outcome = coalesce(first_failed_rule(self.rules), lit("kept"))
        return self.rows.select(outcome.alias("outcome"))

    def kept_or_quarantined(self) -> DataFrame:
        """Return valid and quarantined rows together; ``reason`` is null for valid rows."""
        combined_df = self.rows.filter(
            passes_all_rules(self.rules) | needs_quarantine(self.rules)
        )
        return combined_df.select(*self._staging_form(), *self._quarantine_form())

    def kept_and_quarantined(self) -> tuple[DataFrame, DataFrame]:
        """Return valid and quarantined rows separately, parsing each row only once."""
        if not self.parsed:
            return self.kept(), self.quarantined()
        combined_df = materialize(self.kept_or_quarantined())
        valid_df = combined_df.filter("reason IS NULL")
        quarantined_df = combined_df.filter("reason IS NOT NULL")
        return valid_df.drop(*QUARANTINE_SCHEMA.names), quarantined_df.select(
            *QUARANTINE_SCHEMA.names
        )

    def _staging_form(self) -> list[Column | str]:
        change_columns = (name for name in self.raw_columns if name in CHANGE_COLUMNS)
        cleaned_columns = {
            name: value.alias(name) for name, value in self.tidied.items()
        }
        return [
            *(cleaned_columns.get(name, name) for name in self.feed.staged.names),
            *change_columns,
        ]

    def _quarantine_form(self) -> list[Column]:
        reason = first_failed_rule(self.rules)
        raw_row = when(reason.isNotNull(), to_json(struct(*self.raw_columns)))
        return [reason.alias("reason"), raw_row.alias("raw_row")]


def validate_feed(feed: Feed, raw: DataFrame, now: datetime | None) -> FeedValidation:
    """Validate raw rows or change log rows against the rules for ``feed``.

    Dates after ``now`` count as future dates. If it is None, Spark uses the query execution time.
    """
    return _VALIDATORS[feed](raw, now)


def clean_feed(feed: Feed, raw: DataFrame, now: datetime | None) -> DataFrame:
    """Return the valid, cleaned staging rows for raw rows or change log rows of ``feed``."""
    return validate_feed(feed, raw, now).kept()


def _validate_customers(raw: DataFrame, now: datetime | None) -> FeedValidation:
    rules = [
        Rule("missing_id", isnotnull("customer_id")),
        Rule("future_date", isnull("signup_date") | is_not_future("signup_date", now)),
    ]
    cleaned_columns = {
        **_trim_columns("city", "first_name", "last_name"),
        "email": lower_trimmed("email"),
    }
    return FeedValidation(CUSTOMERS, raw.columns, raw, rules, cleaned_columns)


def _validate_products(raw: DataFrame, _now: datetime | None) -> FeedValidation:
    rules = [Rule("missing_id", isnotnull("product_id")), *_amount_rules("price")]
    cleaned_columns = {
        **_trim_columns("name", "category", "brand"),
        **_cast_to_staged_money("price"),
    }
    return FeedValidation(PRODUCTS, raw.columns, raw, rules, cleaned_columns)


def _validate_orders(raw: DataFrame, now: datetime | None) -> FeedValidation:
    rules = [
        Rule("missing_id", expr("order_id IS NOT NULL AND customer_id IS NOT NULL")),
        Rule("missing_date", isnotnull("order_date")),
        Rule("future_date", is_not_future("order_date", now)),
        *_amount_rules("total_amount"),
    ]
    cleaned_columns = {
        "status": upper_trimmed("status"),
        **_cast_to_staged_money("total_amount"),
    }
    return FeedValidation(ORDERS, raw.columns, raw, rules, cleaned_columns)


def _validate_order_items(raw: DataFrame, _now: datetime | None) -> FeedValidation:
    rules = [
        Rule("missing_id", expr("order_id IS NOT NULL AND product_id IS NOT NULL")),
        Rule("bad_quantity", expr("quantity IS NULL OR quantity > 0")),
        *_amount_rules("unit_price"),
    ]
    return FeedValidation(
        ORDER_ITEMS, raw.columns, raw, rules, _cast_to_staged_money("unit_price")
    )


def _validate_web_events(raw: DataFrame, now: datetime | None) -> FeedValidation:
    rules = [
        Rule("missing_id", isnotnull("event_id")),
        Rule("missing_date", isnotnull("timestamp_text")),
        Rule("unreadable_date", isnotnull("timestamp"), quarantine=True),
        Rule("future_date", is_not_future("timestamp", now)),
        Rule("too_wide", fits_widths(WEB_EVENTS.widths), quarantine=True),
    ]
    return FeedValidation(
        WEB_EVENTS, raw.columns, _flatten_events(raw), rules, {}, parsed=True
    )


def _flatten_events(events: DataFrame) -> DataFrame:
    """Add the staging columns and the unparsed ``timestamp_text`` from each event's JSON."""

    def extract_field(name: str) -> Column:
        parent = "fields.context" if name in _CONTEXT_FIELDS else "fields"
        return unescape_numbers(null_if_token(f"{parent}.{name}"))

    parsed_df = with_columns_evaluated_once(
        rebalance_if_needed(events), fields=as_struct("event", _EVENT_FIELDS)
    )
    flattened_df = parsed_df.withColumns(
        {
            **{name: extract_field(name) for name in WEB_EVENTS.widths},
            "timestamp_text": extract_field("timestamp"),
        }
    )
    return with_columns_evaluated_once(
        flattened_df, timestamp=parse_timestamp(col("timestamp_text"))
    )


def _amount_rules(amount_col: str) -> list[Rule]:
    within_limit = expr(f"{amount_col} IS NULL OR {amount_col} <= {MAX_STAGED_AMOUNT}")
    return [
        Rule("negative_amount", expr(f"{amount_col} IS NULL OR {amount_col} >= 0")),
        Rule("amount_too_large", within_limit, quarantine=True),
    ]


def _trim_columns(*names: str) -> dict[str, Column]:
    return {name: trim(name) for name in names}


def _cast_to_staged_money(amount_col: str) -> dict[str, Column]:
    # Spark may evaluate a downstream filter on this column before the rules, so the cast must not fail.
    return {amount_col: col(amount_col).try_cast(STAGED_MONEY)}


_VALIDATORS = {
    CUSTOMERS: _validate_customers,
    PRODUCTS: _validate_products,
    ORDERS: _validate_orders,
    ORDER_ITEMS: _validate_order_items,
    WEB_EVENTS: _validate_web_events,
}
