"""Parse the text of landed files into records, using the shop's CSV and JSON dialects.

Spark's file readers either fail on the first malformed record or convert it to nulls. These
functions retain each record's ``file_name`` so that the caller can handle errors per file.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    from_json,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from tillhouse.functions.jsons import (
    STRICT_JSON_OPTIONS,
    escape_numbers,
    unescape_numbers,
)
from tillhouse.functions.text import NULL_TOKENS, null_if_token
from tillhouse.operators.expand import with_columns_evaluated_once
from tillhouse.schemas import VARIANT, TEXT, build_schema
from tillhouse.sources.splits import rebalance, rebalance_if_needed

# Fields may be enclosed in double quotes. Embedded quotes are escaped by doubling them.
_CSV_OPTIONS = {"escape": '"'}
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

_ENVELOPE_SCHEMA = build_schema(parts=MapType(TEXT, ArrayType(VARIANT)), unparsed=TEXT)


def read_csv(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each non-empty ``line`` into string ``fields``. Pad with nulls and drop extras."""
    schema = build_schema(**dict.fromkeys(fields, TEXT))
    record = from_csv("line", schema.simpleString(), _CSV_OPTIONS)
    parsed_df = with_columns_evaluated_once(lines.filter("line != ''"), record=record)
    # Spark's CSV parser supports only one null token.
    return parsed_df.select(
        "file_name", *(null_if_token(f"record.{x}").alias(x) for x in fields)
    )


def parse_csv_fields(line_col: str) -> Column:
    """Split a CSV line into an array of all its fields, unquoted, mapping null tokens to null."""

    def parse_field(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        text = when(field.like('"%"'), inner).otherwise(field)
        return when(~text.isin(*NULL_TOKENS), text)

    return transform(
        regexp_extract_all(concat(lit(","), line_col), lit(_CSV_FIELD_PATTERN)),
        parse_field,
    )


def record_text() -> Column:
    """Serialize a :func:`read_json` ``record`` to JSON, preserving the source number formatting."""
    return unescape_numbers(to_json("record"))


def read_json(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` into a variant ``record``, or one per element if it is an array.

    ``element`` is the record's zero-based index, and numbers are escaped. An empty body yields no
    records. A malformed body yields a single row with a null record.
    """
    return rebalance(
        _parse_json_records(
            rebalance_if_needed(documents), "body", col("body").rlike(r"^\s*\[")
        )
    )


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty ``line`` into a variant ``record``, or null if it is malformed."""
    return _parse_json_records(lines, "line", lit(False))


def _parse_json_records(df: DataFrame, json_col: str, is_list: Column) -> DataFrame:
    """Parse ``json_col`` into records, wrapping it in an envelope to detect trailing content.

    Spark's parsers stop after the first value and ignore the rest. The input is therefore placed
    between two random sentinel keys, which are adjacent after parsing only if it is a single value.
    Each record is a separate variant, so the variant size limit applies per record, not per file.
    """
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    escaped = escape_numbers(col(json_col))
    json_array = when(is_list, escaped).otherwise(concat(lit("["), escaped, lit("]")))
    wrapped = concat(
        lit(f'{{"parts":{{"{start_key}":'), json_array, lit(f',"{end_key}":[]}}}}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"}
    parsed_df = with_columns_evaluated_once(
        df.filter(f"{json_col} != ''"),
        envelope=from_json(wrapped, _ENVELOPE_SCHEMA, options),
        is_list=is_list,
    )
    records_sql = f"envelope.parts['{start_key}']"
    well_formed_sql = f"""
        envelope.unparsed IS NULL
        AND map_keys(envelope.parts) = array('{start_key}', '{end_key}')
        AND (is_list OR array_size({records_sql}) = 1)
    """
    exploded = posexplode(expr(f"IF({well_formed_sql}, {records_sql}, array(NULL))"))
    passthrough_cols = (name for name in df.columns if name != json_col)
    return parsed_df.select(*passthrough_cols, exploded.alias("element", "record"))
