"""Helpers for reading semi-structured data stored as variants or JSON strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    from_json,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.text import null_if_token
from tillhouse.schemas import VARIANT

# Spark's JSON reader accepts non-standard JSON by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps variant type name prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}

# Starts with a Unicode noncharacter, which is reserved for internal application use.
_NUMBER_ESCAPE_PREFIX = "﷐number:"
_LOSSY_NUMBER_PREFILTER = (
    r"(?:^|[\[:,])\s*+-?(?:\d++[.eE][-+.\deE]++|\d{19,}+)\s*+(?:[,\]}]|$)"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d{{1,18}}+(?![\d.eE]))*+)({_NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|$))'


def as_variant(df: DataFrame, column: str) -> Column:
    """Return a semi-structured column as a variant, with null for invalid JSON."""
    return (
        col(column) if df.schema[column].dataType == VARIANT else try_parse_json(column)
    )


def escape_numbers(text: Column) -> Column:
    """Escape JSON numbers that Spark's parsers might alter by turning them into prefixed strings.

    Spark would otherwise read 1.50 as 1.5 and 1e400 as infinity. Malformed JSON stays malformed.
    """
    escaped = regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_ESCAPE_PREFIX}$2"'
    )
    return when(text.rlike(_LOSSY_NUMBER_PREFILTER), escaped).otherwise(text)


def unescape_numbers(text: Column) -> Column:
    """Restore the original numbers in a field or JSON string escaped by :func:`escape_numbers`."""
    unescaped = regexp_replace(text, f'"?{_NUMBER_ESCAPE_PREFIX}([^"]*)"?', "$1")
    return when(text.contains(_NUMBER_ESCAPE_PREFIX), unescaped).otherwise(text)


def as_struct(json_col: str, schema: StructType) -> Column:
    """Parse a JSON string column into a struct with escaped numbers, or null for a non-object."""
    return from_json(escape_numbers(col(json_col)), schema, STRICT_JSON_OPTIONS)


def json_text(variant_col: str, field: str) -> Column:
    """Extract a field as a string, or null if it is missing, JSON null or a null token."""
    return null_if_token(f"try_variant_get({variant_col}, '$.{field}', 'string')")


def json_subtree(variant_col: str, field: str) -> Column:
    """Extract a field as a variant, or null if it is missing or JSON null."""
    value = try_variant_get(variant_col, f"$.{field}", "variant")
    return when(~is_variant_null(value), value)


def json_array(variant_col: str, field: str) -> Column:
    """Extract a field as a string array, wrapping a non-array value in a one-element array."""
    single_value = try_variant_get(variant_col, f"$.{field}", "string")
    elements = try_variant_get(variant_col, f"$.{field}", "array<string>")
    return coalesce(elements, when(single_value.isNotNull(), array(single_value)))


def json_fields(value: Column) -> Column:
    """Cast a variant to a map of field names to variants, or null for a non-object."""
    return value.try_cast("map<string,variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = create_map(
        *(lit(item) for entry in _JSON_TYPES.items() for item in entry)
    )
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))
