"""Tests for CSV and JSON parsing rules. The malformed inputs are synthetic."""

from pyspark.sql.functions import to_json

from tests.helpers import make_df, collect_rows
from tillhouse.sources.formats import read_csv, read_json, read_json_lines

MALFORMED_JSON = [
    '[{"a": 1}, {"a"',
    '{"a": 1} x',
    "1, 2",
    "{'a': 1}",
    '{"a": 1, "a": 2}',
    "NaN",
    "[1,]",
]


def records_by_text(spark, reader, column, texts):
    parsed = {text: [] for text in texts}
    records_df = reader(make_df(spark, f"file_name, {column}", zip(texts, texts)))
    for text, record in collect_rows(
        records_df.select("file_name", to_json("record").alias("json"))
    ):
        parsed[text].append(record)
    return {text: sorted(records, key=str) for text, records in parsed.items()}


def test_csv_fields_map_to_columns_by_position(spark):
    expected = {
        "a,b,c": ("a", "b", "c"),
        '"a,""b""", c ,d\\': ('a,"b"', " c ", "d\\"),
        'NULL,"null",""': (None, None, None),
        "Null": ("Null", None, None),
        "#a,b,c,d": ("#a", "b", "c"),
        " ": (" ", None, None),
    }
    lines_df = make_df(
        spark, "file_name, line", [(line, line) for line in [*expected, ""]]
    )
    assert {
        row[0]: row[1:] for row in collect_rows(read_csv(lines_df, "xyz"))
    } == expected


def test_read_json_explodes_only_top_level_array(spark):
    expected = {
        ' \n[{"a": 1}, [2], null]': ["[2]", "null", '{"a":1}'],
        '{"a": [1]}\n': ['{"a":[1]}'],
        '"text"': ['"text"'],
        "[]": [],
        "": [],
        **{text: [None] for text in [*MALFORMED_JSON, '[1], "a": [2]']},
    }
    assert records_by_text(spark, read_json, "body", list(expected)) == expected


def test_read_json_lines_returns_one_record_per_nonempty_line(spark):
    expected = {
        "[1, 2]": ["[1,2]"],
        "null": ["null"],
        "": [],
        **{t: [None] for t in MALFORMED_JSON},
    }
    assert records_by_text(spark, read_json_lines, "line", list(expected)) == expected
