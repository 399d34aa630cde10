"""Tests for the column expressions. Malformed inputs are synthetic."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, expr, lit, to_json

from tests.helpers import make_df, collect_rows
from tillhouse.functions import dates, jsons, numbers, text


def assert_expression_results(spark, expression, expected, input_type=""):
    """Assert that ``expression`` maps each key of ``expected`` to its value.

    Each input is available in the ``value`` column, and as a variant in ``parsed``.
    """
    input_df = make_df(
        spark, f"value {input_type}".strip(), [(value,) for value in expected]
    )
    input_df = input_df.withColumn("parsed", expr("try_parse_json(string(value))"))
    actual = [
        row[0] for row in collect_rows(input_df.select(expression.alias("found")))
    ]
    assert dict(zip(expected, actual)) == expected


def test_only_exact_null_tokens_become_null(spark):
    expected = {
        "NULL": None,
        "null": None,
        "": None,
        "Null": "Null",
        " ": " ",
        None: None,
    }
    assert_expression_results(spark, text.null_if_token("value"), expected)


def test_trimming_preserves_tabs_and_non_breaking_spaces(spark):
    expected_upper = {
        " payé ": "PAYÉ",
        "\tpaid ": "\tPAID",
        "a\u00a0": "A\u00a0",
        "  ": "",
        None: None,
    }
    assert_expression_results(spark, text.upper_trimmed("value"), expected_upper)
    assert_expression_results(spark, text.lower_trimmed("value"), {" ÉLAN ": "élan"})


def test_full_name_requires_first_and_last_name(spark):
    assert_expression_results(
        spark, text.full_name(lit("Ana"), "value"), {"Roy": "Ana Roy", None: None}
    )


def test_column_widths_are_measured_in_code_points(spark):
    expected = {"\U0001f600\U0001f600": True, "abc": False, None: True}
    assert_expression_results(spark, text.fits_widths({"value": 2}), expected)


def test_parse_date_rejects_invalid_and_incomplete_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2026-02-30", "2026-9-1", "2026", "2026-09-01 ", "2026-09-01\n"]
    )
    assert_expression_results(
        spark,
        dates.parse_date(col("value")),
        {"2024-02-29": "2024-02-29", **invalid_cases},
    )


def test_parse_timestamp_keeps_microseconds_and_ignores_time_zones(shuffling_spark):
    expected = {
        "2026-09-01": "2026-09-01 00:00:00",
        "2026-09-01T10:30": "2026-09-01 10:30:00",
        "2026-03-08 02:30:00Z": "2026-03-08 02:30:00",
        "2026-09-01T10:30:00.1234569+02:00": "2026-09-01 10:30:00.123456",
        **dict.fromkeys(
            ["2026", "10:30:00", "2026-09-01T25:00:00", "now", " 2026-09-01"]
        ),
    }
    assert_expression_results(
        shuffling_spark, dates.parse_timestamp(col("value")), expected
    )


def test_date_truncation_uses_calendar_boundaries(shuffling_spark):
    new_years_eve = "2024-12-31 23:59:59"
    assert_expression_results(
        shuffling_spark,
        dates.calendar_date("value"),
        {new_years_eve: "2024-12-31"},
        "time",
    )
    assert_expression_results(
        shuffling_spark, dates.month_key("value"), {new_years_eve: "2024-12"}, "time"
    )
    assert dates.midnight_before(datetime(2026, 9, 15, 13), 30) == datetime(2026, 8, 16)


def test_is_not_future_includes_reference_time(spark):
    expected = {
        "2026-09-15 00:00:00": True,
        "2026-09-15 00:00:00.000001": False,
        None: None,
    }
    assert_expression_results(
        spark, dates.is_not_future("value", datetime(2026, 9, 15)), expected, "time"
    )


def test_current_time_is_utc_regardless_of_session_time_zone(shuffling_spark):
    now = dates.utc_now()
    margin = timedelta(minutes=30)
    expected = {str(now - margin): True, str(now + margin): False}
    assert_expression_results(
        shuffling_spark, dates.is_not_future("value", None), expected, "time"
    )


def test_parse_money_rounds_half_away_from_zero(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "18": "18.00",
        ".5": "0.50",
        "1e3": "1000.00",
    }
    invalid_cases = dict.fromkeys(["abc", " 1", "1,5", "NaN", "1e40"])
    assert_expression_results(
        spark, numbers.parse_money(col("value")), {**valid_cases, **invalid_cases}
    )
    zero_scale_cases = {"18.50": "19.00", "18.499": "18.00"}
    assert_expression_results(
        spark, numbers.parse_money(col("value"), 0), zero_scale_cases
    )


def test_parse_count_accepts_only_integers(spark):
    expected = {"3": 3, "-2": -2, "1.5": None, " 3": None, "9" * 20: None}
    assert_expression_results(spark, numbers.parse_count(col("value")), expected)


def test_percent_rounds_half_up(spark):
    input_df = make_df(spark, "part int, whole int", [(23, 80), (2, 3), (7, 7)])
    actual = collect_rows(input_df.select(numbers.percent("part", "whole")))
    assert actual == [("28.8",), ("66.7",), ("100.0",)]


def test_numbers_are_formatted_without_exponent_or_trailing_zeros(spark):
    expected = {
        "15.60": "15.6",
        "100": "100",
        "1.0E7": "10000000",
        "-2.5E-4": "-0.00025",
    }
    assert_expression_results(
        spark, numbers.format_plain_number(col("value")), expected
    )


def test_json_field_lookup_is_case_sensitive(spark):
    expected = {
        '{"a": {"b": 7}}': "7",
        '{"a": {"B": 7}}': None,
        '{"a": {"b": "NULL"}}': None,
    }
    assert_expression_results(
        spark, jsons.json_text("parsed", "a.b"), {**expected, "[]": None}
    )


def test_json_null_subtree_becomes_sql_null(spark):
    subtree = to_json(jsons.json_subtree("parsed", "a"))
    assert_expression_results(
        spark,
        subtree,
        {'{"a": {"b": [1]}}': '{"b":[1]}', '{"a": null}': None, "{}": None},
    )


def test_json_array_wraps_scalar_values(spark):
    expected = {
        '{"a": ["x", 1, null]}': ("x", "1", None),
        '{"a": "x"}': ("x",),
        "{}": None,
    }
    assert_expression_results(spark, jsons.json_array("parsed", "a"), expected)


def test_json_types(spark):
    expected = {
        '"1"': "string",
        "false": "boolean",
        "null": "null",
        "[]": "array",
        "{}": "object",
    }
    expected |= dict.fromkeys(["1", "1.5", "1e300", "9" * 30], "number")
    assert_expression_results(spark, jsons.json_type("parsed"), expected)
