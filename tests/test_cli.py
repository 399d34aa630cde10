"""Tests for the CLI and the SQL views."""

from datetime import date, datetime

import pytest

from tests.helpers import bag, collect_rows, run_sql
from tillhouse import cli
from tillhouse.specs import load_spec


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= cli.discover_jobs().keys()


@pytest.mark.parametrize(
    ("line", "name", "expected"),
    [
        ("stage_orders in --now 2026-01-02T03:04", "now", datetime(2026, 1, 2, 3, 4)),
        ("refresh_warehouse in --now clock", "now", None),
        ("refresh_warehouse in --every", "every", "5 minutes"),
        ("refresh_warehouse in --every", "now", "auto"),
        ("load_named_files in --file-names a b", "file_names", ["a", "b"]),
        ("refresh_warehouse in --no-backfill", "backfill", False),
        ("category_revenue_forecast in --start 2026-01-02", "start", date(2026, 1, 2)),
        ("approx_frequent_products in --min-share 0.5", "min_share", 0.5),
        ("orders_as_of in", "seconds_ago", 60),
    ],
)
def test_options_are_parsed_as_job_parameter_types(line, name, expected):
    assert vars(cli.build_parser().parse_args(line.split()))[name] == expected


def test_result_is_printed_or_written_to_parquet(spark, sample_dir, tmp_path, capsys):
    cli.main(["dashboard_average_basket", sample_dir])
    cli.main(["dashboard_average_basket", sample_dir, "--output", f"{tmp_path}/basket"])
    ((average_basket,),) = collect_rows(spark.read.parquet(f"{tmp_path}/basket"))
    assert average_basket in capsys.readouterr().out


def test_sql_resolves_tables_by_name(spark, messy_dir):
    statement = """SELECT date(order_date), sum(quantity * unit_price), count(DISTINCT order_id)
        FROM stg_orders LEFT JOIN stg_order_items USING (order_id) GROUP BY 1"""
    actual_df = cli.sql(spark.newSession(), messy_dir, statement)
    assert bag(actual_df) == bag(run_sql(messy_dir, load_spec("daily_revenue")))


def test_sql_supports_time_travel(spark, messy_dir):
    one_minute_ago = datetime(2026, 9, 14, 23, 59)
    actual_df = cli.sql(
        spark.newSession(), messy_dir, "SELECT * FROM past_orders", as_of=one_minute_ago
    )
    assert bag(actual_df) == bag(run_sql(messy_dir, load_spec("orders_a_minute_ago")))
