"""Inspect landed files without loading them."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, to_json, xxhash64

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.ingest.records import read_records
from tillhouse.schemas import Feed
from tillhouse.session import materialize
from tillhouse.sources.formats import (
    parse_csv_fields,
    read_json,
    read_json_lines,
    record_text,
)
from tillhouse.sources.landing import UNREADABLE, Landing

logger = logging.getLogger(__name__)

TEXT_FORMATS = ("csv", "json", "jsonl")


def find_file_errors(landing: Landing, feeds: Sequence[Feed]) -> DataFrame:
    """Count invalid records by file and rejection ``reason``."""
    records = (
        read_records(landing, feed).select("file_name", "problem") for feed in feeds
    )
    return (
        reduce(DataFrame.unionByName, records)
        .dropna()
        .groupBy("file_name", col("problem").alias("reason"))
        .agg(F.count("*").alias("bad_records"))
    )


def find_duplicate_files(landing: Landing, feeds: Sequence[Feed]) -> DataFrame:
    """Find files with the same records as an ``original``, the copy whose name sorts first.

    A file's fingerprint is the sum of its record hashes, so it ignores record order, headers and
    line endings, and a very large file can still be split across many tasks.
    """

    def compute_fingerprints(feed: Feed) -> DataFrame:
        record_json = to_json(
            struct(*(name for name in feed.raw.names if name != "file_name"))
        )
        return (
            read_records(landing, feed)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("records"),
                F.sum(xxhash64(record_json).cast("decimal(20,0)")).alias("fingerprint"),
                F.count("problem").alias("problems"),
            )
            .withColumn("feed", lit(feed.name))
        )

    dedup_keys = ["feed", "records", "fingerprint"]
    fingerprints = reduce(DataFrame.unionByName, map(compute_fingerprints, feeds))
    valid_files = materialize(fingerprints.filter("problems = 0"))
    originals = valid_files.groupBy(*dedup_keys).agg(
        F.min("file_name").alias("original")
    )
    return (
        lookup(valid_files, originals, dedup_keys)
        .filter("file_name != original")
        .select("file_name", "original", "records")
    )


def preview_files(records: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` records per file, each serialized as a JSON object."""
    records = records.filter(~col(UNREADABLE)).drop(UNREADABLE)
    data_columns = [f"`{name}`" for name in records.columns if name != "file_name"]
    sample = top_n_per_group(
        records, ["file_name"], [xxhash64("file_name", *data_columns)], count
    )
    return sample.select("file_name", to_json(struct(*data_columns)).alias("record"))


def preview_text_files(
    landing: Landing, file_filter: Column, count: int, file_format: str | None = None
) -> DataFrame:
    """Return the first ``count`` records per matching file, as CSV ``fields`` or a JSON ``record``.

    If ``file_format`` is not given, it is inferred from each file's extension. A file containing
    any malformed JSON is logged and skipped.
    """
    if file_format not in (None, *TEXT_FORMATS):
        raise ValueError(f"The format must be one of {', '.join(TEXT_FORMATS)}.")

    def read_as(fmt: str) -> DataFrame:
        has_extension = col("file_name").endswith(f".{fmt}")
        files = landing.only(
            file_filter if file_format else file_filter & has_extension
        )
        if fmt == "csv":
            records = files.lines_after_header().filter("line != ''")
            return records.selectExpr(
                "*", "0 AS element", "CAST(NULL AS VARIANT) AS record"
            )
        is_jsonl = fmt == "jsonl"
        records = (
            read_json_lines(files.lines()) if is_jsonl else read_json(files.documents())
        )
        return records.withColumn("line", lit(None).cast("string"))

    formats = [file_format] if file_format else TEXT_FORMATS
    records = reduce(DataFrame.unionByName, map(read_as, formats))
    records = records.withColumn("readable", isnotnull("line") | isnotnull("record"))
    # Malformed records sort first, so they reach the top N regardless of their position in a file.
    first_records = materialize(
        top_n_per_group(
            records, ["file_name"], ["readable", "place", "element"], count
        ).withColumn(
            "readable", expr("bool_and(readable) OVER (PARTITION BY file_name)")
        )
    )
    malformed_files = first_records.filter("NOT readable AND position = 1").select(
        "file_name"
    )
    for (name,) in malformed_files.hint("rebalance").toLocalIterator():
        logger.warning("%s cannot be read as JSON.", name)
    return first_records.filter("readable").select(
        "file_name",
        col("position").alias("record_no"),
        parse_csv_fields("line").alias("fields"),
        record_text().alias("record"),
    )
