"""Column expressions and DataFrame helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from tillhouse.session import new_scratch_path

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Like a checkpoint, the result survives executor loss. Unlike one, it supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sanitize_text(col_name: str) -> Column:
    """Convert the column to valid UTF-8 text, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without ``www.``; null if absent."""
    host = lower(regexp_extract(col(url_col).cast("string"), _HOST_PATTERN, 1))
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


def row_key(*content_cols: str) -> Column:
    """Build a compact join key that distinguishes rows even if ``doc_id`` is duplicated or null."""
    digest = xxhash64(*(sanitize_text(name) for name in content_cols))
    return struct(col("doc_id"), digest.alias("digest"))
