"""Jobs that run each operator on a directory's ``documents``, ``embeddings`` or ``pages`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tillhouse.llm.credentials import BASE_KINDS, KINDS, with_secrets
from tillhouse.llm.extraction.main_text import extract_main_text
from tillhouse.llm.frames import read_table
from tillhouse.llm.language import fit_language_model, with_language
from tillhouse.llm.mixing import Weights, schedule_sources, compute_tempered_weights
from tillhouse.llm.near_duplicates.groups import find_duplicate_groups
from tillhouse.llm.near_duplicates.shingles import SimilarityConfig
from tillhouse.llm.pattern_packing import pack_by_patterns
from tillhouse.llm.quality import evaluate_documents
from tillhouse.llm.sharding import MAX_SHARD_BYTES, write_shards
from tillhouse.llm.token_files import read_segments, write_token_shards
from tillhouse.llm.tokens import default_tokenizer_path, tokenize_and_chunk
from tillhouse.llm.top_k import quantize, top_k_inner_products
from tillhouse.session import new_scratch_path


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base secrets.

    A base secret's span covers the whole match, so an assignment starts at the variable name.
    """

    def to_sortable_span(span: Column, index: Column) -> Column:
        start = when(span.base, span.match_start).otherwise(span.start).alias("start")
        rank = array_position(lit(list(KINDS)), span.kind)
        return struct(
            start, rank, index, span.kind.alias("kind"), span.end.alias("end")
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = array_sort(transform(spans, to_sortable_span))
        formatted = transform(
            sorted_spans, lambda x: concat_ws(":", x.kind, x.start, x.end)
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_secrets(docs).select(
        "doc_id",
        *map(count_secrets, BASE_KINDS),
        sha2(format_spans(F.filter("secrets", lambda x: x.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda x: x.linked)).cast("long").alias("n_linked"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and position in a packed sequence."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(docs, tokenizer_file or default_tokenizer_path())
    return pack_by_patterns(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` matches for each embedding whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % query_stride == 0), vectors, k
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host-level result and keep flag."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards, then read back each document's shard and size."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = write_shards(docs, output_dir or new_scratch_path(spark), max_bytes)
    size = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_docs.select(
        "doc_id", "shard_id", "shard_depth", size.alias("n_bytes")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained copy."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def write_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write packed token matrices, then read back each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_path(spark)
    manifest = write_token_shards(
        docs, path, tokenizer_file or default_tokenizer_path()
    )
    return (
        read_segments(manifest, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", length, "n_template_chars")


def schedule_mixture(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Return each document's position in the mixture, downweighting large sources by default."""
    docs = read_table(spark, data_dir, "documents")
    return schedule_sources(docs, weights or compute_tempered_weights(docs))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
