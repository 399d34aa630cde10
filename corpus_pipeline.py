"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns. Handling of null, empty and duplicate rows
is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.credentials import redact_secrets
from tillhouse.llm.frames import read_table, materialize
from tillhouse.llm.mixing import mix_sources, compute_tempered_weights
from tillhouse.llm.near_duplicates.groups import drop_near_duplicates
from tillhouse.llm.pattern_packing import pack_by_patterns
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.tokens import default_tokenizer_path, tokenize_and_chunk


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts that mostly fail checks."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked credential components with a placeholder."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest to their target share."""
    return mix_sources(docs, compute_tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a sequence and an offset."""
    return pack_by_patterns(tokenize_and_chunk(docs, default_tokenizer_path()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
