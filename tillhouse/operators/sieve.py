"""Bloom filters for pre-filtering a large table by a set of keys without shuffling the table.

The keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Regardless of the key count, the filter is a DataFrame of at
most ``BLOOM_FILTER_WORDS`` rows of two integers, so it is safe to broadcast. There are no false
negatives. The false positive rate is negligible for a million keys, about 1% for ten million, and
approaches 100% far beyond that. Callers must therefore apply exact matching to the candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

BLOOM_FILTER_WORDS = 2**21

# Above this many keys, the false positive rate is too high to justify a second scan.
USEFUL_KEYS = 16 * BLOOM_FILTER_WORDS

# Each key sets six bits of one word. The high hash bits select the bits, and the low bits the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((key_hash >> {shift}) & 63))" for shift in range(28, 64, 6)
)


def candidate_rows(
    rows: DataFrame, *wanted: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows matching any ``wanted`` DataFrame on its columns, plus false positives.

    Matching is null-safe. The columns must have the same types on both sides.
    """
    return (
        _probe_bloom_filter(rows, wanted, words)
        .filter("candidate")
        .select(*rows.columns)
    )


def non_candidate_rows(
    rows: DataFrame, *wanted: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows that :func:`candidate_rows` filters out."""
    return (
        _probe_bloom_filter(rows, wanted, words)
        .filter("NOT candidate")
        .select(*rows.columns)
    )


def flag_candidate_rows(
    rows: DataFrame, *wanted: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Add a ``candidate`` flag that is true for the rows :func:`candidate_rows` would return."""
    return _probe_bloom_filter(rows, wanted, words)


def _probe_bloom_filter(
    rows: DataFrame, wanted: Sequence[DataFrame], words: int
) -> DataFrame:
    word_index_sql = f"pmod(key_hash, {words})"
    rows = rows.withColumn("candidate", lit(False))
    for keys in wanted:
        key_hash_sql = f"xxhash64({', '.join(keys.columns)}) AS key_hash"
        bloom_filter = (
            keys.selectExpr(key_hash_sql)
            .groupBy(expr(f"{word_index_sql} AS sieve_word"))
            .agg(expr(f"bit_or({_BIT_MASK_SQL}) AS sieve_bits"))
        )
        rows = (
            rows.selectExpr("*", key_hash_sql)
            .join(
                broadcast(bloom_filter), expr(f"{word_index_sql} = sieve_word"), "left"
            )
            .withColumn(
                "candidate", expr(f"candidate OR ({_BIT_MASK_SQL}) & ~sieve_bits <=> 0")
            )
            .select(*rows.columns)
        )
    return rows
