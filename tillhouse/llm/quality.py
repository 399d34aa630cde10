"""Filters documents by quality rules and rejects hosts with high failure rates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
    when,
)

from tillhouse.llm import batches
from tillhouse.llm.frames import extract_host, row_key, materialize, sanitize_text
from tillhouse.operators.joins import broadcast_if_small, join_dimension

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WIDTH = 3
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"

# Minimum and maximum prior strength, as a pseudo-count of documents per host.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and host failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_rate: float = 0.5
    min_host_excess: float = 0.1

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the document metrics."""
        word_count = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": word_count < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * word_count,
            "symbols": col("n_symbols") > self.max_symbols_per_word * word_count,
            "duplicate_lines": (
                col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines")
            ),
            "word_length": ~col("word_chars").between(
                min_length * word_count, max_length * word_count
            ),
        }


def evaluate_documents(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``kept`` flag for each row of ``docs``.

    Text is split into words on ASCII whitespace. The metrics count words, word characters, the
    symbols ``#*$%&|<>``, lines that duplicate an earlier line, and words covered by repeated
    trigrams. ``failed_rules`` lists the rules that the document fails.

    A document that is too short or repetitive is ``base_failed`` and never kept. Any other is kept
    unless its ``host``, extracted from the URL or name in ``source_col``, is rejected.
    ``host_failure_rate`` is the fraction of the host's documents that fail any rule, shrunk towards
    the corpus rate by a beta prior fitted to all hosts, so a few bad pages do not exclude a small
    site. A host is rejected if that rate exceeds both ``max_host_rate`` and the corpus rate plus
    ``min_host_excess``.

    A null text has no words. A document without a host skips the host check. Duplicate rows are
    counted and returned once per occurrence. Only ``doc_id``, ``text`` and ``source_col`` are read.
    """
    return _apply_quality_rules(docs, source_col, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    rejected_keys = (
        _apply_quality_rules(docs, source_col, rules).filter("NOT kept").select("key")
    )
    keyed_docs = docs.select(
        row_key("text", source_col).alias("key"), struct("*").alias("row")
    )
    accepted_docs = keyed_docs.join(
        broadcast_if_small(rejected_keys, rejected_keys.count()), "key", "left_anti"
    )
    return accepted_docs.select("row.*")


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into a smoothed failure rate and ``host_rejected``."""
    failures = count_if(size("failed_rules") > 0).cast("double").alias("failures")
    host_stats = materialize(
        checked_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").cast("double").alias("documents"), failures)
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    threshold = max(rules.max_host_rate, prior_mean + rules.min_host_excess)
    return host_stats.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > threshold).alias("host_rejected"),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha plus beta) of a beta prior on host failure rates.

    Uses the method of moments for beta-binomial counts (Kleinman, 1973): variance in the observed
    rates beyond sampling noise is attributed to differences between hosts.
    """
    num_hosts, num_docs, num_failures, sum_squared_sizes, weighted_squared_rates = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(documents * documents)",
            "sum(failures * failures / documents)",
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not num_hosts:
        return 0.0, max_strength
    mean = num_failures / num_docs
    variance = mean * (1 - mean)
    excess = weighted_squared_rates - num_docs * mean**2 - variance * (num_hosts - 1)
    max_excess = variance * (num_docs - sum_squared_sizes / num_docs - (num_hosts - 1))
    if excess <= 0 or max_excess <= 0:
        return mean, max_strength
    return mean, min(max(max_excess / excess - 1, min_strength), max_strength)


def _apply_quality_rules(
    docs: DataFrame, source_col: str, rules: QualityRules
) -> DataFrame:
    texts = docs.select(
        row_key("text", source_col).alias("key"),
        extract_host(source_col).alias("host"),
        sanitize_text("text"),
    )
    metric_columns = {
        name: lit(None).cast("long") for name in (*METRIC_COLUMNS, "n_lines")
    }
    metrics = texts.mapInArrow(
        _compute_metrics, texts.drop("text").withColumns(metric_columns).schema
    )
    failures = rules.failures()
    failed_rules = array(
        *(when(condition, name) for name, condition in failures.items())
    )
    checked_docs = materialize(metrics).withColumns(
        {
            "base_failed": failures["too_short"] | failures["repetitive"],
            "failed_rules": array_compact(failed_rules),
        }
    )
    return join_dimension(
        checked_docs, evaluate_hosts(checked_docs, rules), "host"
    ).select(
        "key.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        expr("NOT base_failed AND host_rejected IS NOT TRUE AS kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        expr("host_rejected IS TRUE AS host_rejected"),
        "key",
    )


@batches.releasing_memory
def _compute_metrics(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slices(incoming, "text"):
        texts = batch["text"]
        words = batches.split_words(texts)
        line_counts, distinct_line_counts = _count_lines(texts)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "host": batch["host"],
                "n_words": words.counts,
                "word_chars": pc.utf8_length(texts).to_numpy()
                - _count_bytes(texts, _WHITESPACE),
                "n_symbols": _count_bytes(texts, _SYMBOLS),
                "n_dup_lines": line_counts - distinct_line_counts,
                "n_repeat_words": _count_repeated_words(words),
                "n_lines": line_counts,
            }
        )


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = batches.get_utf8_buffers(texts)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    keys = np.sort(text_indices << 32 | codes)
    distinct = keys[batches.run_start_mask(keys)] >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(words: batches.TokenizedTexts) -> np.ndarray:
    text_indices = batches.counts_to_parent_indices(words.counts)
    starts = batches.valid_window_starts(text_indices, REPEAT_WIDTH)
    # Group n-grams by prefix one word at a time, dropping unique ones; most drop at the second word.
    prefix_ids = text_indices[starts]
    for shift in range(REPEAT_WIDTH):
        prefix_ids = batches.dense_rank_pairs(prefix_ids, words.codes[starts + shift])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = batches.window_coverage_mask(starts, REPEAT_WIDTH, len(text_indices))
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
