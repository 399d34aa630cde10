"""Test quality metrics against a pure-Python reference, and host rejection on known examples."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tillhouse.llm.quality import drop_low_quality, fit_beta_prior, evaluate_documents
from tillhouse.operators import joins

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text, *_):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    chars = [*"abcdeé#|", *" " * 6, "\n", "\n", "\t", "\r", "\xa0"]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 600))) for _ in range(300)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 200)]
    actual = evaluate_documents(documents(spark, rows, clashing=True)).collect()
    assert bag([row[:7] for row in actual]) == bag(
        [reference_quality_metrics(*row) for row in rows]
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts = np.column_stack([sizes, failures]).astype(float).tolist()
    prior = fit_beta_prior(
        spark.createDataFrame(counts, "documents double, failures double")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_rejects_entire_low_quality_host_but_not_small_host(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    hosts = {f"site{n}.example": (18, 2) for n in range(20)}
    hosts |= {
        "https://WWW.Spam.example:80/a": (4, 36),
        "small.example": (1, 2),
        None: (1, 30),
    }
    rows = [
        (None, random_text(n) if n < num_passing else "buy now", None, host)
        for host, (num_passing, num_failing) in hosts.items()
        for n in range(num_passing + num_failing)
    ]
    evaluated = evaluate_documents(documents(spark, rows)).collect()
    assert {row.host for row in evaluated if row.host_rejected} == {"spam.example"}
    retained_counts = Counter(row.host for row in evaluated if row.kept)
    expected = {"site0.example": 18, "spam.example": 0, "small.example": 1, None: 1}
    assert {host: retained_counts[host] for host in expected} == expected
    assert drop_low_quality(documents(spark, rows)).count() == retained_counts.total()


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_filter_returns_only_passing_rows_unchanged(spark, rows):
    expected_df = documents(
        spark,
        [row for row in rows if not reference_quality_metrics(*row)[-1]],
        clashing=True,
    )
    filtered_df = drop_low_quality(documents(spark, rows, clashing=True))
    assert filtered_df.columns == expected_df.columns and bag(filtered_df) == bag(
        expected_df
    )
