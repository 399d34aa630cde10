"""Test secret scanning against a Python regex reference. All credentials are fake test values."""

import hashlib
import random
import re

import pytest

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows
from tillhouse.llm.credentials import MAX_LINK_DISTANCE, redact_secrets, with_secrets
from tillhouse.llm.jobs import scan_for_secrets

ACCESS_KEY_ID = "AKIA" + "MADEUP12" * 2
HEX_SECRET = "0123456789abcdef" * 2
BARE_KEY = "MadeUp/Key+ForTests0" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_DETECTORS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def expected_base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(BASE_DETECTORS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_base_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "🙂é",
        "\n\n",
        "abc",
        "AKIA",
    ]
    fragments += [
        "to\N{KELVIN SIGN}en",
        ACCESS_KEY_ID,
        HEX_SECRET,
        "passwd=",
        "long-value",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 200),
        (7, HEX_SECRET),
        (7, HEX_SECRET),
        (None, f"token={HEX_SECRET}"),
    ]
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text, *_):
        spans = expected_base_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_DETECTORS
        )
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = scan_for_secrets(spark, str(tmp_path)).collect()
    assert bag([row[:5] for row in actual]) == bag(
        [build_expected_row(*row) for row in rows]
    )
    spans_by_doc = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        set(expected_base_spans(text)) <= spans_by_doc[doc_id]
        for doc_id, text in enumerate(texts, 200)
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'🙂 Token = "{HEX_SECRET}"': (
            "assign:2:43,hex:11:43",
            "assign:2:43,hex:11:43",
        ),
        "user=token=made-up-word": ("assign:5:23", "assign:5:23"),
        "user=ann api_key: made-up-word": ("assign:9:30", "identifier:5:8,assign:9:30"),
        "password=short": ("", ""),
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = scan_for_secrets(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    expected = [
        (doc_id, hashlib.sha256(base_spans.encode()).hexdigest(), spans)
        for doc_id, (base_spans, spans) in enumerate(cases.values())
    ]
    assert bag(actual) == bag(expected)


LINKING_CASES = {
    "pwd=abcd": [],
    BARE_KEY: [],
    "user=ann, see https://example.com": [],
    "user=ann pwd=abcd": ["ann", "abcd"],
    "user=ann\n \npwd=abcd": [],
    "user=ann" + " " * (MAX_LINK_DISTANCE - 4) + "pwd=abcd": ["ann", "abcd"],
    "user=ann" + " " * (MAX_LINK_DISTANCE - 3) + "pwd=abcd": [],
    f"{ACCESS_KEY_ID}\n{BARE_KEY}": [ACCESS_KEY_ID, BARE_KEY],
    f"host: db.example.com {HEX_SECRET}": ["db.example.com", HEX_SECRET],
    "🙂 sql://ann:hush@db.example.com:5432/x": ["ann", "hush", "db.example.com:5432"],
    "ann@example.com on 192.0.2.1": [],
    "ann@example.com on 192.0.2.1, pwd=abcd": ["ann@example.com", "192.0.2.1", "abcd"],
    "password: made-up-word": ["made-up-word"],
}


@pytest.fixture(scope="module")
def reported(shuffling_spark):
    rows = with_secrets(documents(shuffling_spark, enumerate(LINKING_CASES))).collect()
    return {
        row.text: [row.text[span.start : span.end] for span in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize("text", LINKING_CASES, ids=range(len(LINKING_CASES)))
def test_weak_candidate_requires_complementary_match_within_distance_and_scope(
    reported, text
):
    assert reported[text] == LINKING_CASES[text]


def test_redaction_replaces_only_merged_secret_spans(spark):
    cases = {
        f'🙂 token = "{HEX_SECRET}" and {ACCESS_KEY_ID}.': '🙂 token = "*" and *.',
        HEX_SECRET: "*",
        f"x{HEX_SECRET}\n" * 5000: "x*\n" * 5000,
    }
    docs = documents(
        spark,
        [*make_edge_case_rows(), *((None, text) for text in cases)],
        clashing=True,
    )
    expected_df = documents(
        spark,
        [*make_edge_case_rows(), *((None, x) for x in cases.values())],
        clashing=True,
    )
    redacted_df = redact_secrets(docs, "*")
    assert redacted_df.columns == docs.columns and bag(redacted_df) == bag(expected_df)


def test_empty_input_returns_no_secrets(spark):
    assert with_secrets(documents(spark, [])).isEmpty()
