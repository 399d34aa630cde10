"""Test language identification on held-out documents, and its components on known examples."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows
from tillhouse.llm.frames import read_table
from tillhouse.llm.jobs import identify_languages
from tillhouse.llm.language import count_ngrams, fit_language_model, with_language
from tillhouse.llm.logistic import Ftrl, fit_temperature, softmax


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_sample_dir):
    labeled_df = read_table(spark, larger_sample_dir, "documents")
    held_out_df = (
        identify_languages(spark, larger_sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    accuracy, confidence = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy >= 0.98 and abs(accuracy - confidence) < 0.02


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    masked_df = read_table(spark, sample_dir, "documents").withColumns(
        {
            "lang": expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)"),
            "source": lit("x"),
        }
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected_df, actual_df = (
        identify_languages(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert bag(expected_df) == bag(actual_df)


@pytest.mark.parametrize(
    "training",
    [make_edge_case_rows(), [(1, "a", "en")], []],
    ids=["odd", "one", "none"],
)
def test_predicts_language_only_for_texts_with_letters(spark, training):
    model = fit_language_model(documents(spark, training))
    docs = documents(spark, [*make_edge_case_rows(), (50, "12 + 3 🙂")], clashing=True)
    rows = with_language(docs.withColumn("score", lit("mine")), model).collect()
    assert len(rows) == docs.count() and with_language(docs.limit(0), model).isEmpty()
    for row in rows:
        if training and any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_ngrams_are_counted_per_text():
    ngrams = count_ngrams(pa.array(["AB, ab!", "", "é"]))
    for text_index, text in enumerate([" ab ab ", " ", " é "]):
        expected = Counter(
            text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
        )
        assert sorted(ngrams.counts[ngrams.owners == text_index]) == sorted(
            expected.values()
        )


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    rows = [(np.array([label, rng.integers(3, 300)]), np.ones(2)) for label in labels]
    weights = Ftrl(l1=2.0).fit(rows, labels, 300, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(3000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.15)
