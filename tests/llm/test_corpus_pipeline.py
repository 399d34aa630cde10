"""Test that the pipeline handles injected bad records and leaves clean documents unchanged."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tillhouse.llm.frames import materialize


def test_each_stage_applies_its_transformation(spark):
    clean_rows = [
        (n, random_text(n), "en", "big" if n < 200 else f"small{n % 4}")
        for n in range(264)
    ]
    # The password is a fake test value.
    injected = {
        300: "too short",
        301: random_text(5) + " more",
        302: random_text(302) + " password=made-up-1",
    }
    rows = clean_rows[:-1] + [
        (doc_id, text, "en", "small3") for doc_id, text in injected.items()
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, filtered, deduplicated, redacted, mixed, packed = (
        {row.doc_id: row for row in result.collect()} for result in results
    )
    assert (raw.keys() - filtered.keys(), filtered.keys() - deduplicated.keys()) == (
        {300},
        {301},
    )
    assert [
        doc_id for doc_id, row in deduplicated.items() if redacted[doc_id] != row
    ] == [302]
    assert redacted[302].text == random_text(302) + " password=[REDACTED]"
    assert redacted[302].n_chars == len(redacted[302].text)
    assert {redacted[doc_id].source for doc_id in redacted.keys() - mixed.keys()} == {
        "big"
    }
    assert packed.keys() == mixed.keys()


@pytest.mark.parametrize(
    ("rows", "surviving"),
    [(make_edge_case_rows(), {9, 100, 101, None}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, rows, surviving):
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == surviving
