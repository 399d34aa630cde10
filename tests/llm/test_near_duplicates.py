"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import bag, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_text,
)
from tillhouse.llm.jobs import group_near_duplicates
from tillhouse.llm.near_duplicates import components
from tillhouse.llm.near_duplicates.crowds import find_remaining_edges
from tillhouse.llm.near_duplicates.forest import (
    generate_candidate_pairs,
    build_lsh_forest,
)
from tillhouse.llm.near_duplicates.groups import (
    drop_near_duplicates,
    find_duplicate_groups,
)
from tillhouse.llm.near_duplicates.shingles import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.specs import load_spec


def brute_force_groups(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    groups = list(range(len(shingle_sets)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def make_near_duplicates(seed, count, edit_counts, num_words=200):
    """Generate variants of one text, each replacing ``k`` words for a ``k`` in ``edit_counts``."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = random_text(seed, num_words).split()
        for i in rng.sample(range(num_words), rng.choice(edit_counts)):
            words[i] = str(rng.random())
        texts.append(" ".join(words))
    return texts


def make_adversarial_texts():
    """Generate texts that are hard to deduplicate.

    Covers dense clusters with and without a central document, a chain of overlapping texts, a
    shared passage, exact duplicates and edge cases.
    """
    chain_words = random_text("chain", 400).split()
    texts = [
        *make_near_duplicates("centred", 120, range(7)),
        *make_near_duplicates("hollow", 120, [2, 3, 4]),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(
            f"{random_text('passage', 60)} {random_text(n, 2 + n % 30)}"
            for n in range(90)
        ),
        *[
            "Few  Words",
            "few words",
            "FEW WORDS\n",
            "É a",
            "é a",
            *EDGE_CASE_TEXTS[:4] * 2,
            *EDGE_CASE_TEXTS,
        ],
        *(random_text("edge", num_words) for num_words in (104, 89, 71)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(shuffling_spark, percent):
    texts = make_adversarial_texts()
    groups_df = find_duplicate_groups(
        documents(shuffling_spark, enumerate(texts)), SimilarityConfig(percent)
    )
    assert bag(groups_df) == bag(brute_force_groups(texts, percent))


def test_tiled_comparison_alone_finds_all_edges_in_incomplete_region(spark):
    texts = make_adversarial_texts()
    config = SimilarityConfig(85)
    docs = documents(spark, enumerate(texts)).select("doc_id", "text").fillna("")
    region_df = docs.select(
        "doc_id", lit(1).alias("region"), lit(True).alias("incomplete")
    )
    empty_groups_df = spark.createDataFrame([], "doc_id long, group long")
    edges_df = find_remaining_edges(
        region_df, empty_groups_df, compute_shingle_sets(docs, config), config, 15_000
    )
    expected = [
        (n, group)
        for n, _, group, is_canonical in brute_force_groups(texts, 85)
        if not is_canonical
    ]
    assert bag(connected_components(edges_df)) == bag(expected)


def test_dense_cluster_deepens_lsh_trees_and_limits_candidate_pairs(spark):
    config = SimilarityConfig()
    texts = [
        *make_near_duplicates("crowd", 500, [0, 1, 2]),
        *make_near_duplicates("couple", 2, [1]),
    ]
    docs = documents(spark, enumerate(texts)).select("doc_id", "text")
    forest_df = build_lsh_forest(compute_minhash_sketches(docs, config), config)
    depths = dict(forest_df.groupBy(col("doc_id") < 500).agg(F.max("depth")).collect())
    assert depths[True] > depths[False] == config.root_depth
    pairs = generate_candidate_pairs(forest_df, config).collect()
    assert (501, 500) in pairs and len(pairs) < 4 * len(texts)


@pytest.mark.parametrize("nodes_per_task", [10, 1000])
def test_components_are_independent_of_nodes_per_task(
    spark, monkeypatch, nodes_per_task
):
    monkeypatch.setattr(components, "NODES_PER_TASK", nodes_per_task)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    edges_df = session.range(3, 90).orderBy(F.hash("id")).selectExpr("id", "id - 3")
    assert bag(components.components(edges_df)) == bag(
        [(n, n % 3) for n in range(3, 90)]
    )


def test_small_graph_is_split_across_partitions(spark, monkeypatch):
    partition_ids = set()

    def spy_connected_components(star_edges_df):
        partition_ids.update(star_edges_df.select(spark_partition_id()).collect())
        return connected_components(star_edges_df)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = session.range(1, 20).selectExpr("id", "id - 1")
    assert bag(components.components(edges_df)) == bag([(n, 0) for n in range(1, 20)])
    assert len(partition_ids) > 1


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        *make_edge_case_rows(),
        (200, random_text(101).upper()),
        (None, random_text(100)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    expected = {*rows} - {(101, "short", "en", "b"), (200, random_text(101).upper())}
    assert bag(deduplicated_df) == bag(documents(spark, expected, clashing=True))


def test_job_matches_sql_spec(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, load_spec("near_duplicate_groups"))
    assert bag(group_near_duplicates(spark, larger_sample_dir)) == bag(expected)
