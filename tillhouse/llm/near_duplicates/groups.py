"""Groups exact and near-duplicate documents and keeps one document per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    desc,
    size,
    struct,
)

from tillhouse.llm.frames import materialize, sanitize_text
from tillhouse.llm.near_duplicates.components import components
from tillhouse.llm.near_duplicates.crowds import find_remaining_edges
from tillhouse.llm.near_duplicates.forest import (
    generate_candidate_pairs,
    build_lsh_forest,
)
from tillhouse.llm.near_duplicates.shingles import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ordering import top_n_per_group


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A to Z lower-cased; a text shorter than the shingle width
    forms a single shingle. The component id is the smallest id in the connected component, and that
    document is kept. Identical shingle sets are deduplicated before building the LSH forest, and
    every other match is verified against the full sets.

    A text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Rows that share an id are treated as one document with several
    texts. Empty input produces empty output, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    sketches = materialize(compute_minhash_sketches(texts, similarity))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "signature"))
    unique_sketches = materialize(valid_sketches.groupBy("digest").agg(*min_aggs))
    exact_matches = lookup(
        valid_sketches,
        unique_sketches.selectExpr("digest", "doc_id AS other"),
        ["digest"],
    )

    forest = materialize(build_lsh_forest(unique_sketches, similarity))
    candidate_ids = forest.select("doc_id").distinct()
    num_candidates = candidate_ids.count()
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids, num_candidates), "doc_id", "left_semi"
    )
    shingle_sets = materialize(
        compute_shingle_sets(candidate_texts.distinct(), similarity)
    )
    edges = _verify_pairs(
        generate_candidate_pairs(forest, similarity), shingle_sets, similarity
    )
    groups = components(edges.union(exact_matches.select("doc_id", "other")))
    groups = groups.toDF("doc_id", "group")
    merged_groups = components(
        find_remaining_edges(forest, groups, shingle_sets, similarity)
    )

    grouped = sketches.join(groups, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(group, doc_id) AS node"
    )
    component_id = coalesce("root", "node")
    return lookup(grouped, merged_groups, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all their columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts last.
    """
    duplicate_ids = materialize(
        find_duplicate_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    num_ids, num_kept_ids = duplicate_ids.agg(count("*"), count_if("kept")).first()
    rows = docs.select("doc_id", struct("*").alias("row"))
    result = rows.join(
        broadcast_if_small(duplicate_ids, num_ids), "doc_id", "left_anti"
    )
    if num_kept_ids:
        repeated_rows = rows.join(
            broadcast_if_small(duplicate_ids.filter("kept"), num_kept_ids),
            "doc_id",
            "semi",
        )
        deduplicated = top_n_per_group(repeated_rows, ["doc_id"], [desc("row.text")], 1)
        result = result.union(deduplicated.drop("position"))
    return result.select("row.*")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # A dense region's centre is a hot key. Join it last, when its partition is large enough to split.
    joined = lookup(
        pairs.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("other", "other_shingles"),
        ["other"],
    )
    intersection = array_intersect("shingles", "other_shingles")
    sizes = (
        size(column).cast("long")
        for column in (intersection, "shingles", "other_shingles")
    )
    return joined.filter(similarity.links(*sizes)).select("doc_id", "other")
