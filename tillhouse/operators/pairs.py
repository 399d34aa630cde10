"""Exact frequent pair mining that avoids enumerating pairs in the largest groups.

A pair that shares at least *t* groups shares one that is not among the *t - 1* largest groups of
either member. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, "A
Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each member's *t - 1* largest
groups are therefore deferred: candidates are generated from the remaining memberships, and deferred
groups are only looked up to complete the support counts. A single huge group generates no pairs.

Most candidates occur once and share no other group. They are pruned in the task that counts them,
so only the few that may be frequent are shuffled again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sieve import (
    candidate_rows,
    flag_candidate_rows,
    non_candidate_rows,
)
from tillhouse.session import materialize

# Groups up to this size are paired within one row, which is cheaper than deferring them.
# Larger groups are split into blocks of about this size.
BLOCK_SIZE = 32

# One (group, member) lookup key per group deferred by one member of a pair, using the other member.
_MEMBERSHIP_LOOKUPS_SQL = """
    inline_outer(concat(
        transform(first_aside, g -> named_struct('group', g, 'member', second)),
        transform(array_except(second_aside, first_aside),
                  g -> named_struct('group', g, 'member', first))))
"""

# Upper bound on the support from deferred groups. All members rank groups in the same order, so at
# most t - 1 shared groups are deferred, and a member that defers fewer is in no other large group.
_MAX_EXTRA_SUPPORT_SQL = "least(size(first_aside), size(second_aside))"


def frequent_pairs(
    memberships: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the member pairs (``first`` < ``second``) that share at least ``min_support`` groups.

    ``memberships`` has ``group`` and ``member`` columns and may contain duplicates. The result has
    group counts per member (``first_groups``, ``second_groups``), per pair (``shared``) and overall
    (``all_groups``).
    """
    small_groups, large_memberships = _split_by_group_size(memberships, block_size)
    member_support = materialize(
        small_groups.select(explode("members").alias("member"))
        .unionByName(large_memberships.select("member"))
        .groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= min_support)
    )
    group_count = (
        small_groups.select("group")
        .union(large_memberships.select("group").distinct())
        .agg(count("*"))
    )

    eligible = _with_group_size(
        lookup(large_memberships, member_support, ["member"], "left_semi")
    )
    largest_groups = top_n_per_group(
        eligible, ["member"], [desc("size"), "group"], min_support - 1
    )
    deferred = materialize(largest_groups.select("group", "member", "position"))
    remaining = eligible.drop("size").join(deferred, ["group", "member"], "left_anti")
    block_pairs = small_groups.selectExpr("members AS firsts", "members AS seconds")
    pair_counts = _count_pairs(
        block_pairs.unionByName(_build_block_pairs(remaining, block_size))
    )
    candidates = _prune_candidate_pairs(pair_counts, deferred, min_support)

    deferred_by_member = deferred.groupBy("member").agg(
        collect_list("group").alias("aside")
    )
    member_stats = member_support.join(deferred_by_member, "member", "left").selectExpr(
        "member", "groups", "coalesce(aside, array())"
    )
    for side in ("first", "second"):
        side_stats = member_stats.toDF(side, f"{side}_groups", f"{side}_aside")
        candidates = lookup(candidates, side_stats, [side])
    return _add_deferred_counts(candidates, large_memberships, min_support).withColumn(
        "all_groups", group_count.scalar()
    )


def _split_by_group_size(
    memberships: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` arrays for groups known to fit in a block, and the other memberships."""
    memberships = materialize(memberships)
    sizes = memberships.groupBy("group").count()
    large_groups = materialize(sizes.filter(col("count") > block_size).select("group"))
    members = collect_set("member").alias("members")
    return (
        materialize(
            non_candidate_rows(memberships, large_groups).groupBy("group").agg(members)
        ),
        materialize(candidate_rows(memberships, large_groups).distinct()),
    )


def _with_group_size(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    return lookup(memberships, sizes.filter("size > 1"), ["group"])


def _build_block_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return each pair of blocks within a group as member arrays ``firsts`` and ``seconds``."""
    num_blocks_sql = f"ceil(size / {block_size})"
    return (
        _with_group_size(memberships)
        .withColumn("own", expr(f"pmod(xxhash64(member), {num_blocks_sql})"))
        .withColumn("other", expr(f"explode(sequence(0L, {num_blocks_sql} - 1))"))
        .withColumn("leads", expr("explode(array(true, false))"))
        .groupBy("group", expr("IF(leads, own, other)"), expr("IF(leads, other, own)"))
        .agg(
            expr("collect_list(member) FILTER (WHERE leads) AS firsts"),
            expr("collect_list(member) FILTER (WHERE NOT leads) AS seconds"),
        )
        .select("firsts", "seconds")
    )


def _count_pairs(block_pairs: DataFrame) -> DataFrame:
    return (
        block_pairs.selectExpr("explode(firsts) AS first", "seconds")
        .selectExpr("first", "explode(seconds) AS second")
        .filter("first < second")
        .groupBy("first", "second")
        .agg(count("*").alias("shared"))
    )


def _prune_candidate_pairs(
    pairs: DataFrame, deferred: DataFrame, min_support: int
) -> DataFrame:
    """Prune, without a shuffle, pairs that need more groups than one of their members deferred."""
    pairs = pairs.withColumn("lacking", min_support - col("shared"))
    for side in ("first", "second"):
        deferred_ranks = deferred.selectExpr(
            f"member AS {side}", "bigint(position) AS lacking"
        )
        pairs = flag_candidate_rows(pairs, deferred_ranks).filter(
            "candidate OR lacking <= 0"
        )
    return pairs.select("first", "second", "shared")


def _add_deferred_counts(
    candidates: DataFrame, large_memberships: DataFrame, min_support: int
) -> DataFrame:
    """Add shared deferred groups to each pair's support, then filter by ``min_support``."""
    viable_pairs = candidates.filter(
        f"shared + {_MAX_EXTRA_SUPPORT_SQL} >= {min_support}"
    )
    probes = flag_candidate_rows(
        viable_pairs.selectExpr("*", _MEMBERSHIP_LOOKUPS_SQL), large_memberships
    )
    filtered_probes = probes.filter(f"candidate OR shared >= {min_support}")
    membership_flags = large_memberships.withColumn("is_member", lit(True))
    return (
        lookup(filtered_probes, membership_flags, ["group", "member"], "left")
        .groupBy("first", "second", "first_groups", "second_groups")
        .agg(expr("max(shared) + count(is_member) AS shared"))
        .filter(col("shared") >= min_support)
    )
