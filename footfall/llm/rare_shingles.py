"""Candidate pruning that avoids all-pairs comparison of documents sharing a template.

Such documents are similar enough to be candidates, but whether they match depends on their
non-template shingles, which are rare within the group. The overlap of two members is at most their
shared rare shingles plus the smaller of their common shingle counts. Pruning on this upper bound
causes no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

# Capping a rare shingle's document frequency keeps the number of candidate pairs linear.
MAX_RARE_DOC_FREQUENCY = 16


def narrow_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs that share a rare shingle, and members that may have other matches.

    ``members`` has columns ``group``, ``id``, ``pivot`` and ``settled`` (whether the member already
    matches its pivot). ``shingle_sets`` maps each ``id`` to its shingles in ``payload``.
    """

    def meets_threshold(overlap: str, total_size: str) -> str:
        return (
            f"{100 + threshold_pct}L * ({overlap}) >= {threshold_pct}L * ({total_size})"
        )

    pivots = materialize(
        shingle_sets.toDF("pivot", "template").join(members, "pivot", "left_semi")
    )
    residuals = materialize(
        join_lookup(
            members.join(shingle_sets, "id"), pivots, ["pivot"], keys_like=members
        ).selectExpr(
            *members.columns,
            "bigint(size(payload)) AS size",
            "array_except(payload, template) AS rest",
            "xxhash64(id, payload) AS member",
        )
    )
    postings = residuals.selectExpr("member", "group", "explode(rest) AS shingle")
    rare_shingles = (
        postings.groupBy("group", "shingle")
        .count()
        .filter(col("count") <= MAX_RARE_DOC_FREQUENCY)
    )
    postings = materialize(
        join_lookup(postings, materialize(rare_shingles), ["group", "shingle"])
    )
    member_stats = materialize(
        residuals.drop("rest")
        .join(postings.groupBy("member").count(), "member", "left")
        .withColumn("common", expr("size - coalesce(count, 0)"))
    )

    def alias_stats(alias: str) -> DataFrame:
        return member_stats.selectExpr(
            f"member AS {alias}_member", f"struct(*) AS {alias}"
        )

    shared_postings = postings.filter("count > 1").select("group", "shingle", "member")
    matched_pairs = (
        shared_postings.toDF("group", "shingle", "x_member")
        .join(
            shared_postings.toDF("group", "shingle", "y_member"), ["group", "shingle"]
        )
        .filter("x_member < y_member")
        .groupBy("x_member", "y_member")
        .count()
        .join(alias_stats("x"), "x_member")
        .join(alias_stats("y"), "y_member")
        .filter("NOT (x.settled AND y.settled)")
        .filter(meets_threshold("count + least(x.common, y.common)", "x.size + y.size"))
        .selectExpr("x.id AS a", "y.id AS b")
        .join(shingle_sets.toDF("a", "left"), "a")
        .join(shingle_sets.toDF("b", "right"), "b")
        .filter(
            meets_threshold(
                "size(array_intersect(left, right))", "size(left) + size(right)"
            )
        )
    )

    # A pair sharing no rare shingle can only match if its smaller member is mostly common shingles.
    min_sizes = (
        member_stats.filter(meets_threshold("common", "2 * size"))
        .groupBy("group")
        .min("size")
    )
    unresolved = join_lookup(
        member_stats, materialize(min_sizes.toDF("group", "smallest")), ["group"]
    )
    unresolved = unresolved.filter(meets_threshold("common", "size + smallest"))
    return matched_pairs.select("a", "b"), unresolved.select(*members.columns)
