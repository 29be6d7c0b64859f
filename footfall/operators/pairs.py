"""Set-overlap join: find members that share several groups, without enumerating all pairs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from footfall.operators.joins import join_lookup
from footfall.operators.ranking import top_n
from footfall.runtime import materialize

TILE_MEMBERS = 500
_SIGNATURE_WORDS = 4


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Find member pairs ``a < b`` with at least ``min_shared`` common groups, counted in ``shared``.

    ``memberships`` is a materialized table without duplicates. Its ``member`` column is an id, and
    its other columns form the group key.

    This is an exact set-overlap join by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each
    member's ``min_shared - 1`` largest groups form its suffix, and the rest its prefix. A qualifying
    pair must share a group in both prefixes, so candidate pairs are generated from prefixes only,
    and suffixes are then checked for those candidates alone. Members who share just one or two
    large groups therefore generate no candidates. A candidate is also pruned if the members' bit
    signatures prove that the suffix groups cannot bring its overlap up to ``min_shared``.
    """
    shared_memberships = _materialize_shared_memberships(memberships)
    suffixes = materialize(
        top_n(
            shared_memberships, ["member"], [desc("size"), "group_id"], min_shared - 1
        )
    )
    prefixes = shared_memberships.join(suffixes, ["member", "group_id"], "left_anti")
    with_signatures = materialize(
        prefixes.join(
            materialize(_build_signatures(shared_memberships, suffixes)), "member"
        )
    )
    candidates = materialize(_meetings(with_signatures, min_shared, tile_members))

    directed_pairs = candidates.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (member, other)"
    )
    suffix_overlaps = (
        join_lookup(directed_pairs, suffixes, ["member"])
        .join(
            shared_memberships.withColumnRenamed("member", "other"),
            ["other", "group_id"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(expr("count(DISTINCT group_id) AS shared"))
    )
    return (
        candidates.unionByName(suffix_overlaps)
        .groupBy("a", "b")
        .agg(expr("sum(shared) AS shared"))
        .filter(f"shared >= {min_shared:d}")
    )


class EquivalenceClasses(NamedTuple):
    """Classes of members with identical groups, each represented by its smallest id, the ``leader``.

    ``members`` maps each member to its leader, ``classes`` holds each class's size in ``twins``,
    including the leader, and ``memberships`` holds only the leaders' memberships.
    """

    members: DataFrame
    classes: DataFrame
    memberships: DataFrame


def group_equivalent_members(
    memberships: DataFrame, min_shared: int
) -> EquivalenceClasses:
    """Collapse members that are equivalent for ``find_overlapping_pairs`` into one representative.

    Singleton groups are ignored, and members left with fewer than ``min_shared`` groups are dropped,
    so any two members of a class are themselves a qualifying pair. A whole class then costs as much
    as one member. Group sets are compared by their size and a 128-bit fingerprint, which is
    aggregated incrementally, so no member's groups are ever collected into an array.
    """
    shared_memberships = _materialize_shared_memberships(memberships)
    fingerprint_cols = ["groups", "low_bits", "high_bits"]
    fingerprints = materialize(
        shared_memberships.groupBy("member")
        .agg(
            expr("count(*) AS groups"),
            expr("bit_xor(xxhash64(1, group_id)) AS low_bits"),
            expr("bit_xor(xxhash64(2, group_id)) AS high_bits"),
        )
        .filter(f"groups >= {min_shared:d}")
    )
    classes = materialize(
        fingerprints.groupBy(*fingerprint_cols).agg(
            expr("min(member) AS leader"), expr("count(*) AS twins")
        )
    )
    leader_memberships = join_lookup(
        shared_memberships,
        classes.selectExpr("leader AS member"),
        ["member"],
        "left_semi",
    )
    return EquivalenceClasses(
        join_lookup(fingerprints, classes, fingerprint_cols).select("member", "leader"),
        classes.select("leader", "twins"),
        materialize(leader_memberships.select("member", "group_id")),
    )


def _materialize_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Materialize the memberships in groups of two or more, with a ``group_id`` and its ``size``."""
    group_cols = [name for name in memberships.columns if name != "member"]
    group_keys = [f"key_{i}" for i in range(len(group_cols))]
    memberships = memberships.select("member", *group_cols).toDF("member", *group_keys)
    groups = materialize(
        memberships.groupBy(*group_keys)
        .agg(expr("count(*) AS size"))
        .filter("size > 1")
        .withColumn("group_id", monotonically_increasing_id())
    )
    return materialize(join_lookup(memberships, groups, group_keys).drop(*group_keys))


def _build_signatures(seats: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Build each member's group bitmap, ``signature``, and its suffix bit positions, ``aside``."""
    bit = f"pmod(hash(group_id), {64 * _SIGNATURE_WORDS})"
    words = [
        f"bit_or(IF(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(_SIGNATURE_WORDS)
    ]
    signatures = (
        seats.selectExpr("member", f"{bit} AS bit")
        .groupBy("member")
        .agg(expr(f"array({', '.join(words)}) AS signature"))
    )
    suffix_bits = suffixes.groupBy("member").agg(expr(f"collect_list({bit}) AS aside"))
    return signatures.join(suffix_bits, "member", "left")


def _meetings(seats: DataFrame, min_shared: int, tile_members: int) -> DataFrame:
    """Generate candidate pairs with their prefix overlap. Large groups are tiled over many tasks.

    All members use the same group ordering, so the shared groups not counted here are all in the
    suffix of just one of the two members.
    """
    num_buckets = f"ceil(size / {tile_members:d})"
    replicated = seats.selectExpr(
        "group_id",
        "struct(member, signature, aside)",
        f"pmod(hash(member), {num_buckets}) AS own_lane",
        f"explode(sequence(0, {num_buckets} - 1)) AS other_lane",
    )
    left = replicated.toDF("group_id", "a", "lane_of_a", "lane_of_b")
    right = replicated.toDF("group_id", "b", "lane_of_b", "lane_of_a")

    def build_overlap_bound(member: str, other: str) -> str:
        bits = [f"{member}.aside[{i}]" for i in range(min_shared - 1)]
        hits = [
            f"getbit({other}.signature[int({bit} div 64)], {bit} % 64)" for bit in bits
        ]
        return " + ".join(["0", *hits])

    return (
        left.join(right, ["group_id", "lane_of_a", "lane_of_b"])
        .filter("a.member < b.member")
        .groupBy(expr("a.member AS a"), expr("b.member AS b"))
        .agg(
            expr("count(*) AS shared"),
            expr(
                f"max(greatest({build_overlap_bound('a', 'b')}, {build_overlap_bound('b', 'a')})) AS possible"
            ),
        )
        .filter(f"shared + possible >= {min_shared:d}")
        .drop("possible")
    )
