"""Market basket analysis. A basket is all items ordered by one session in the same second."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, zeroifnull

from footfall.functions.parsing import join_with_commas
from footfall.operators.joins import join_lookup
from footfall.operators.pairs import find_overlapping_pairs
from footfall.runtime import materialize

_BASKET_KEY = ["session_id", "action_time"]


def find_frequent_product_pairs(actions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    basket_items = materialize(
        actions.selectExpr(
            *_BASKET_KEY, "explode(order_product_ids) AS member"
        ).distinct()
    )
    total_baskets = basket_items.agg(count_distinct(*_BASKET_KEY)).scalar()
    product_counts = materialize(
        basket_items.groupBy("member").count().filter(f"count >= {min_baskets:d}")
    )
    pairs = materialize(find_overlapping_pairs(basket_items, min_baskets))
    pairs_with_count_a = join_lookup(
        pairs, product_counts.toDF("a", "baskets_a"), ["a"]
    )
    return (
        join_lookup(
            pairs_with_count_a,
            product_counts.toDF("b", "baskets_b"),
            ["b"],
            keys_like=pairs,
        )
        .withColumn("all_baskets", total_baskets)
        .selectExpr(
            "a AS product_a",
            "b AS product_b",
            "shared AS baskets",
            "double(shared) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def find_frequent_category_sets(
    actions: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` categories.

    Only frequent itemsets are extended, one category at a time. Each itemset keeps its projected
    baskets: the suffixes pruned to the categories that can still extend it. Identical suffixes are
    merged into one weighted row, so no basket is ever expanded into all of its subsets.
    """
    projected_baskets = materialize(
        actions.selectExpr(*_BASKET_KEY, "explode(order_category_ids) AS category")
        .groupBy(*_BASKET_KEY)
        .agg(expr("sort_array(collect_set(category)) AS rest"))
        .groupBy("rest")
        .agg(expr("count(*) AS baskets"))
        .withColumn("chosen", expr("CAST(array() AS array<bigint>)"))
    )
    (total_baskets,) = projected_baskets.agg(zeroifnull(F.sum("baskets"))).first()
    min_support_count = max(min_baskets, math.ceil(total_baskets * min_support))

    itemsets_by_size = []
    for size in range(1, max_size + 1):
        frequent_itemsets = materialize(
            projected_baskets.selectExpr(
                "chosen", "explode(rest) AS category", "baskets"
            )
            .groupBy("chosen", "category")
            .agg(expr("sum(baskets) AS baskets"))
            .filter(f"baskets >= {min_support_count:d}")
        )
        itemsets_by_size.append(
            frequent_itemsets.selectExpr(
                "array_append(chosen, category) AS chosen", "baskets"
            )
        )
        if size < max_size:
            projected_baskets = _extend_itemsets(projected_baskets, frequent_itemsets)
    return (
        reduce(DataFrame.union, itemsets_by_size)
        .filter("size(chosen) > 1")
        .select(
            join_with_commas("chosen").alias("categories"),
            expr("size(chosen) AS set_size"),
            "baskets",
            expr(f"try_divide(baskets, {total_baskets:d}L) AS support"),
        )
    )


def _extend_itemsets(
    projected_baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each itemset by each frequent next category, keeping higher ids as the new suffix."""
    extensions = frequent_itemsets.groupBy("chosen").agg(
        expr("collect_list(category) AS allowed")
    )
    return (
        join_lookup(projected_baskets, materialize(extensions), ["chosen"])
        .withColumn("rest", expr("sort_array(array_intersect(rest, allowed))"))
        .selectExpr("*", "posexplode(rest) AS (place, category)")
        .filter("place + 1 < size(rest)")
        .groupBy(
            expr("array_append(chosen, category) AS chosen"),
            expr("slice(rest, place + 2, size(rest)) AS rest"),
        )
        .agg(expr("sum(baskets) AS baskets"))
    )
