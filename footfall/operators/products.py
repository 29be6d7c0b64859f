"""Product reports: most clicked products by city, and unpaid order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from footfall.functions.clock import MINUTE
from footfall.functions.parsing import parse_json_object
from footfall.operators.joins import join_nearest
from footfall.operators.ranking import top_n

_ORDERED, _PAID = 1, 2


def top_products_by_city(
    actions: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Rank each city's top ``n`` products by clicks; unknown products have null name and status."""
    click_counts = (
        actions.filter("city_id IS NOT NULL AND click_product_id IS NOT NULL")
        .groupBy("city_id", expr("click_product_id AS product_id"))
        .agg(expr("count(*) AS click_count"))
    )
    ranked = top_n(
        click_counts,
        ["city_id"],
        [desc("click_count"), "product_id"],
        n,
        rank="product_rank",
    )
    status = parse_json_object("extend_info", "product_status bigint")["product_status"]
    return ranked.join(products, "product_id", "left").select(
        "city_id",
        "product_id",
        "product_rank",
        "click_count",
        "product_name",
        status.alias("product_status"),
    )


def count_unpaid_order_lines(
    actions: DataFrame, products: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Count each product's order lines not paid in the same session within ``within_seconds``.

    An order line is unique by session, product and second. One payment may match several lines.
    """
    # Both sides of the join filter on the same ``roles`` bitmask, so they share a scan and shuffle.
    stack_args = f"{_ORDERED}, order_product_ids, {_PAID}, pay_product_ids"
    events = (
        actions.selectExpr(
            "session_id",
            "action_time AS time",
            f"stack(2, {stack_args}) AS (role, ids)",
        )
        .withColumn("product_id", explode("ids"))
        .groupBy("session_id", "product_id", "time")
        .agg(expr("bit_or(role) AS roles"))
    )
    order_lines = join_nearest(
        events.filter(f"roles & {_ORDERED} > 0"),
        events.filter(f"roles & {_PAID} > 0").withColumn("paid", lit(True)),
        ["session_id", "product_id"],
        "paid",
        within_seconds,
        forward=True,
    )
    return (
        order_lines.groupBy("product_id")
        .agg(
            expr("count(*) AS order_lines"),
            expr("count_if(paid IS NULL) AS unpaid_lines"),
        )
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "order_lines",
            "unpaid_lines",
            "unpaid_lines / order_lines AS unpaid_share",
        )
    )
