"""Reports on categories, products and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import baskets, categories, navigation, products, search
from footfall.plans.inputs import read_actions
from footfall.sources.warehouse import FolderWarehouse


def session_category_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks, orders and payments per session and category."""
    return categories.aggregate_session_activity(read_actions(spark, folder))


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all categories by clicks, orders and payments, and include their session counts."""
    return categories.rank_categories(read_actions(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four categories ordered together."""
    return baskets.find_frequent_category_sets(
        read_actions(spark, folder, "order_category_ids")
    )


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in baskets and compute their lift."""
    return baskets.find_frequent_product_pairs(
        read_actions(spark, folder, "order_product_ids")
    )


def city_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's three most clicked products with their name and status."""
    products_df = FolderWarehouse(spark, folder).products()
    return products.top_products_by_city(read_actions(spark, folder), products_df)


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines per product that are not paid within 30 minutes."""
    actions = read_actions(spark, folder, "order_product_ids", "pay_product_ids")
    return products.count_unpaid_order_lines(
        actions, FolderWarehouse(spark, folder).products()
    )


def product_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by PageRank over product-to-product browsing transitions."""
    return navigation.compute_product_page_rank(read_actions(spark, folder))


def daily_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten search terms with a comparison to the previous day."""
    return search.top_terms(read_actions(spark, folder, "search_keyword"))


def search_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search keyword's attributed category click count and most clicked category."""
    return search.attribute_clicks_to_searches(read_actions(spark, folder))
