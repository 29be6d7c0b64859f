"""Machine learning model outputs. Models train on data before a cutoff and score the rest."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models.automation import compute_automation_scores
from footfall.models.early_warning import compute_abuse_scores
from footfall.models.forecast import forecast_hourly_clicks
from footfall.models.payment import compute_payment_scores
from footfall.models.recommendations import recommend_categories
from footfall.models.segments import segment_users
from footfall.models.similarity import find_product_neighbours
from footfall.plans.inputs import read_actions, read_clicks
from footfall.sources.warehouse import FolderWarehouse

CUTOFF = datetime(2024, 3, 8, tzinfo=UTC)
FORECAST_DAY = date(2024, 3, 10)


def session_payment_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict from a session's first 30 seconds whether it will include a payment."""
    users = FolderWarehouse(spark, folder).users()
    return compute_payment_scores(read_actions(spark, folder), users, cutoff)


def category_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend to each user ten categories that they have not clicked yet."""
    return recommend_categories(read_actions(spark, folder), cutoff)


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return five similar products for each product clicked in enough sessions."""
    return find_product_neighbours(read_actions(spark, folder))


def user_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by visit, search, click, order and payment activity."""
    return segment_users(read_actions(spark, folder))


def automated_session_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score sessions for bot-like behaviour based on action rate, depth and navigation paths."""
    return compute_automation_scores(read_actions(spark, folder))


def ad_click_forecast(
    spark: SparkSession, folder: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each province's hourly ad clicks one day ahead."""
    return forecast_hourly_clicks(read_clicks(spark, folder), day)


def click_abuse_early_warning(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict after ten clicks whether a user will exceed the daily click limit for an ad."""
    return compute_abuse_scores(read_clicks(spark, folder), cutoff.date())
