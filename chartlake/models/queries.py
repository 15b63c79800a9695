"""Entry points that run the models on the Silver table in a data directory.

Predictive models run as backtests: they train on dates before `cutoff` and return predictions
alongside the actual outcomes for dates on or after it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import categories, forecasts, recommendations, tastes, topics
from chartlake.scratch import new_scratch_location
from chartlake.sources.inputs import read_silver

CUTOFF = datetime.date(2025, 1, 1)


def next_day_stay_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict each chart entry's probability of remaining in the chart the next day."""
    model_location = new_scratch_location(spark, "stay-model")
    return forecasts.stay_predictions(
        read_silver(spark, data_dir), cutoff, model_location
    )


def next_day_view_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Forecast each trending video's next-day view count."""
    model_location = new_scratch_location(spark, "views-model")
    return forecasts.view_forecasts(
        read_silver(spark, data_dir), cutoff, model_location
    )


def breakout_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict each new video's probability of charting in more countries within three days."""
    model_location = new_scratch_location(spark, "breakout-model")
    return forecasts.breakout_predictions(
        read_silver(spark, data_dir), cutoff, model_location
    )


def category_from_text(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict a category for each new or uncategorized video from its title and description."""
    model_location = new_scratch_location(spark, "category-model")
    return categories.suggest_categories(
        read_silver(spark, data_dir), cutoff, model_location
    )


def country_channel_recommendation(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Recommend the ten channels most likely to enter each country's chart for the first time."""
    return recommendations.backtest_recommendations(
        read_silver(spark, data_dir), cutoff
    )


def country_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country-weeks into four clusters by category mix."""
    return tastes.cluster_by_category_mix(read_silver(spark, data_dir))


def trending_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from titles and descriptions, with their weekly chart share per country."""
    return topics.compute_weekly_topic_shares(read_silver(spark, data_dir))
