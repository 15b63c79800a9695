"""Channel reports. The data can be heavily skewed toward one channel, so each report
pre-aggregates by channel and at least one other key."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    element_at,
    expr,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    unix_date,
)

from chartlake import schemas
from chartlake.analytics.base import DATE_COLUMN, filter_valid_channel_rows
from chartlake.functions.dates import week_start
from chartlake.operators.ratings import bradley_terry
from chartlake.operators.similarity import SimilarityThreshold, find_similarity_groups


def compute_rolling_momentum(silver_df: DataFrame) -> DataFrame:
    """Compare each channel's chart slots in the last seven days with the seven days before.

    The rolling distinct video count avoids collecting sets: each appearance emits +1 on its date
    and -1 after seven days or at the video's next appearance, whichever comes first. A running sum
    of these deltas per channel gives the count.
    """
    appearances_df = (
        filter_valid_channel_rows(silver_df)
        .groupBy("channel_id", "video_id", DATE_COLUMN)
        .count()
    )
    next_date = lead(DATE_COLUMN).over(
        Window.partitionBy("channel_id", "video_id").orderBy(DATE_COLUMN)
    )
    has_video_id = col("video_id").isNotNull().cast("int")
    deltas = stack(
        lit(2),
        DATE_COLUMN,
        "count",
        has_video_id,
        "expiry",
        lit(0).cast("bigint"),
        -has_video_id,
    )
    daily_df = (
        appearances_df.withColumn("expiry", least(date_add(DATE_COLUMN, 7), next_date))
        .select("channel_id", deltas.alias(DATE_COLUMN, "slots", "step"))
        .groupBy("channel_id", DATE_COLUMN)
        .agg(F.sum("slots").alias("chart_slots"), F.sum("step").alias("step"))
        .withColumn("day_no", unix_date(DATE_COLUMN))
    )
    date_window = Window.partitionBy("channel_id").orderBy("day_no")
    rolling_df = daily_df.select(
        "channel_id",
        DATE_COLUMN,
        "chart_slots",
        F.sum("chart_slots").over(date_window.rangeBetween(-6, 0)).alias("slots_7d"),
        F.sum("step").over(date_window).alias("videos_7d"),
        F.sum("chart_slots")
        .over(date_window.rangeBetween(-13, -7))
        .alias("slots_prior_7d"),
    )
    return (
        rolling_df.filter(col("chart_slots") > 0)
        .fillna({"slots_prior_7d": 0})
        .withColumn("momentum", try_divide("slots_7d", "slots_prior_7d"))
    )


def compute_cohort_retention(silver_df: DataFrame) -> DataFrame:
    """Compute weekly channel retention, with cohorts defined by the week a channel first charted."""
    valid_df = filter_valid_channel_rows(silver_df)
    active_df = (
        valid_df.select("channel_id", week_start(DATE_COLUMN))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("channel_id"))
        )
        .groupBy("cohort_week", "week_start")
        .count()
    )
    cohorts_df = active_df.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week_start", "count"))).alias("active")
    )
    weeks = sequence("cohort_week", "last_day", expr("INTERVAL 7 DAYS"))
    cohort_size = element_at("active", col("cohort_week"))
    active_channels = coalesce(try_element_at("active", col("week")), lit(0))
    return (
        cohorts_df.withColumn("last_day", valid_df.agg(F.max(DATE_COLUMN)).scalar())
        .select("*", posexplode(weeks).alias("weeks_since", "week"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_channels.alias("active_channels"),
            (active_channels / cohort_size).alias("retention"),
        )
    )


def find_audience_groups(
    silver_df: DataFrame, threshold: Fraction = Fraction(2, 5), min_shared: int = 3
) -> DataFrame:
    """Group channels linked, directly or transitively, by frequent co-occurrence in charts."""
    entries_df = filter_valid_channel_rows(silver_df).select(
        col("channel_id").alias("owner"), *schemas.CHART_KEY
    )
    groups_df = find_similarity_groups(
        entries_df, schemas.CHART_KEY, SimilarityThreshold(threshold, min_shared)
    )
    return groups_df.withColumnRenamed("owner", "channel_id")


def compute_strength_ratings(silver_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit Bradley-Terry ratings to ranks in shared charts, making channels comparable across markets."""
    best_ranks_df = (
        filter_valid_channel_rows(silver_df)
        .groupBy(*schemas.CHART_KEY, col("channel_id").alias("player"))
        .agg(F.min("rank").alias("place"))
    )
    ratings_df = bradley_terry(best_ranks_df, schemas.CHART_KEY, iterations)
    return ratings_df.withColumnRenamed("player", "channel_id")
