"""Reports over the star schema. Facts with no matching row in a required dimension are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    hour,
    least,
    lit,
    max_by,
    unix_date,
    weekday,
    when,
)

from chartlake.analytics.base import DATE_COLUMN
from chartlake.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    to_utc_timestamp_ntz,
    week_start,
)
from chartlake.operators.percentiles import exact_percentiles
from chartlake.operators.ranking import first_per_group, top_n_per_group
from chartlake.star import StarSchema


def get_top_channels(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return each country's top channels. A renamed channel is counted once, under its latest name."""
    totals_df = (
        star.facts("country_code", "channel_id")
        .groupBy("country_code", "channel_id")
        .agg(
            count("*").alias("chart_slots"),
            count_distinct("video_key").alias("videos"),
            count_distinct(DATE_COLUMN).alias("days"),
            F.min("rank").alias("best_rank"),
        )
    )
    order_by = [desc("chart_slots"), desc("videos"), "channel_id"]
    top_df = top_n_per_group(totals_df, ["country_code"], order_by, limit)
    latest_name = max_by("channel_name", "channel_key").alias("channel_name")
    names_df = star.table("dim_channel").groupBy("channel_id").agg(latest_name)
    measures = ("chart_slots", "videos", "days", "best_rank")
    return top_df.join(names_df, "channel_id").select(
        "country_code", "position", "channel_id", "channel_name", *measures
    )


def compute_category_mix(star: StarSchema) -> DataFrame:
    """Compute each category's share of chart slots per country and week, and its prior-week share."""
    key_cols = ("country_code", "week_start", "category_id", "category_name")
    counts_df = (
        star.facts()
        .groupBy("country_key", week_start(DATE_COLUMN), "category_key")
        .count()
    )
    weekly_df = star.look_up(
        counts_df, "country_code", "category_id", "category_name"
    ).select(*key_cols, col("count").alias("chart_slots"))

    def sum_slots(lag_days: int, *partition_cols: str) -> Column:
        week_window = Window.partitionBy("country_code", *partition_cols).orderBy(
            unix_date("week_start")
        )
        return F.sum("chart_slots").over(week_window.rangeBetween(-lag_days, -lag_days))

    return weekly_df.withColumn("share", col("chart_slots") / sum_slots(0)).withColumn(
        "previous_share", coalesce(sum_slots(7, "category_id"), lit(0)) / sum_slots(7)
    )


def compute_subtotals(star: StarSchema) -> DataFrame:
    """Compute a cube over month, country and category, with exact distinct video counts.

    `level` is the grouping ID: it adds 4, 2 and 1 when month, country and category are rolled up.
    Facts are pre-aggregated per video so that the cube expands video rows rather than fact rows.
    """
    group_cols = ("month_start", "country_code", "category_id")
    video_totals_df = (
        star.facts("full_date", "country_code", "category_id")
        .withColumn("month_start", month_start("full_date"))
        .groupBy(*group_cols, "video_key")
        .agg(
            count("*").alias("slots"),
            count_if(col("rank") <= 10).alias("top_ten"),
            F.sum("rank").alias("rank_sum"),
        )
    )
    measures = {
        "chart_slots": F.sum("slots"),
        "top_ten_slots": F.sum("top_ten"),
        "videos": count_distinct("video_key"),
        "mean_rank": F.sum("rank_sum") / F.sum("slots"),
    }
    cube_df = video_totals_df.cube(*group_cols).agg(
        grouping_id().cast("int").alias("level"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube_df.select("level", *group_cols, *measures)


def compute_engagement(star: StarSchema) -> DataFrame:
    """Compute likes and comments per view, by category and video length.

    Counts are cumulative and repeated across countries, so only each video's latest fact is used.
    """
    latest_df = first_per_group(
        star.facts("category_id"),
        ["video_key"],
        [desc(DATE_COLUMN), "country_key", desc("date_key")],
    )
    seconds = col("duration_seconds")
    length_band = (
        when(seconds <= 0, "unknown")
        .when(seconds <= 60, "short")
        .when(seconds <= 1200, "medium")
        .otherwise("long")
    )
    length_bands_df = star.table("dim_video").select(
        "video_key", length_band.alias("length_band")
    )

    def rate_per_view(metric_col: str) -> Column:
        is_valid = (col("view_count") > 0) & col(metric_col).isNotNull()
        metric_total, view_total = (
            F.sum(when(is_valid, col(name).cast("double")))
            for name in (metric_col, "view_count")
        )
        return metric_total / view_total

    return (
        latest_df.join(length_bands_df, "video_key")
        .groupBy("category_id", "length_band")
        .agg(
            count("*").alias("videos"),
            F.sum("view_count").alias("total_views"),
            rate_per_view("like_count").alias("like_rate"),
            rate_per_view("comment_count").alias("comment_rate"),
            count_if(col("like_count").isNull()).alias("hidden_likes"),
        )
    )


def compute_hours_to_chart(star: StarSchema) -> DataFrame:
    """Compute median and p90 hours from publication to first chart entry, by country and category."""
    first_entries_df = first_per_group(
        star.facts("country_code", "category_id"),
        ["video_key", "country_code"],
        ["ingestion_timestamp", "date_key"],
    )
    hours = micros_between("published_at", "ingestion_timestamp") / MICROS_PER_HOUR
    hours_to_chart_df = first_entries_df.join(
        star.table("dim_video"), "video_key"
    ).select("country_code", "category_id", "video_key", hours.alias("hours"))
    return exact_percentiles(
        hours_to_chart_df,
        ["country_code", "category_id"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        [
            count("*").alias("debuts"),
            count_if(col("hours") < 0).alias("before_publication"),
        ],
    )


def summarize_by_publish_time(star: StarSchema) -> DataFrame:
    """Summarize chart performance by UTC weekday (1 is Monday) and hour of publication."""
    video_stats_df = (
        star.facts()
        .groupBy("video_key")
        .agg(count("*").alias("slots"), F.min("rank").alias("best_rank"))
    )
    published_df = star.table("dim_video").filter(col("published_at").isNotNull())
    published_utc = to_utc_timestamp_ntz("published_at")
    return (
        video_stats_df.join(published_df, "video_key")
        .groupBy(
            (weekday(published_utc) + 1).alias("weekday"),
            hour(published_utc).alias("hour"),
        )
        .agg(
            count("*").alias("videos"),
            F.sum("slots").alias("chart_slots"),
            (count_if(col("best_rank") <= 10) / count("*")).alias("top_ten_share"),
            avg("best_rank").alias("mean_best_rank"),
        )
    )


def compute_channel_concentration(star: StarSchema) -> DataFrame:
    """Compute channel concentration (Herfindahl-Hirschman index) per country and month.

    Channels with the same slot count are first grouped into one tier. A month of n facts has fewer
    than sqrt(2n) tiers, which keeps the window partitions for the running total small.
    """
    group_cols = ("country_code", "month_start")
    version_counts_df = (
        star.facts()
        .groupBy("country_key", month_start(DATE_COLUMN), "channel_key")
        .count()
    )
    tiers_df = (
        star.look_up(version_counts_df, "country_code", "channel_id")
        .groupBy(*group_cols, "channel_id")
        .agg(F.sum("count").alias("slots"))
        .groupBy(*group_cols, "slots")
        .agg(count("*").alias("members"))
    )
    slots = col("slots")
    channel_count = col("members")
    total_slots = col("chart_slots")
    month_window = Window.partitionBy(*group_cols)
    tier_slots = slots * channel_count
    tiers_df = tiers_df.withColumns(
        {
            "chart_slots": F.sum(tier_slots).over(month_window),
            "held_above": F.sum(tier_slots).over(month_window.orderBy(desc("slots")))
            - tier_slots,
        }
    )
    channels_needed = greatest(
        ceil((total_slots / 2 - col("held_above")) / slots), lit(0)
    )
    return tiers_df.groupBy(*group_cols, "chart_slots").agg(
        F.sum(channel_count).alias("channels"),
        F.sum(channel_count * F.pow(slots / total_slots, 2)).alias("concentration"),
        F.max(slots / total_slots).alias("top_share"),
        F.sum(least(channel_count, channels_needed)).alias("channels_for_half"),
    )
