"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import (
    channels,
    charts,
    countries,
    dashboards,
    sketches,
    videos,
)
from chartlake.scratch import new_scratch_location
from chartlake.sources.inputs import read_countries, read_silver, read_star


def top_channels_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten channels from Gold."""
    return dashboards.get_top_channels(read_star(spark, data_dir))


def category_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of chart slots per country and week."""
    return dashboards.compute_category_mix(read_star(spark, data_dir))


def star_subtotals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals for every combination of month, country and category."""
    return dashboards.compute_subtotals(read_star(spark, data_dir))


def engagement_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes and comments per view, by category and video length."""
    return dashboards.compute_engagement(read_star(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hours from publication to first chart entry, by country and category."""
    return dashboards.compute_hours_to_chart(read_star(spark, data_dir))


def publish_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chart performance by weekday and hour of publication."""
    return dashboards.summarize_by_publish_time(read_star(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel concentration metrics per country and month."""
    return dashboards.compute_channel_concentration(read_star(spark, data_dir))


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's rank change since the country's previous chart."""
    return charts.compute_rank_movement(read_silver(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover between each country's consecutive charts."""
    return charts.compute_turnover(read_silver(spark, data_dir))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive chart appearances per video and country."""
    return charts.find_streaks(read_silver(spark, data_dir))


def chart_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of new chart entries, per category."""
    return charts.estimate_survival_curve(read_silver(spark, data_dir))


def chart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed country's missing date ranges, for planning backfills."""
    return charts.find_coverage_gaps(
        read_silver(spark, data_dir), read_countries(spark, data_dir)
    )


def regional_top_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all country charts into one top 50 per day."""
    return charts.build_regional_chart(read_silver(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags by chart slots per country and week."""
    return charts.get_top_hashtags(read_silver(spark, data_dir))


def video_trending_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each video's full chart history in one row."""
    return videos.summarize_lifetimes(read_silver(spark, data_dir))


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each video's title, description, category and format."""
    return videos.build_edit_history(read_silver(spark, data_dir))


def title_edit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title change with the video's daily view gain before and after."""
    return videos.compute_title_edit_effects(read_silver(spark, data_dir))


def cross_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each video spreads from the countries where it first charted to others."""
    return videos.compute_country_spread(read_silver(spark, data_dir))


def daily_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series of view gains per video."""
    return videos.compute_view_gains(read_silver(spark, data_dir))


def fastest_rising_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos in each chart by daily view gain."""
    return videos.get_fastest_rising(read_silver(spark, data_dir))


def view_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect view count drops and spikes that may indicate purged or purchased views."""
    return videos.detect_view_anomalies(read_silver(spark, data_dir))


def channel_rolling_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's chart slots in the last seven days with the seven days before."""
    return channels.compute_rolling_momentum(read_silver(spark, data_dir))


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly channel retention, with cohorts defined by the week a channel first charted."""
    return channels.compute_cohort_retention(read_silver(spark, data_dir))


def channel_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels that co-occur in charts and therefore compete for the same audience."""
    return channels.find_audience_groups(read_silver(spark, data_dir))


def channel_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's Bradley-Terry rating, based on its ranks in shared charts."""
    return channels.compute_strength_ratings(read_silver(spark, data_dir))


def country_chart_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly share of chart slots held by videos that chart nowhere else."""
    return countries.compute_locality(read_silver(spark, data_dir))


def country_chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five closest matches by video overlap, with its mean lead time in days."""
    return countries.find_similar_countries(read_silver(spark, data_dir))


def country_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries with high chart overlap into blocs."""
    return countries.find_country_blocs(read_silver(spark, data_dir))


def country_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PageRank influence scores based on which countries chart videos before others."""
    return countries.compute_influence_scores(read_silver(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts per category and week, with subtotals."""
    return sketches.estimate_distinct_reach(read_silver(spark, data_dir))


def approx_rolling_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 28-day distinct video counts per category from stored daily sketches."""
    sketch_table = sketches.DailyVideoSketches(
        spark, new_scratch_location(spark, "sketches")
    )
    sketch_table.update(read_silver(spark, data_dir))
    return sketch_table.rolling_videos()


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count quantiles per category, for the top ten and the rest."""
    return sketches.estimate_view_quantiles(read_silver(spark, data_dir))


def approx_dominant_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which channels hold at least 1% of a week's chart slots."""
    return sketches.find_dominant_channels(read_silver(spark, data_dir))
