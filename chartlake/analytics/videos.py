"""Per-video analytics: country reach, edit history and view counts.

Rows are aggregated to one per video and day before any window function, so a video that charts in
every country does not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from chartlake import schemas
from chartlake.analytics.base import (
    DATE_COLUMN,
    get_first_chart_entries,
    filter_valid_video_rows,
    get_daily_view_counts,
)
from chartlake.functions.text import concat_matching_names
from chartlake.operators.history import Scd2History
from chartlake.operators.ranking import first_per_group, top_n_per_group

VIDEO_HISTORY = Scd2History(
    "video_id",
    (
        "title",
        "description",
        "category_id",
        "duration_seconds",
        "definition",
        "caption",
    ),
)


def summarize_lifetimes(silver: DataFrame) -> DataFrame:
    """Return one row per video with its lifetime chart statistics."""
    valid_rows = filter_valid_video_rows(silver)
    daily_stats = valid_rows.groupBy("video_id", DATE_COLUMN).agg(
        count("*").alias("slots"),
        count_if(col("rank") == 1).alias("wins"),
        F.min(struct("rank", DATE_COLUMN, "country_code")).alias("best"),
        F.max("view_count").alias("views"),
        min_by("title", "country_code").alias("title"),
    )
    lifetime_stats = daily_stats.groupBy("video_id").agg(
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
        count("*").alias("days_trending"),
        F.sum("slots").alias("chart_slots"),
        F.sum("wins").alias("first_places"),
        F.min("best").alias("best"),
        F.max("views").alias("peak_views"),
        max_by("title", DATE_COLUMN).alias("latest_title"),
    )
    country_counts = valid_rows.groupBy("video_id").agg(
        count_distinct("country_code").alias("countries")
    )
    return lifetime_stats.join(country_counts, "video_id").select(
        "video_id",
        "first_date",
        "last_date",
        "days_trending",
        "countries",
        "chart_slots",
        "first_places",
        col("best.rank").alias("best_rank"),
        col(f"best.{DATE_COLUMN}").alias("best_date"),
        col("best.country_code").alias("best_country"),
        "peak_views",
        "latest_title",
    )


def build_edit_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of video attributes, which the insert-only dimension lacks."""
    daily_snapshots = first_per_group(
        filter_valid_video_rows(silver).withColumnRenamed(DATE_COLUMN, "valid_from"),
        ["video_id", "valid_from"],
        [desc("ingestion_timestamp"), "country_code"],
    )
    version_window = Window.partitionBy("video_id").orderBy("valid_from")
    version = row_number().over(version_window)
    changed = {
        name: ~col(name).eqNullSafe(lag(name).over(version_window))
        for name in VIDEO_HISTORY.tracked
    }
    return VIDEO_HISTORY.versions(daily_snapshots).select(
        "video_id",
        version.alias("version"),
        "valid_from",
        "valid_to",
        "title",
        "category_id",
        when(version > 1, concat_matching_names(changed)).alias("changed_attributes"),
    )


def compute_title_edit_effects(silver: DataFrame) -> DataFrame:
    """Compute the views gained per day before and after each title change.

    Only days with a view count are used. The interval in which the title changed cannot be
    attributed to either title, so the intervals before and after it are compared. A rate is null
    if its interval does not exist or also contains a title change.
    """
    latest_first = struct(-unix_micros("ingestion_timestamp"), "country_code")
    daily_views = (
        filter_valid_video_rows(silver)
        .filter(col("view_count").isNotNull())
        .groupBy("video_id", DATE_COLUMN)
        .agg(
            F.max("view_count").alias("views"),
            min_by("title", latest_first).alias("title"),
        )
    )
    date_window = Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    lag_columns = {
        "previous_date": DATE_COLUMN,
        "previous_views": "views",
        "old_title": "title",
    }
    intervals = daily_views.withColumns(
        {name: lag(source).over(date_window) for name, source in lag_columns.items()}
    )
    is_unchanged = col("title").eqNullSafe(col("old_title"))
    same_title_rate = when(is_unchanged, _views_per_day())
    rate_columns = {
        "pace_before": lag(same_title_rate).over(date_window),
        "pace_after": lead(same_title_rate).over(date_window),
    }
    edits = intervals.withColumns(rate_columns).filter(
        col("previous_date").isNotNull() & ~is_unchanged
    )
    return edits.select(
        "video_id",
        DATE_COLUMN,
        "old_title",
        col("title").alias("new_title"),
        *rate_columns,
    )


def compute_country_spread(silver: DataFrame) -> DataFrame:
    """Count new and cumulative countries per day for videos that chart in at least two countries."""
    daily_entries = (
        get_first_chart_entries(silver)
        .groupBy("video_id", "arrival_date")
        .agg(
            count("*").alias("new_countries"),
            F.min(struct("entry_rank", "country_code")).alias("best"),
        )
    )
    video_window = Window.partitionBy("video_id")
    cumulative_window = video_window.orderBy("arrival_date")
    multi_country = daily_entries.withColumn(
        "reach", F.sum("new_countries").over(video_window)
    ).filter("reach > 1")
    return multi_country.select(
        "video_id",
        "arrival_date",
        datediff("arrival_date", F.min("arrival_date").over(cumulative_window)).alias(
            "days_since_first"
        ),
        "new_countries",
        F.sum("new_countries").over(cumulative_window).alias("countries_reached"),
        col("best.country_code").alias("best_entry_country"),
        col("best.entry_rank").alias("best_entry_rank"),
    )


def compute_view_gains(silver: DataFrame) -> DataFrame:
    """Compute views gained per video and calendar day, interpolating linearly across gaps."""
    date_range = sequence(date_add("previous_date", 1), DATE_COLUMN)
    return (
        get_daily_view_counts(silver)
        .withColumn("day", explode(date_range))
        .select(
            "video_id",
            "day",
            when(col("day") == col(DATE_COLUMN), col("views")).alias("views"),
            _views_per_day().alias("views_gained"),
            (_days_since_previous() > 1).alias("is_estimated"),
        )
    )


def get_fastest_rising(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` videos in each chart by views gained since the previous day."""
    gains = (
        get_daily_view_counts(silver)
        .filter((_days_since_previous() == 1) & (col("views") > col("previous_views")))
        .select(
            "video_id",
            DATE_COLUMN,
            (col("views") - col("previous_views")).alias("views_gained"),
        )
    )
    order_by = [desc("views_gained"), "rank", "video_id"]
    top_videos = top_n_per_group(
        silver.join(gains, ["video_id", DATE_COLUMN]),
        schemas.CHART_KEY,
        order_by,
        limit,
    )
    return top_videos.select(
        *schemas.CHART_KEY, "position", "video_id", "rank", "views_gained"
    )


def detect_view_anomalies(
    silver: DataFrame, drop_percent: int = 1, surge_factor: int = 5
) -> DataFrame:
    """Find view counts that fell over `drop_percent`, or whose daily gain rose over `surge_factor`-fold.

    Both comparisons are cross-multiplied to avoid division, so they are exact at the threshold.
    """
    date_window = Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    prev_gain, prev_days = (
        lag(value).over(date_window) for value in (_view_gain(), _days_since_previous())
    )
    is_drop = _to_decimal("views") * 100 < _to_decimal("previous_views") * (
        100 - drop_percent
    )
    exceeds_surge_factor = (
        _view_gain() * prev_days > surge_factor * prev_gain * _days_since_previous()
    )
    anomaly_kind = when(is_drop, "drop").when(
        (prev_gain > 0) & exceeds_surge_factor, "surge"
    )
    classified = get_daily_view_counts(silver).withColumns(
        {"kind": anomaly_kind, "pace": _views_per_day()}
    )
    return classified.filter(col("kind").isNotNull()).select(
        "video_id",
        DATE_COLUMN,
        "kind",
        "views",
        "previous_date",
        "previous_views",
        "pace",
    )


def _to_decimal(column_name: str) -> Column:
    return col(column_name).cast("decimal(20, 0)")


def _view_gain() -> Column:
    return _to_decimal("views") - _to_decimal("previous_views")


def _days_since_previous() -> Column:
    return datediff(DATE_COLUMN, "previous_date")


def _views_per_day() -> Column:
    return _view_gain().cast("double") / _days_since_previous()
