"""Common Silver transformations used by most reports and models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, min_by, row_number

from chartlake import schemas
from chartlake.functions.nulls import all_not_null

DATE_COLUMN = "ingestion_date"


def filter_valid_video_rows(silver_df: DataFrame) -> DataFrame:
    """Return rows with a non-null video ID and ingestion date."""
    return silver_df.filter(all_not_null("video_id", DATE_COLUMN))


def filter_valid_channel_rows(silver_df: DataFrame) -> DataFrame:
    """Return rows with a non-null channel ID and ingestion date."""
    return silver_df.filter(all_not_null("channel_id", DATE_COLUMN))


def with_chart_sequence(df: DataFrame) -> DataFrame:
    """Add `chart_no`, `previous_date` and `next_date` from each country's sequence of charts.

    Numbering charts instead of days keeps a failed fetch from looking like an exit from the chart.
    """
    date_window = Window.partitionBy("country_code").orderBy(DATE_COLUMN)
    sequence_cols = {
        "chart_no": row_number().over(date_window),
        "previous_date": lag(DATE_COLUMN).over(date_window),
        "next_date": lead(DATE_COLUMN).over(date_window),
    }
    charts_df = df.select(*schemas.CHART_KEY).distinct().withColumns(sequence_cols)
    return df.join(charts_df, list(schemas.CHART_KEY))


def get_daily_view_counts(silver_df: DataFrame) -> DataFrame:
    """Return cumulative `views` per video and day, with `previous_views` and `previous_date`.

    Every country reports the same global view count, so aggregate with max rather than sum.
    """
    valid_df = filter_valid_video_rows(silver_df).filter(col("view_count").isNotNull())
    daily_df = valid_df.groupBy("video_id", DATE_COLUMN).agg(
        F.max("view_count").alias("views")
    )
    date_window = Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    return daily_df.withColumns(
        {
            "previous_date": lag(DATE_COLUMN).over(date_window),
            "previous_views": lag("views").over(date_window),
        }
    )


def get_first_chart_entries(silver_df: DataFrame) -> DataFrame:
    """Return the `arrival_date` and `entry_rank` of each video's first chart entry per country."""
    return (
        filter_valid_video_rows(silver_df)
        .groupBy("video_id", "country_code")
        .agg(
            F.min(DATE_COLUMN).alias("arrival_date"),
            min_by("rank", DATE_COLUMN).alias("entry_rank"),
        )
    )
