"""Chart reports: rank movement, turnover, streaks, coverage gaps and aggregate rankings."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    min_by,
    product,
    row_number,
    when,
)

from chartlake import schemas
from chartlake.analytics.base import (
    DATE_COLUMN,
    filter_valid_video_rows,
    with_chart_sequence,
)
from chartlake.frames import create_small_df
from chartlake.functions.dates import week_start
from chartlake.functions.text import hashtags
from chartlake.operators.days import get_distinct_dates
from chartlake.operators.ranking import top_n_per_group


def compute_rank_movement(silver_df: DataFrame) -> DataFrame:
    """Label each entry `new`, `re_entry`, `up`, `down` or `same` relative to the previous chart."""
    video_window = Window.partitionBy("country_code", "video_id").orderBy(DATE_COLUMN)
    last_seen = lag(DATE_COLUMN).over(video_window)
    previous_rank = when(
        last_seen == col("previous_date"), lag("rank").over(video_window)
    )
    places_gained = previous_rank - col("rank")
    movement = (
        when(places_gained > 0, "up")
        .when(places_gained < 0, "down")
        .when(places_gained == 0, "same")
        .when(last_seen.isNotNull(), "re_entry")
        .otherwise("new")
    )
    return with_chart_sequence(filter_valid_video_rows(silver_df)).select(
        *schemas.CHART_KEY,
        "video_id",
        "rank",
        "previous_date",
        previous_rank.alias("previous_rank"),
        places_gained.alias("places_gained"),
        movement.alias("movement"),
    )


def compute_turnover(silver_df: DataFrame) -> DataFrame:
    """Count videos that entered, exited and stayed per chart, excluding each country's first chart."""
    charts_df = (
        compute_rank_movement(silver_df)
        .groupBy(*schemas.CHART_KEY, "previous_date")
        .agg(
            count("*").alias("size"),
            count("previous_rank").alias("stayed"),
            avg(F.abs("places_gained")).alias("mean_rank_shift"),
        )
    )
    previous_size = lag("size").over(
        Window.partitionBy("country_code").orderBy(DATE_COLUMN)
    )
    entered_count = col("size") - col("stayed")
    turnover_df = charts_df.select(
        *schemas.CHART_KEY,
        "previous_date",
        entered_count.alias("entered"),
        (previous_size - col("stayed")).alias("exited"),
        "stayed",
        (entered_count / col("size")).alias("turnover"),
        "mean_rank_shift",
    )
    return turnover_df.filter(col("previous_date").isNotNull())


def find_streaks(silver_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive chart appearances per video and country."""
    streak_cols = ("start_date", "end_date", "charts", "best_rank", "is_ongoing")
    return _aggregate_streaks(silver_df).select(
        "country_code", "video_id", "streak_no", *streak_cols
    )


def estimate_survival_curve(silver_df: DataFrame) -> DataFrame:
    """Estimate the probability that a new entry lasts more than `length` charts, per category.

    Uses the Kaplan-Meier estimator. Streaks that reach the country's latest chart are
    right-censored. Those in its first chart are excluded because their start was not observed.
    """
    streaks_df = _aggregate_streaks(silver_df)
    first_streaks_df = streaks_df.filter(
        "streak_no = 1 AND first_chart_no > 1 AND category_id IS NOT NULL"
    )
    length_counts_df = first_streaks_df.groupBy(
        "category_id", col("charts").alias("length")
    ).agg(
        count_if(~col("is_ongoing")).alias("ended"),
        count_if("is_ongoing").alias("censored"),
    )
    category_window = Window.partitionBy("category_id")
    at_risk = F.sum(col("ended") + col("censored")).over(
        category_window.orderBy(desc("length"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        category_window.orderBy("length")
    )
    return length_counts_df.withColumn("at_risk", at_risk).select(
        "category_id",
        "length",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def find_coverage_gaps(silver_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Find the date ranges, within Silver's span, for which a listed country has no chart.

    `outage_days` counts days on which no country has a chart. Gaps are derived from consecutive
    observed dates, with a sentinel date before and after the span, to avoid cross joining countries
    with the calendar.
    """
    dated_df = silver_df.filter(col(DATE_COLUMN).isNotNull())
    dates = sorted(get_distinct_dates(dated_df, DATE_COLUMN))
    one_day = datetime.timedelta(days=1)
    sentinel_dates = [dates[0] - one_day, dates[-1] + one_day] if dates else []
    calendar_df = create_small_df(
        silver_df.sparkSession,
        list(enumerate(sorted(dates + sentinel_dates))),
        schemas.record(day_no=schemas.BIGINT, ingestion_date=schemas.DATE),
    )

    country_codes_df = countries_df.select("country_code")
    coverage_df = (
        dated_df.select(*schemas.CHART_KEY)
        .distinct()
        .join(country_codes_df, "country_code", "left_semi")
    )
    sentinels_df = country_codes_df.withColumn(
        DATE_COLUMN, explode(lit(sentinel_dates).cast("array<date>"))
    )
    date_window = Window.partitionBy("country_code").orderBy(DATE_COLUMN)
    next_date = lead(DATE_COLUMN).over(date_window)
    missing_days = (datediff(next_date, DATE_COLUMN) - 1).cast("bigint")
    non_outage_days = lead("day_no").over(date_window) - col("day_no") - 1
    gaps_df = (
        coverage_df.unionByName(sentinels_df)
        .join(calendar_df, DATE_COLUMN)
        .select(
            "country_code",
            date_add(DATE_COLUMN, 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - non_outage_days).alias("outage_days"),
        )
    )
    return gaps_df.filter(col("missing_days") > 0)


def build_regional_chart(
    silver_df: DataFrame, size: int = schemas.CHART_SIZE
) -> DataFrame:
    """Combine all countries into one daily chart, scoring 50 points for rank 1 down to 1 for rank 50."""
    scored_df = (
        filter_valid_video_rows(silver_df)
        .filter(col("rank").between(1, schemas.CHART_SIZE))
        .groupBy(DATE_COLUMN, "video_id")
        .agg(
            F.sum(schemas.CHART_SIZE + 1 - col("rank")).alias("points"),
            count("*").alias("countries"),
            F.min("rank").alias("best_rank"),
        )
    )
    top_df = top_n_per_group(
        scored_df, [DATE_COLUMN], [desc("points"), desc("countries"), "video_id"], size
    )
    return top_df.select(
        DATE_COLUMN, "position", "video_id", "points", "countries", "best_rank"
    )


def get_top_hashtags(silver_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top hashtags by chart slots per country and week, from full titles and descriptions."""
    group_cols = ("country_code", "week_start")
    counts_df = (
        filter_valid_video_rows(silver_df)
        .filter(col("title").contains("#") | col("description").contains("#"))
        .withColumn("hashtag", explode(hashtags("title", "description")))
        .groupBy("country_code", week_start(DATE_COLUMN), "hashtag")
        .agg(
            count("*").alias("chart_slots"), count_distinct("video_id").alias("videos")
        )
    )
    top_df = top_n_per_group(
        counts_df, group_cols, [desc("chart_slots"), desc("videos"), "hashtag"], limit
    )
    return top_df.select(*group_cols, "position", "hashtag", "chart_slots", "videos")


def _aggregate_streaks(silver_df: DataFrame) -> DataFrame:
    video_window = Window.partitionBy("country_code", "video_id")
    # Gaps and islands: the number of charts a video has missed so far is constant within a streak.
    missed_charts = col("chart_no") - row_number().over(
        video_window.orderBy(DATE_COLUMN)
    )
    return (
        with_chart_sequence(filter_valid_video_rows(silver_df))
        .withColumn("missed", missed_charts)
        .groupBy("country_code", "video_id", "missed")
        .agg(
            F.min(DATE_COLUMN).alias("start_date"),
            F.max(DATE_COLUMN).alias("end_date"),
            count("*").alias("charts"),
            F.min("rank").alias("best_rank"),
            bool_or(col("next_date").isNull()).alias("is_ongoing"),
            F.min("chart_no").alias("first_chart_no"),
            min_by("category_id", DATE_COLUMN).alias("category_id"),
        )
        .withColumn("streak_no", row_number().over(video_window.orderBy("missed")))
    )
