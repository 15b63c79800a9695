"""Weekly summary table by country and channel, refreshed incrementally by week."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, count_distinct, expr

from chartlake.functions.dates import week_start
from chartlake.functions.nulls import all_not_null
from chartlake.operators.days import is_in_dates
from chartlake.plans.facts import REQUIRED_IDS
from chartlake.sources.tables import PartitionedTable
from chartlake.star import StarSchema

_ID_COLUMNS = ("country_code", "channel_id", "video_id")
_ENTRY_COLUMNS = ("ingestion_date", *_ID_COLUMNS, "rank")


def get_gold_entries(star: StarSchema) -> DataFrame:
    """Return facts with their country, channel and video IDs, where all three resolve."""
    return star.facts(*_ID_COLUMNS).select(*_ENTRY_COLUMNS)


def get_entries_after_load(
    star: StarSchema, silver: DataFrame, dates: Collection[datetime.date]
) -> DataFrame:
    """Return `get_gold_entries` with the rows for `dates` replaced by valid `silver` rows."""
    unchanged = get_gold_entries(star).filter(~is_in_dates("ingestion_date", dates))
    return unchanged.union(
        silver.filter(all_not_null(*REQUIRED_IDS)).select(*_ENTRY_COLUMNS)
    )


def refresh_summary(
    summary: PartitionedTable, entries: DataFrame, dates: Collection[datetime.date]
) -> list[datetime.date]:
    """Recompute the weeks containing `dates` and return their start dates (Mondays).

    Only the `entries` for those weeks are read, and other partitions are left untouched.
    """
    week_starts = sorted({date - datetime.timedelta(date.weekday()) for date in dates})
    days = [
        start + datetime.timedelta(offset)
        for start in week_starts
        for offset in range(7)
    ]
    weekly_summary = build_weekly_summary(
        entries.filter(is_in_dates("ingestion_date", days))
    )
    summary.replace_values(weekly_summary, week_starts)
    return week_starts


def build_weekly_summary(entries: DataFrame) -> DataFrame:
    """Compute chart slots, distinct videos and days, and best rank by week, country and channel."""
    group_cols = ["week_start", "country_code", "channel_id"]
    # A weekday bitmask gives an exact day count without a second distinct aggregate.
    weekday_bit = expr("shiftleft(1, weekday(ingestion_date))")
    return (
        entries.withColumn("week_start", week_start("ingestion_date"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("chart_slots"),
            count_distinct("video_id").alias("videos"),
            bit_count(bit_or(weekday_bit)).cast("bigint").alias("days"),
            F.min("rank").alias("best_rank"),
        )
    )
