"""Approximate aggregations using sketches: a single pass, with shuffle size independent of data volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from chartlake import schemas
from chartlake.analytics.base import DATE_COLUMN, filter_valid_channel_rows
from chartlake.functions.dates import week_start
from chartlake.functions.nulls import all_not_null
from chartlake.sources.tables import BucketedTable

# 2**14 registers give distinct counts a standard error of about 0.8%, in at most 16 KB.
_HLL_LG_CONFIG_K = 14

# Quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000

# The error in frequent-item counts is less than 0.1% of the row count.
_MAX_ITEMS_TRACKED = 6000

_DAILY_SKETCH_SCHEMA = schemas.record(
    category_id=schemas.TEXT,
    ingestion_date=schemas.DATE,
    chart_slots=schemas.BIGINT,
    videos=BinaryType(),
)


def estimate_distinct_reach(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct video and channel counts per category and week, per category, and overall.

    The subtotals merge the weekly sketches, so the rows are read and hashed only once.
    """
    weekly_df = (
        silver_df.filter(all_not_null("category_id", DATE_COLUMN))
        .groupBy("category_id", week_start(DATE_COLUMN))
        .agg(
            count("*").alias("slots"),
            _build_hll_sketch("video_id").alias("videos"),
            _build_hll_sketch("channel_id").alias("channels"),
        )
    )
    return weekly_df.rollup("category_id", "week_start").agg(
        F.sum("slots").alias("chart_slots"),
        _estimate_distinct_count(col("videos")).alias("approx_videos"),
        _estimate_distinct_count(col("channels")).alias("approx_channels"),
    )


class DailyVideoSketches(BucketedTable):
    """A table with one mergeable HyperLogLog sketch of charted video IDs per category and day."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, _DAILY_SKETCH_SCHEMA, DATE_COLUMN)

    def update(self, silver_df: DataFrame) -> None:
        """Rebuild the sketches for the dates in `silver_df`, leaving other dates unchanged."""
        sketches_df = (
            silver_df.filter(all_not_null("video_id", "category_id", DATE_COLUMN))
            .groupBy("category_id", DATE_COLUMN)
            .agg(
                count("*").alias("chart_slots"),
                _build_hll_sketch("video_id").alias("videos"),
            )
        )
        self.replace_entities(sketches_df, silver_df.select(DATE_COLUMN).distinct())

    def rolling_videos(self, window_days: tuple[int, ...] = (7, 28)) -> DataFrame:
        """Estimate rolling distinct video counts per category and day, using only stored sketches."""
        age = col("age")
        return (
            self.read()
            .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
            .groupBy("category_id", date_add(DATE_COLUMN, age).alias(DATE_COLUMN))
            .agg(
                F.max(when(age == 0, col("chart_slots"))).alias("chart_slots"),
                *[
                    _estimate_distinct_count(when(age < days, col("videos"))).alias(
                        f"approx_videos_{days}d"
                    )
                    for days in window_days
                ],
            )
            .filter(col("chart_slots").isNotNull())
        )


def estimate_view_quantiles(
    silver_df: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate view count quantiles of chart entries per category, for the top ten and the rest."""
    tier = when(col("rank") <= 10, "top_ten").otherwise("rest")
    quantiles = percentile_approx(
        "view_count", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        silver_df.filter(col("view_count").isNotNull())
        .groupBy("category_id", tier.alias("tier"))
        .agg(
            count("*").alias("observations"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_dominant_channels(silver_df: DataFrame) -> DataFrame:
    """Find channels that hold at least 1% of a week's chart slots, with estimated counts.

    Filters at 0.75% to avoid false negatives: the margin below 1% exceeds the sketch's error bound.
    """
    min_share = 0.0075
    # Upper bound on the number of channels above the threshold, even with worst-case error.
    max_channels = lit(200)
    top_k = call_function(
        "approx_top_k", col("channel_id"), max_channels, lit(_MAX_ITEMS_TRACKED)
    )
    channel_counts = inline("frequent").alias("channel_id", "approx_slots")
    return (
        filter_valid_channel_rows(silver_df)
        .groupBy(week_start(DATE_COLUMN))
        .agg(top_k.alias("frequent"), count("*").alias("week_slots"))
        .select("week_start", channel_counts, "week_slots")
        .filter(col("approx_slots") >= min_share * col("week_slots"))
    )


def _build_hll_sketch(id_col: str) -> Column:
    # Hash first because HLL sketches ignore empty strings, which are valid IDs here.
    hashed_id = when(col(id_col).isNotNull(), xxhash64(id_col))
    return hll_sketch_agg(hashed_id, _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
