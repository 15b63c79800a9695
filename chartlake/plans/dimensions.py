"""Update the five Gold dimensions from Silver. All jobs are idempotent."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc_nulls_last, lit, when

from chartlake.functions.nulls import all_not_null
from chartlake.operators.dimensions import (
    InsertOnlyDimension,
    build_missing_calendar_rows,
)
from chartlake.operators.history import Scd2History
from chartlake.operators.intervals import count_overlapping_pairs
from chartlake.operators.ranking import first_per_group
from chartlake.scratch import materialize, materialize_as_table
from chartlake.sources.lake import GoldStore
from chartlake.sources.tables import AppendTable, BucketedTable

# The region assigned to every country.
REGION = "MENA"

CHANNEL_DAY_KEY = ("channel_id", "valid_from")

_FIRST_RUN_ORDER = ("ingestion_date", "ingestion_timestamp")

VIDEOS = InsertOnlyDimension(
    "video_key", "video_id", ("ingestion_date", "country_code")
)
CATEGORIES = InsertOnlyDimension(
    "category_key", "category_id", (*_FIRST_RUN_ORDER, "category_name")
)
COUNTRIES = InsertOnlyDimension(
    "country_key", "country_code", (*_FIRST_RUN_ORDER, "country_name")
)
CHANNELS = Scd2History(
    "channel_id", ("channel_name",), key="channel_key", null_is_empty=True
)


class ChannelHistoryError(ValueError):
    """A channel has overlapping versions, or does not have exactly one current version."""


def build_dimension_jobs(
    silver: DataFrame,
    category_summary: DataFrame,
    gold: GoldStore,
    with_texts: DataFrame | None = None,
) -> list[Callable[[], None]]:
    """Return independent jobs that load the four insert-only dimensions.

    `category_summary` must include the first observation of each category on each date in `silver`.
    Only videos need titles and descriptions; `silver` may omit them if `with_texts` provides them.
    """
    return [
        partial(
            extend_videos, silver if with_texts is None else with_texts, gold.dim_video
        ),
        partial(extend_countries, silver, gold.dim_country),
        partial(extend_categories, category_summary, gold.dim_category),
        partial(extend_dates, category_summary, gold.dim_date),
    ]


def extend_videos(silver: DataFrame, dimension: AppendTable) -> None:
    """Insert new videos as of their first chart date. Rows for existing videos are not shuffled."""
    if dimension.exists():
        silver = VIDEOS.narrow_down(dimension.read(), silver)
    _insert_new_members(dimension, VIDEOS, silver)


def extend_categories(silver: DataFrame, dimension: AppendTable) -> None:
    """Insert new categories, using the name from their earliest run."""
    observations = silver.select(
        "category_id", "category_name", *_FIRST_RUN_ORDER
    ).distinct()
    _insert_new_members(dimension, CATEGORIES, observations)


def extend_countries(silver: DataFrame, dimension: AppendTable) -> None:
    """Insert new countries, using the name from their earliest run."""
    observations = silver.select(
        "country_code", "country_name", *_FIRST_RUN_ORDER
    ).distinct()
    _insert_new_members(
        dimension, COUNTRIES, observations.withColumn("region", lit(REGION))
    )


def extend_dates(silver: DataFrame, dimension: AppendTable) -> None:
    """Insert new chart dates. Gaps between observed dates are not filled."""
    new_dates = build_missing_calendar_rows(dimension.read(), silver, "ingestion_date")
    _append_if_not_empty(dimension, materialize(new_dates))


def get_daily_channel_names(silver: DataFrame) -> DataFrame:
    """Return the latest run's name for each channel and day, breaking ties by name descending."""
    observations = silver.select(
        "channel_id",
        col("ingestion_date").alias("valid_from"),
        "channel_name",
        "ingestion_timestamp",
    )
    return deduplicate_daily_names(
        observations.filter(all_not_null("channel_id", "valid_from"))
    )


def deduplicate_daily_names(candidates: DataFrame) -> DataFrame:
    """Keep one name per channel and day. Also accepts daily names combined from several batches."""
    return first_per_group(candidates, CHANNEL_DAY_KEY, daily_name_order())


def daily_name_order() -> list[Column]:
    """Return the sort order used to deduplicate a channel's names within a day."""
    return [desc_nulls_last("ingestion_timestamp"), desc_nulls_last("channel_name")]


def merge_channels(
    daily_names: DataFrame,
    dimension: BucketedTable,
    initial_valid_from: datetime.date | None = None,
) -> None:
    """Insert an SCD Type 2 version for each rename and each new channel in `daily_names`.

    Superseded versions are closed. New channels are valid from `initial_valid_from` if given,
    otherwise from their first observed date.
    """
    key_high_water_mark = dimension.spent_keys.read()
    dimension.replace(
        CHANNELS.merge(
            dimension.read(), daily_names, initial_valid_from, key_high_water_mark
        )
    )


def preview_channel_merge(silver: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Preview `merge_channels`, classifying each channel as new, changed, unchanged or absent."""
    current = CHANNELS.current(dim_channel).select(
        "channel_id",
        col("channel_key").alias("current_key"),
        col("channel_name").alias("current_name"),
    )
    daily_names = get_daily_channel_names(silver)
    pending = CHANNELS.pending_versions(dim_channel, daily_names)
    first_change = first_per_group(pending, ["channel_id"], ["valid_from"]).select(
        "channel_id",
        col("channel_name").alias("new_name"),
        col("valid_from").alias("effective_date"),
    )
    observed = daily_names.select(
        "channel_id", lit(True).alias("is_observed")
    ).distinct()
    status = (
        when(col("current_key").isNull(), "new")
        .when(col("is_observed").isNull(), "absent")
        .when(col("effective_date").isNotNull(), "changed")
        .otherwise("unchanged")
    )
    channels = current.join(
        observed.join(first_change, "channel_id", "left"), "channel_id", "full"
    )
    return channels.withColumn("status", status).select(
        "channel_id",
        "status",
        "current_key",
        "current_name",
        "new_name",
        "effective_date",
    )


def repair_channels(dimension: BucketedTable) -> DataFrame:
    """Rewrite the dimension without gaps, overlaps or superseded versions.

    Returns every version with its repair `action`. Use `restatement.repair_history` instead if
    facts may reference the superseded versions.
    """
    repair_results = materialize_as_table(CHANNELS.repair(dimension.read()))
    dimension.replace(repair_results.filter(col("action") != "dropped"))
    return repair_results


def validate_channel_history(dim_channel: DataFrame) -> None:
    """Raise `ChannelHistoryError` unless every channel has one current version and no overlaps."""
    overlapping = count_overlapping_pairs(dim_channel, "channel_id").filter("pairs > 0")
    violation = (
        find_current_version_violations(dim_channel)
        .union(overlapping.select("channel_id"))
        .first()
    )
    if violation:
        raise ChannelHistoryError(
            f"The history of channel {violation.channel_id!r} is inconsistent."
        )


def find_current_version_violations(dim_channel: DataFrame) -> DataFrame:
    """Return the ids of channels that do not have exactly one current version."""
    current_counts = dim_channel.groupBy("channel_id").agg(
        count_if("is_current").alias("current")
    )
    return current_counts.filter(col("current") != 1).select("channel_id")


def _insert_new_members(
    dimension: AppendTable, spec: InsertOnlyDimension, observations: DataFrame
) -> None:
    members = spec.new_members(
        dimension.read(), observations, dimension.spent_keys.read()
    )
    _append_if_not_empty(dimension, members)


def _append_if_not_empty(dimension: AppendTable, members: DataFrame) -> None:
    if not members.isEmpty():
        dimension.append(members)
