"""Delete channels and their videos from every layer of a lake to fulfill a takedown request.

Exports and live streaming tables are outside these layers and must be rebuilt afterwards.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    size,
)
from pyspark.sql.types import VariantType

from chartlake import schemas
from chartlake.operators.days import get_distinct_dates
from chartlake.operators.joins import broadcast_if_small, join_null_safe
from chartlake.operators.keys import largest_key
from chartlake.plans.bronze import entries
from chartlake.scratch import materialize_as_table
from chartlake.session import run_concurrently
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.lake import Lake
from chartlake.sources.tables import AppendTable, RowMarker
from chartlake.star import FACT_TABLE

_CHANNEL_VIDEO_SCHEMA = schemas.record(channel_id=schemas.TEXT, video_id=schemas.TEXT)

_BODY_ID_PATTERN = r'"(?:channelId|id)"\s*:\s*"([^"]*)"'


def erase_channels(lake: Lake, channels: DataFrame) -> DataFrame:
    """Delete each `channel_id` in `channels` and every video ever associated with one of them.

    Returns row counts before and after, per table and date. Only partitions with deleted rows are
    rewritten; other files, and all remaining values and keys, are unchanged. Of the erased data,
    only the ids are retained, so that an interrupted job can be completed by rerunning it.
    """
    spark, gold = lake.spark, lake.gold
    channels = materialize_as_table(channels.select("channel_id").dropna().distinct())
    counts_before, videos = run_concurrently(
        spark,
        [
            partial(_count_stored_rows, lake),
            partial(_find_channel_videos, channels, lake),
        ],
    )
    mark_by_id = partial(
        _mark_matching_rows, [broadcast_if_small(channels), broadcast_if_small(videos)]
    )
    surrogate_keys = [
        materialize_as_table(
            table.read().join(ids, ids.columns, "left_semi").select(key_column)
        )
        for table, ids, key_column in [
            (gold.dim_channel, channels, "channel_key"),
            (gold.dim_video, videos, "video_key"),
        ]
    ]
    for dimension, erased_keys in zip(
        (gold.dim_channel, gold.dim_video), surrogate_keys
    ):
        dimension.spent_keys.raise_to(largest_key(erased_keys, *erased_keys.columns))

    def erase_gold() -> None:
        # Delete facts before their dimension rows to preserve referential integrity.
        gold.fact.remove(partial(_mark_matching_rows, surrogate_keys))
        gold.dim_video.remove(mark_by_id)
        gold.dim_channel.remove(mark_by_id)

    tables_with_ids = [
        lake.silver,
        lake.rejected_rows,
        lake.weekly_summary,
        gold.daily_names,
    ]
    run_concurrently(
        spark,
        [
            erase_gold,
            partial(_erase_bronze, lake.bronze, mark_by_id),
            partial(
                lake.failed_responses.remove,
                partial(_mark_matching_responses, channels.union(videos)),
            ),
            *[
                partial(table.remove, mark_by_id)
                for table in tables_with_ids
                if table.exists()
            ],
        ],
    )
    lake.publish("bronze_charts")
    lake.publish("silver_videos")
    gold.publish()

    join_keys = ["table_name", "ingestion_date"]
    counts_after = _count_stored_rows(lake).toDF(*join_keys, "rows_after")
    counts = join_null_safe(
        counts_before.toDF(*join_keys, "rows_before"), counts_after, join_keys, "left"
    ).fillna(0)
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    return counts.select(*join_keys, "rows_before", rows_removed, "rows_after")


def _find_channel_videos(channels: DataFrame, lake: Lake) -> DataFrame:
    """Record and return the video ids linked to `channels` in any layer or by an earlier erasure."""
    layers = [
        entries(lake.bronze.read_all(), *_CHANNEL_VIDEO_SCHEMA.names),
        lake.silver.read(),
        lake.gold.star.facts(*_CHANNEL_VIDEO_SCHEMA.names),
    ]
    id_pairs = reduce(
        DataFrame.union,
        [layer.select(*_CHANNEL_VIDEO_SCHEMA.names) for layer in layers],
    )
    erasure_log = AppendTable(
        lake.spark, f"{lake.root}/_erased_ids", _CHANNEL_VIDEO_SCHEMA
    )
    erasure_log.append_missing(
        id_pairs.dropna().distinct().join(channels, "channel_id"),
        _CHANNEL_VIDEO_SCHEMA.names,
    )
    logged_pairs = erasure_log.read().join(channels, "channel_id")
    return materialize_as_table(logged_pairs.select("video_id").distinct())


def _mark_matching_rows(lookups: list[DataFrame], rows: DataFrame) -> DataFrame:
    """Set `is_removed` on `rows` matching any lookup. Skip lookups with columns not in `rows`."""
    rows = rows.withColumn("is_removed", lit(False))
    for lookup in lookups:
        if set(lookup.columns) <= set(rows.columns):
            rows = rows.join(
                lookup.withColumn("_listed", lit(True)), lookup.columns, "left"
            )
            is_removed = coalesce("_listed", "is_removed")
            rows = rows.withColumn("is_removed", is_removed).drop("_listed")
    return rows


def _mark_matching_responses(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Mark the `responses` whose body references one of `ids`, even if the JSON is malformed."""
    body_id = explode(regexp_extract_all("body", lit(_BODY_ID_PATTERN))).alias("id")
    matches = responses.select(*schemas.RESPONSE_KEY, body_id).join(
        ids.toDF("id"), "id", "left_semi"
    )
    return _mark_matching_rows([matches.drop("id").distinct()], responses)


def _erase_bronze(bronze: BronzeTable, mark_rows: RowMarker) -> None:
    """Remove the marked entries from their documents without deleting any document."""
    marked_entries = mark_rows(
        entries(bronze.read_all(), *_CHANNEL_VIDEO_SCHEMA.names)
    ).filter("is_removed")
    by_chart = marked_entries.groupBy(*schemas.BRONZE_FOLDER)
    charts = materialize_as_table(
        by_chart.agg(collect_set(array(*_CHANNEL_VIDEO_SCHEMA.names)).alias("gone"))
    )
    if not (dates := get_distinct_dates(charts, "date")):
        return
    documents = join_null_safe(
        bronze.on(dates).read(VariantType()), charts, schemas.BRONZE_FOLDER
    )
    retained_videos = F.filter(
        "videos",
        lambda entry: ~array_contains(
            "gone", array(*map(entry.getField, _CHANNEL_VIDEO_SCHEMA.names))
        ),
    )
    video_count = col("metadata.video_count") - coalesce(
        size("videos") - size(retained_videos), lit(0)
    )
    updates = {
        "metadata": col("metadata").withField("video_count", video_count),
        "videos": retained_videos,
    }
    bronze.replace_charts(documents.withColumns(updates))


def _count_stored_rows(lake: Lake) -> DataFrame:
    null_date = lit(None).cast("date")
    dates_by_table = {
        "bronze_charts": entries(lake.bronze.read_all(), "rank").select("date"),
        "silver_videos": lake.silver.read().select("ingestion_date"),
        "dim_video": lake.gold.dim_video.read().select(null_date),
        "dim_channel": lake.gold.dim_channel.read().select(null_date),
        FACT_TABLE: lake.gold.fact.read().select("ingestion_date"),
    }
    labeled_dfs = [
        df.select(lit(name), "*").toDF("table", "date")
        for name, df in dates_by_table.items()
    ]
    return materialize_as_table(
        reduce(DataFrame.union, labeled_dfs).groupBy("table", "date").count()
    )
