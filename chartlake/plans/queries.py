"""Run the batch jobs against a data directory using a scratch lake.

The input directory is never modified. Each function creates a lake in the session's shared
directory, seeds it with copies of the tables its job needs, runs the job and returns its output.
Single stages partition Bronze and Silver by chart; daily runs do so by day, as a large lake would.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, lit

from chartlake import schemas
from chartlake.frames import create_small_df
from chartlake.functions.dates import utc_date
from chartlake.functions.text import or_empty
from chartlake.operators.days import get_distinct_dates, get_min_date
from chartlake.operators.joins import join_null_safe, join_skewed_totals
from chartlake.plans import bronze, dimensions, exports, facts, summaries
from chartlake.plans.arrivals import load_new_arrivals
from chartlake.plans.categories import detect_category_changes
from chartlake.plans.daily import (
    load_responses_to_bronze,
    load_bronze_to_silver,
    run_daily,
)
from chartlake.plans.gold import load_gold
from chartlake.plans.restatement import repoint_facts
from chartlake.scratch import materialize_as_table, new_scratch_location
from chartlake.session import run_concurrently
from chartlake.sources.catalog import generate_database_name
from chartlake.sources.charts import AddedColumn, Layout
from chartlake.sources.inputs import (
    read_with_inferred_schema,
    read_silver,
    read_star,
    read_table,
)
from chartlake.sources.lake import Lake
from chartlake.sources.tables import AppendTable, BucketedTable
from chartlake.star import FACT_TABLE

_COUNTS = ("view_count", "like_count", "comment_count")

_ADDED_COLUMNS = [
    AddedColumn("tags", "snippet.tags", "array<string>"),
    AddedColumn("sponsored", "contentDetails.sponsored", "boolean"),
]

_TABLE_SIZES = schemas.record(
    table_name=schemas.TEXT, rows_before=schemas.BIGINT, rows_after=schemas.BIGINT
)


def ingestion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses; return each run's failed countries, errors and totals."""
    return load_responses_to_bronze(
        data_dir, Lake.scratch(spark, Layout.BY_DAY)
    ).failures()


def silver_to_gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the star schema from Silver and return the fact table."""
    gold = Lake.scratch(spark).gold
    load_gold(read_with_inferred_schema(spark, data_dir, "silver_videos"), gold)
    return gold.fact.read()


def silver_to_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver into the existing star schema and return the full fact table."""
    gold = Lake.scratch(spark).gold
    gold.restore(read_star(spark, data_dir))
    load_gold(read_with_inferred_schema(spark, data_dir, "silver_videos"), gold)
    return gold.fact.read()


def gold_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver into the existing star schema; return table row counts before and after."""
    gold = Lake.scratch(spark).gold
    gold.restore(read_star(spark, data_dir))
    counts_before = gold.row_counts()
    report = load_gold(
        read_with_inferred_schema(spark, data_dir, "silver_videos"), gold
    )
    row_counts = [
        (name, counts_before[name], count) for name, count in report.table_rows.items()
    ]
    row_counts.insert(0, ("silver_videos", report.silver_rows, report.silver_rows))
    return create_small_df(spark, row_counts, _TABLE_SIZES)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on an empty lake; return the facts joined to their dimensions."""
    lake = Lake.scratch(spark, Layout.BY_DAY, generate_database_name())
    run_daily(data_dir, lake)
    channel_cols = ("channel_id", "channel_name")
    category_cols = ("category_id", "category_name")
    dim_cols = (
        "country_code",
        "video_id",
        "country_name",
        "title",
        *channel_cols,
        *category_cols,
    )
    resolved = lake.gold.star.facts(*dim_cols).withColumn(
        "channel_name", or_empty("channel_name")
    )
    return resolved.select(
        "ingestion_date", *dim_cols, "rank", *_COUNTS, "ingestion_timestamp"
    )


def daily_run_on_existing_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and backlog into the existing lake; return all facts with natural keys."""
    lake = Lake.scratch(spark, Layout.BY_DAY, generate_database_name())
    run_concurrently(
        spark,
        [
            lambda: lake.bronze.replace_charts(
                read_table(spark, data_dir, "bronze_charts")
            ),
            lambda: lake.silver.replace_charts(read_silver(spark, data_dir)),
            lambda: lake.gold.restore(read_star(spark, data_dir)),
        ],
    )
    run_daily(data_dir, lake)
    id_cols = ("country_code", "video_id", "channel_id", "category_id")
    resolved = lake.gold.star.facts(*id_cols, how="left")
    return resolved.select("ingestion_date", *id_cols, "rank", "ingestion_timestamp")


def lake_load_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arrivals before, on and after the last chart date; return facts with load numbers."""
    lake = Lake.scratch(spark, Layout.BY_DAY)
    responses = read_table(spark, data_dir, "chart_responses")
    cutoffs = _get_load_cutoffs(responses)
    for cutoff in cutoffs:
        load_new_arrivals(data_dir, lake, cutoff)

    load_no = sum(
        ((F.min("landed_at") >= lit(ts)).cast("int") for ts in cutoffs), lit(1)
    )
    loads = responses.groupBy(*schemas.RESPONSE_KEY).agg(load_no.alias("load_no"))
    id_cols = ("country_code", "video_id", "channel_id", "category_id")
    return join_skewed_totals(
        lake.gold.star.facts(*id_cols), loads, *schemas.RESPONSE_KEY
    ).select(
        "ingestion_date",
        *id_cols,
        "rank",
        "view_count",
        "ingestion_timestamp",
        "load_no"
    )


def dashboard_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold by week, country and channel, then refresh only the weeks found in Silver."""
    summary = Lake.scratch(spark).weekly_summary
    star = read_star(spark, data_dir)
    silver = read_silver(spark, data_dir)
    summary.replace_partitions(
        summaries.build_weekly_summary(summaries.get_gold_entries(star))
    )
    keys = ["week_start", "country_code", "channel_id"]
    previous = materialize_as_table(summary.read().select(*keys, "chart_slots"))

    dates = set(get_distinct_dates(silver, "ingestion_date")) - {None}
    entries = summaries.get_entries_after_load(star, silver, dates)
    weeks = summaries.refresh_summary(summary, entries, dates)
    joined = summary.read().join(previous.toDF(*keys, "previous_slots"), keys, "left")
    return joined.fillna(0, "previous_slots").withColumn(
        "refreshed", col(keys[0]).isin(weeks)
    )


def dim_video_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new videos from Silver into the existing dimension and return it."""
    return _upsert_dimension(spark, data_dir, "dim_video", dimensions.extend_videos)


def dim_category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new categories from Silver into the existing dimension and return it."""
    return _upsert_dimension(
        spark, data_dir, "dim_category", dimensions.extend_categories
    )


def dim_country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new countries from Silver into the existing dimension and return it."""
    return _upsert_dimension(
        spark, data_dir, "dim_country", dimensions.extend_countries
    )


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dates from Silver into the existing dimension and return it."""
    return _upsert_dimension(spark, data_dir, "dim_date", dimensions.extend_dates)


def dim_channel_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension from all of Silver, validate its history and return it."""
    dimension = Lake.scratch(spark).gold.dim_channel
    _merge_channels(read_silver(spark, data_dir), dimension)
    dimensions.validate_channel_history(dimension.read())
    return dimension.read()


def dim_channel_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver's channel names into the existing SCD2 dimension and return all versions."""
    dimension = Lake.scratch(spark).gold.dim_channel
    dimension.replace(read_table(spark, data_dir, "dim_channel"))
    _merge_channels(read_silver(spark, data_dir), dimension)
    return dimension.read()


def channel_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 merge: new, changed, unchanged and absent channels, with effective dates."""
    dim_channel = read_table(spark, data_dir, "dim_channel")
    return dimensions.preview_channel_merge(read_silver(spark, data_dir), dim_channel)


def dim_channel_interval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the channel validity intervals; return each version with the action applied to it."""
    dimension = Lake.scratch(spark).gold.dim_channel
    dimension.replace(read_table(spark, data_dir, "dim_channel"))
    return dimensions.repair_channels(dimension)


def fact_channel_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey existing facts to the correct channel versions; return their old and new keys."""
    gold = Lake.scratch(spark).gold
    fact_df = read_table(spark, data_dir, FACT_TABLE)
    channels = read_table(spark, data_dir, "dim_channel")
    run_concurrently(
        spark,
        [
            lambda: gold.fact.replace_partitions(fact_df),
            lambda: gold.dim_channel.replace(channels),
        ],
    )
    repoint_facts(gold)
    rekeyed = facts.rekey_channels(fact_df, channels)
    rekeyed = rekeyed.select(
        *schemas.FACT_KEY, "old_channel_key", "channel_key", "outcome"
    )
    # Return only facts that were actually persisted with their new key.
    return rekeyed.join(
        gold.fact.read(), [*schemas.FACT_KEY, "channel_key"], "left_semi"
    ).select(*rekeyed.columns)


def fact_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine Silver rows that can never load as facts; return them with rejection reasons."""
    quarantine = Lake.scratch(spark).rejected_rows
    facts.quarantine_rejected_rows(read_silver(spark, data_dir), quarantine)
    output_cols = ("channel_id", "category_id", "rank", "missing_keys")
    return quarantine.read().select(*schemas.SILVER_KEY, *output_cols)


def category_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's category lookup, with new and renamed categories flagged."""
    return detect_category_changes(read_table(spark, data_dir, "category_responses"))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze to one document per partition; report what was kept and dropped in each."""
    documents = read_table(spark, data_dir, "bronze_charts")
    return bronze.compact(documents, new_scratch_location(spark, "compacted"))


def bronze_replay_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich Bronze with the latest category list; return counts of category name changes."""
    documents = read_table(spark, data_dir, "bronze_charts")
    categories = read_table(spark, data_dir, "category_responses")
    bronze.replay(documents, categories, new_scratch_location(spark, "replayed"))
    return bronze.count_replay_changes(documents, categories)


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one wide table for dashboards and return it."""
    return exports.export_wide_facts(
        read_star(spark, data_dir), new_scratch_location(spark, "wide")
    )


def silver_to_chart_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each chart as a nested JSON document; return one summary row per document."""
    location = new_scratch_location(spark, "charts")
    exports.export_charts(read_silver(spark, data_dir), location)
    video_schema = schemas.silver_subschema("video_id", "rank", "title")
    documents = exports.ChartDocumentTable(spark, location, video_schema).read()
    return documents.select(
        "metadata.*",
        array_join("videos.video_id", ",").alias("video_ids"),
        array_join(col("videos.rank").cast("array<string>"), ",").alias("ranks"),
        get("videos.title", 0).alias("top_title"),
    )


def _upsert_dimension(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extend: Callable[[DataFrame, AppendTable], None],
) -> DataFrame:
    dimension = AppendTable(
        spark, new_scratch_location(spark, name), schemas.TABLES[name]
    )
    dimension.append(read_table(spark, data_dir, name))
    extend(read_silver(spark, data_dir), dimension)
    return dimension.read()


def _merge_channels(silver: DataFrame, dimension: BucketedTable) -> None:
    daily_names = dimensions.get_daily_channel_names(silver)
    dimensions.merge_channels(
        daily_names, dimension, get_min_date(silver, "ingestion_date")
    )


def _get_load_cutoffs(responses: DataFrame) -> list[datetime.datetime]:
    """Return the start and end of the last chart date and a midnight after all arrivals, in UTC."""
    max_dates = [utc_date(F.max(name)) for name in ("ingestion_timestamp", "landed_at")]
    last_chart, last_arrival = responses.agg(*max_dates).first()
    if last_chart is None:
        return []
    one_day = datetime.timedelta(days=1)
    days = last_chart, last_chart + one_day, max(last_chart, last_arrival) + one_day
    return [
        datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc)
        for day in days
    ]
