"""Audit Bronze for inconsistencies and for data that would be lost when loading Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from chartlake.functions import parsing
from chartlake.plans.bronze import entries, entry_count


def summarize_folders(bronze_files: DataFrame) -> DataFrame:
    """Return file, corrupt file and content totals for each partition in `BronzeTable.read_all`."""
    title_chars = aggregate(
        array_compact("videos.title"),
        lit(0).cast("bigint"),
        lambda total, title: total + length(title),
    )
    return bronze_files.groupBy("country", "date").agg(
        count("*").alias("files"),
        count_if("is_corrupt").alias("corrupt_files"),
        F.sum(entry_count()).alias("entries"),
        coalesce(F.sum("metadata.video_count"), lit(0)).alias("declared_entries"),
        coalesce(F.sum(title_chars), lit(0)).alias("title_chars"),
    )


def audit_documents(bronze: DataFrame) -> DataFrame:
    """Per partition, count documents whose metadata does not match their contents or partition."""
    has_metadata = col("metadata").isNotNull()
    count_matches = col("metadata.video_count").eqNullSafe(entry_count())
    country_matches = col("metadata.country_code").eqNullSafe(col("country"))
    date_matches = col("metadata.ingestion_date").eqNullSafe(col("date").cast("string"))
    partition_stats = bronze.groupBy("country", "date").agg(
        count("*").alias("documents"),
        F.sum(entry_count()).alias("entries"),
        count_if(~has_metadata).alias("no_metadata"),
        count_if(entry_count() == 0).alias("no_videos"),
        count_if(has_metadata & ~count_matches).alias("count_mismatches"),
        count_if(has_metadata & ~(country_matches & date_matches)).alias(
            "folder_mismatches"
        ),
    )
    error_count = (
        col("no_metadata") + col("count_mismatches") + col("folder_mismatches")
    )
    return partition_stats.withColumn("is_sound", error_count == 0)


def find_conversion_failures(bronze: DataFrame) -> DataFrame:
    """Return raw values that Silver would coerce to null or 0, with counts and date ranges."""
    checks: dict[str, Column] = {"duration": parsing.is_clock_duration(col("duration"))}
    for name in ("view_count", "like_count", "comment_count"):
        checks[name] = parsing.whole_number(col(name)).isNotNull()
    for name in ("published_at", "ingestion_timestamp"):
        checks[name] = parsing.iso_instant(col(name)).isNotNull()

    failures = {name: when(~is_valid, col(name)) for name, is_valid in checks.items()}
    return (
        entries(bronze, *checks)
        .withColumns(failures)
        .unpivot(["country", "date"], list(failures), "field", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("country").alias("countries"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_duplicates(bronze: DataFrame) -> DataFrame:
    """Return duplicate videos per chart with the cause: `re_run`, `repeated_in_chart` or `copy`."""
    cause = (
        when(col("runs") > 1, "re_run")
        .when(col("best_rank") != col("worst_rank"), "repeated_in_chart")
        .otherwise("copy")
    )
    return (
        entries(bronze, "video_id", "ingestion_timestamp", "rank")
        .groupBy("video_id", "country", "date")
        .agg(
            count("*").alias("observations"),
            count_distinct("ingestion_timestamp").alias("runs"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
        .filter(col("observations") > 1)
        .withColumn("cause", cause)
    )


def compare_duration_parsing(bronze: DataFrame) -> DataFrame:
    """Compare Silver's lenient parsing with full ISO-8601 parsing for each distinct duration."""
    durations = (
        entries(bronze, "duration").groupBy("duration").agg(count("*").alias("entries"))
    )
    parsed = durations.withColumns(
        {
            "lenient_seconds": parsing.lenient_seconds(col("duration")),
            "full_seconds": parsing.full_seconds(col("duration")),
        }
    )
    is_match = col("lenient_seconds") == col("full_seconds")
    return parsed.withColumn("agrees", coalesce(is_match, lit(False)))
