"""Data quality checks for Silver: schema validation, column profiling and chart integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from chartlake import schemas
from chartlake.frames import create_small_df
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.validation import ColumnCheck, compare_schemas


def build_schema_report(
    spark: SparkSession, candidates: Mapping[str, StructType]
) -> DataFrame:
    """Compare each named candidate schema with the Silver schema, column by column."""
    checks = [
        (name, *check)
        for name, schema in candidates.items()
        for check in compare_schemas(schemas.SILVER, schema)
    ]
    columns = dict.fromkeys(["candidate", *ColumnCheck._fields], schemas.TEXT)
    return create_small_df(spark, checks, schemas.record(**columns))


def profile_columns(silver: DataFrame) -> DataFrame:
    """Compute daily null and exact distinct counts, plus empty counts and max length for strings.

    All columns are unpivoted in a single scan, and equal values are aggregated before the shuffle.
    """
    fields = [field for field in schemas.SILVER if field.name != "ingestion_date"]
    is_text = col("column_name").isin(
        [f.name for f in fields if f.dataType == schemas.TEXT]
    )
    is_null = col("text").isNull() & col("number").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        silver.select("ingestion_date", inline(array(*map(_to_profile_cell, fields))))
        .groupBy("ingestion_date", "column_name", "text", "number")
        .count()
        .groupBy("ingestion_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_text, count_rows_where(col("text") == "")).alias("empty_count"),
            F.max(length("text")).alias("max_length"),
        )
    )


def check_chart_integrity(silver: DataFrame) -> DataFrame:
    """Count each chart's runs, null video IDs, and missing, duplicate and invalid ranks."""
    rank = col("rank")
    rows_per_rank = col("holders")
    dated_df = silver.filter(col("ingestion_date").isNotNull())
    rank_counts = dated_df.groupBy(*schemas.CHART_KEY, "rank").agg(
        count("*").alias("holders"),
        count_if(col("video_id").isNull()).alias("nameless"),
    )
    chart_stats = rank_counts.groupBy(*schemas.CHART_KEY).agg(
        F.sum(rows_per_rank).alias("entries"),
        F.sum("nameless").alias("null_videos"),
        (greatest(F.max(rank), lit(0)) - count_if(rank >= 1)).alias("missing_ranks"),
        count_if(rows_per_rank > 1).alias("shared_ranks"),
        F.sum(
            when(rank.between(1, schemas.CHART_SIZE), 0).otherwise(rows_per_rank)
        ).alias("bad_ranks"),
    )
    run_counts = dated_df.groupBy(*schemas.CHART_KEY).agg(
        count_distinct("ingestion_timestamp").alias("runs")
    )
    max_violations = greatest(
        "null_videos", "missing_ranks", "shared_ranks", "bad_ranks"
    )
    is_clean = (col("runs") == 1) & (max_violations == 0)
    return chart_stats.join(run_counts, list(schemas.CHART_KEY)).withColumn(
        "is_clean", is_clean
    )


def sample_for_review(
    silver: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per country uniformly. Deterministic for a given input and seed.

    Rows are ordered by a hash of their key, so the sample does not depend on file or row order.
    """
    projected_df = silver.select(
        "country_code", "video_id", "ingestion_date", "rank", "title"
    )
    order_by = [xxhash64(lit(seed), *schemas.SILVER_KEY), "video_id", "ingestion_date"]
    sampled_df = top_n_per_group(
        projected_df, ["country_code"], order_by, sample_size, "sample_no"
    )
    country_counts = silver.groupBy("country_code").agg(
        count("*").alias("country_rows")
    )
    return sampled_df.join(country_counts, "country_code").select(
        "country_code",
        "sample_no",
        "country_rows",
        "video_id",
        "ingestion_date",
        "rank",
        "title",
    )


def _to_profile_cell(field: StructField) -> Column:
    """Convert a column to a common struct holding its name and either a text or numeric value."""
    text, number = lit(None), lit(None)
    if field.dataType == schemas.TEXT:
        text = col(field.name)
    elif field.dataType == schemas.TIMESTAMP:
        number = unix_micros(field.name)
    else:
        number = col(field.name)
    return struct(
        lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )
