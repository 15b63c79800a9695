"""Data quality queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.ingest import classify_responses, quarantine_failures
from chartlake.quality import bronze, drift, gold, landing, layers, silver
from chartlake.sources.inputs import (
    read_with_inferred_schema,
    read_countries,
    read_silver,
    read_star,
    read_table,
)
from chartlake.sources.lake import Lake
from chartlake.star import FACT_TABLE


def landing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status per country and run. Quarantines failed responses as a side effect."""
    responses = read_table(spark, data_dir, "chart_responses")
    countries = read_countries(spark, data_dir)
    quarantine_failures(
        classify_responses(responses, countries), Lake.scratch(spark).failed_responses
    )
    return landing.get_landing_status(responses, countries)


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requested, successful and failed countries and the videos collected per run."""
    responses = read_table(spark, data_dir, "chart_responses")
    return landing.summarize_runs(responses, read_countries(spark, data_dir))


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List charts with no successful run that day, and whether to retry now, later or never."""
    responses = read_table(spark, data_dir, "chart_responses")
    return landing.build_retry_plan(responses, read_countries(spark, data_dir))


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing delays and out-of-order responses per day."""
    return landing.build_delay_report(read_table(spark, data_dir, "chart_responses"))


def response_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each response field path and type and when it occurs, to detect schema drift."""
    return drift.discover_fields(read_table(spark, data_dir, "chart_responses"))


def bronze_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each Bronze partition for documents inconsistent with their metadata or partition."""
    return bronze.audit_documents(read_table(spark, data_dir, "bronze_charts"))


def bronze_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that type conversion would silently turn into null or 0."""
    return bronze.find_conversion_failures(read_table(spark, data_dir, "bronze_charts"))


def bronze_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that deduplication removes and the cause of each duplicate."""
    return bronze.find_duplicates(read_table(spark, data_dir, "bronze_charts"))


def duration_full_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenient and full parsing of duration strings to find those that Silver misparses."""
    return bronze.compare_duration_parsing(read_table(spark, data_dir, "bronze_charts"))


def silver_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of delivered Silver and raw Bronze entries with the Silver schema."""
    documents = read_with_inferred_schema(spark, data_dir, "bronze_charts")
    candidates = {
        "silver_videos": read_with_inferred_schema(
            spark, data_dir, "silver_videos"
        ).schema,
        "bronze_entries": documents.schema["videos"].dataType.elementType,
    }
    return silver.build_schema_report(spark, candidates)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values per day and Silver column."""
    return silver.profile_columns(read_silver(spark, data_dir))


def silver_chart_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored chart is a valid ranking from a single run."""
    return silver.check_chart_integrity(read_silver(spark, data_dir))


def silver_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten Silver rows per country for spot checks."""
    return silver.sample_for_review(read_silver(spark, data_dir))


def gold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the star schema for orphaned keys, mismatched dates and invalid channel histories."""
    return gold.audit_integrity(read_star(spark, data_dir))


def channel_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the valid channel version per Silver row, showing unmatched and ambiguous rows."""
    versions = read_table(spark, data_dir, "dim_channel")
    return gold.lookup_channel_versions(read_silver(spark, data_dir), versions)


def processing_dates_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that a Gold load would add, replace or keep."""
    return gold.plan_date_loads(
        read_silver(spark, data_dir), read_table(spark, data_dir, FACT_TABLE)
    )


def fact_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes that reloading redelivered dates would make to the fact table."""
    return gold.compute_reload_diff(
        read_silver(spark, data_dir), read_star(spark, data_dir)
    )


def dimension_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report insert-only video, category and country attributes that are stale on dashboards."""
    return gold.detect_dimension_drift(
        read_silver(spark, data_dir), read_star(spark, data_dir)
    )


def lake_chart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chart's entry count per layer and the next job that needs to process it."""
    return layers.reconcile_layers(
        read_table(spark, data_dir, "chart_responses"),
        read_countries(spark, data_dir),
        read_table(spark, data_dir, "bronze_charts"),
        read_silver(spark, data_dir),
        read_star(spark, data_dir),
    )
