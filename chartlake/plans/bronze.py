"""Flatten, compact and re-enrich Bronze documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    transform,
)

from chartlake import schemas
from chartlake.operators.joins import join_null_safe
from chartlake.operators.ranking import first_per_group
from chartlake.plans.categories import build_category_maps, category_name
from chartlake.plans.ingest import document_run_timestamp, item_fields
from chartlake.sources.tables import AppendTable, PartitionedTable


def entries(bronze: DataFrame, *fields: str) -> DataFrame:
    """Return one row per chart entry, with its partition's `country` and `date` plus `fields`.

    Nested fields are given as dotted paths and aliased to the last segment. Fields are selected
    before the array is exploded, because Parquet column pruning does not apply otherwise.
    """
    field_arrays = [
        col(f"videos.{path}").alias(path.rpartition(".")[2]) for path in fields
    ]
    return bronze.select("country", "date", inline(arrays_zip(*field_arrays)))


def entry_count() -> Column:
    """Return a document's actual entry count, reading only one small nested field."""
    return coalesce(array_size("videos.rank"), lit(0)).cast("bigint")


def quarantine_corrupt_files(bronze_files: DataFrame, quarantine: AppendTable) -> None:
    """Record the path of each corrupt file read by `BronzeTable`, unless already quarantined."""
    quarantine.append_missing(bronze_files.filter("is_corrupt"), ["path"])


def compact(bronze: DataFrame, location: str) -> DataFrame:
    """Copy each partition's latest document to Parquet at `location`; return per-partition stats.

    The latest document is copied in full, even if empty; ties within a run go to the one with more
    entries. The input is not modified. The output has a few large files, and the Silver job can
    read it like any Bronze table.
    """
    order = [document_run_timestamp().desc_nulls_last(), entry_count().desc()]
    compacted = _write_by_date(
        first_per_group(bronze, schemas.BRONZE_FOLDER, order), location
    )
    retained_stats = compacted.select(
        "country",
        "date",
        document_run_timestamp().alias("ingestion_timestamp"),
        entry_count().alias("entries"),
    )
    dropped_counts = bronze.groupBy("country", "date").agg(
        (count("*") - 1).alias("documents_dropped")
    )
    return join_null_safe(retained_stats, dropped_counts, schemas.BRONZE_FOLDER)


def replay(
    bronze: DataFrame, category_responses: DataFrame, location: str
) -> DataFrame:
    """Rebuild each entry from its raw API item and the latest categories, and write to `location`.

    Preserves entry order, ranks, run timestamps and raw items. Returns the written documents.
    """

    def rebuild_entry(entry: Column) -> Column:
        item = entry["raw_api_response"].try_cast(schemas.CHART_ITEM)
        for name, value in item_fields(item, col("category_names")).items():
            entry = entry.withField(name, value)
        return entry

    documents = _with_latest_categories(bronze, category_responses)
    replayed = documents.withColumn("videos", transform("videos", rebuild_entry))
    return _write_by_date(replayed.select(*bronze.columns), location)


def count_replay_changes(bronze: DataFrame, category_responses: DataFrame) -> DataFrame:
    """Count entries per country and category, with the category name before and after `replay`."""
    entry_counts = (
        entries(bronze, "raw_api_response.snippet.categoryId", "category_name")
        .groupBy(
            "country",
            col("categoryId").alias("category_id"),
            col("category_name").alias("old_name"),
        )
        .agg(count("*").alias("entries"))
    )
    new_name = category_name(col("category_names"), col("category_id"))
    return _with_latest_categories(entry_counts, category_responses).select(
        "country",
        "category_id",
        "old_name",
        new_name.alias("new_name"),
        "entries",
        (~new_name.eqNullSafe(col("old_name"))).alias("is_changed"),
    )


def _with_latest_categories(df: DataFrame, category_responses: DataFrame) -> DataFrame:
    latest_response = category_responses.orderBy(desc("ingestion_timestamp")).limit(1)
    return df.withColumn(
        "category_names",
        build_category_maps(latest_response).select("category_names").scalar(),
    )


def _write_by_date(documents: DataFrame, location: str) -> DataFrame:
    table = PartitionedTable(
        documents.sparkSession, location, documents.schema, ["date"]
    )
    table.replace_partitions(documents)
    return table.read()
