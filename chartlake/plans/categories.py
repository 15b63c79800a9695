"""Category lookups built from the responses that each run fetches alongside its charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from chartlake import schemas
from chartlake.functions.json_text import with_json_object

UNKNOWN_CATEGORY = "Unknown"


def extract_category_entries(category_responses: DataFrame) -> DataFrame:
    """Return one row per run and category id, with the last non-empty title listed for it."""
    items = with_json_object(
        category_responses, "body", schemas.CATEGORY_BODY, "response"
    ).select("ingestion_timestamp", posexplode("response.items").alias("place", "item"))
    return (
        items.filter(col("item.id").isNotNull() & (col("item.snippet.title") != ""))
        .groupBy("ingestion_timestamp", col("item.id").alias("category_id"))
        .agg(max_by("item.snippet.title", "place").alias("category_name"))
    )


def build_category_maps(category_responses: DataFrame) -> DataFrame:
    """Build one small id-to-name map per run, `category_names`, for lookups inside a document."""
    category_map = map_from_entries(
        collect_list(struct("category_id", "category_name"))
    )
    entries = extract_category_entries(category_responses)
    return entries.groupBy("ingestion_timestamp").agg(
        category_map.alias("category_names")
    )


def category_name(category_names: Column, category_id: Column) -> Column:
    """Look up a category name, defaulting to `Unknown` if the map, id or entry is missing."""
    return coalesce(try_element_at(category_names, category_id), lit(UNKNOWN_CATEGORY))


def detect_category_changes(category_responses: DataFrame) -> DataFrame:
    """Label each run's entries `new`, `renamed` or `same` relative to the id's previous entry."""
    window = Window.partitionBy("category_id").orderBy("ingestion_timestamp")
    previous_name = lag("category_name").over(window)
    status = (
        when(previous_name.isNull(), "new")
        .when(previous_name != col("category_name"), "renamed")
        .otherwise("same")
    )
    return extract_category_entries(category_responses).withColumn("status", status)
