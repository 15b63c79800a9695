"""Chart fact table: one row per day, video and country, with keys from the stored dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit, when

from chartlake import schemas
from chartlake.functions.nulls import all_not_null
from chartlake.functions.text import concat_matching_names
from chartlake.operators.intervals import is_valid_on, join_point_in_time
from chartlake.operators.joins import broadcast_if_small
from chartlake.scratch import materialize_as_table, workspace
from chartlake.sources.tables import AppendTable
from chartlake.star import StarSchema

# A Silver row with a null in any of these columns cannot join to the corresponding dimension.
REQUIRED_IDS = ("video_id", "channel_id", "category_id", "ingestion_date")


def build_facts(silver: DataFrame, star: StarSchema) -> DataFrame:
    """Build facts from the Silver rows that match all five dimensions of `star`.

    No join hints are used: Spark broadcasts a dimension if it is small enough, and otherwise
    shuffles the rows, which by then are pruned to ids and measures.
    """
    dates = star.table("dim_date").select(
        "date_key", col("full_date").alias("ingestion_date")
    )
    keyed_rows = (
        silver.join(dates, "ingestion_date")
        .join(
            star.table("dim_category").select("category_key", "category_id"),
            "category_id",
        )
        .join(
            star.table("dim_country").select("country_key", "country_code"),
            "country_code",
        )
    )
    return (
        with_channel_key(keyed_rows, star.table("dim_channel"))
        .join(star.table("dim_video").select("video_key", "video_id"), "video_id")
        .select(*schemas.FACT.names)
    )


def fact_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating facts per day, video and country, as in Silver."""
    return [
        desc("ingestion_timestamp"),
        *map(asc_nulls_last, ["rank", *schemas.FACT.names]),
    ]


def with_channel_key(
    df: DataFrame, dim_channel: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the surrogate key of the channel version valid on each row's `ingestion_date`."""
    versions = dim_channel.select("channel_key", "channel_id", "valid_from", "valid_to")
    return join_point_in_time(
        df, versions, "channel_id", "ingestion_date", "channel_key", how
    )


def rekey_channels(facts: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Update each fact's `channel_key` to the channel version valid on its date.

    Adds `old_channel_key` and an `outcome`: `kept`, `moved`, `dangling` (the old key is not in the
    dimension) or `uncovered` (no version is valid on that date). The last two retain the old key.
    """
    channel_lookup = dim_channel.select("channel_key", "channel_id")
    facts_with_channel_id = facts.join(
        channel_lookup, "channel_key", "left"
    ).withColumnRenamed("channel_key", "old_channel_key")
    outcome = (
        when(col("channel_id").isNull(), "dangling")
        .when(col("channel_key").isNull(), "uncovered")
        .when(col("channel_key") != col("old_channel_key"), "moved")
        .otherwise("kept")
    )
    rekeyed = with_channel_key(facts_with_channel_id, dim_channel, "left").withColumns(
        {"outcome": outcome, "channel_key": coalesce("channel_key", "old_channel_key")}
    )
    return rekeyed.select(*facts.columns, "old_channel_key", "outcome")


def rejected_rows(silver: DataFrame) -> DataFrame:
    """Return Silver rows with a null required id, listing the null columns in `missing_keys`."""
    missing_keys = concat_matching_names(
        {name: col(name).isNull() for name in REQUIRED_IDS}
    )
    return silver.filter(~all_not_null(*REQUIRED_IDS)).withColumn(
        "missing_keys", missing_keys
    )


def uncovered_rows(silver: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Return Silver rows that have all required ids but no channel version valid on their date."""
    versions = dim_channel.select(
        col("channel_id").alias("_of"), "valid_from", "valid_to"
    )
    join_condition = (col("channel_id") == col("_of")) & is_valid_on("ingestion_date")
    return silver.filter(all_not_null(*REQUIRED_IDS)).join(
        versions, join_condition, "left_anti"
    )


def quarantine_rejected_rows(
    silver: DataFrame, quarantine: AppendTable, dim_channel: DataFrame | None = None
) -> None:
    """Quarantine each distinct rejected row in full, with its `reason` and number of `copies`.

    The reason is `missing_key`, or `uncovered` if `dim_channel` is given and has no version of the
    row's channel valid on its date.
    """
    rejected = rejected_rows(silver).withColumn("reason", lit("missing_key"))
    with workspace(silver.sparkSession):
        if dim_channel is not None:
            # Join only the id columns to the dimension, then fetch full rows for uncovered keys.
            join_keys = ["channel_id", "ingestion_date"]
            uncovered_keys = materialize_as_table(
                uncovered_rows(silver, dim_channel).select(join_keys).distinct()
            )
            rows_with_ids = silver.filter(all_not_null(*REQUIRED_IDS))
            uncovered = rows_with_ids.join(
                broadcast_if_small(uncovered_keys), join_keys, "left_semi"
            )
            uncovered = uncovered.withColumn("reason", lit("uncovered"))
            rejected = rejected.unionByName(uncovered, allowMissingColumns=True)
        deduplicated = rejected.groupBy(*rejected.columns).agg(
            count("*").alias("copies")
        )
        quarantine.append_missing(deduplicated, schemas.SILVER.names)
