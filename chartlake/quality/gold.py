"""Integrity checks for the stored star schema and previews of the changes a load would make."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_subtract,
    when,
)

from chartlake import schemas
from chartlake.functions.nulls import all_not_null
from chartlake.functions.text import or_empty
from chartlake.operators.days import get_distinct_dates, is_in_dates
from chartlake.operators.intervals import (
    is_valid_on,
    is_reversed_interval,
    join_point_in_time,
    count_overlapping_pairs,
)
from chartlake.plans.dimensions import (
    CATEGORIES,
    COUNTRIES,
    VIDEOS,
    find_current_version_violations,
)
from chartlake.plans.facts import REQUIRED_IDS
from chartlake.plans.gold import NoDatesError
from chartlake.star import FACT_TABLE, StarSchema

# One never-null column per dimension. A null after a left join indicates an orphaned foreign key.
_ORPHAN_CHECK_COLUMNS = {
    "orphan_date": "full_date",
    "orphan_video": "duration_seconds",
    "orphan_channel": "valid_from",
    "orphan_category": "category_id",
    "orphan_country": "country_code",
}


def audit_integrity(star: StarSchema) -> DataFrame:
    """Count the violations of each invariant of the star schema."""
    dim_channel = star.table("dim_channel")
    joined_facts = star.facts(*_ORPHAN_CHECK_COLUMNS.values(), "valid_to", how="left")
    used_videos = star.table(FACT_TABLE).select("video_key").distinct()
    unused_videos = star.table("dim_video").join(used_videos, "video_key", "left_anti")
    overlap_count = coalesce(F.sum("pairs"), lit(0))
    violation_counts = [
        joined_facts.agg(
            *[
                count_if(col(column).isNull()).alias(name)
                for name, column in _ORPHAN_CHECK_COLUMNS.items()
            ],
            count_if(col("full_date") != col("ingestion_date")).alias("date_mismatch"),
            count_if(~is_valid_on("ingestion_date")).alias("outside_version"),
        ),
        find_current_version_violations(dim_channel).agg(
            count("*").alias("current_versions")
        ),
        dim_channel.agg(count_if(is_reversed_interval()).alias("reversed_interval")),
        count_overlapping_pairs(dim_channel, "channel_id").agg(
            overlap_count.alias("overlapping_versions")
        ),
        unused_videos.agg(count("*").alias("unused_video")),
    ]
    checks = [
        df.unpivot([], df.columns, "check_name", "violations")
        for df in violation_counts
    ]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", col("violations") == 0
    )


def lookup_channel_versions(silver: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Return each Silver row's point-in-time channel version and its number of matching versions."""
    versions = dim_channel.drop("is_current").withColumnRenamed(
        "channel_name", "stored_name"
    )
    joined_df = join_point_in_time(
        silver, versions, "channel_id", "ingestion_date", "channel_key", "left"
    )
    name_differs = or_empty("stored_name") != or_empty("channel_name")
    return joined_df.select(
        *schemas.SILVER_KEY,
        "channel_id",
        coalesce("matching_versions", lit(0)).alias("matching_versions"),
        "channel_key",
        "stored_name",
        when(col("channel_key").isNotNull(), name_differs).alias("name_differs"),
    )


def detect_dimension_drift(silver: DataFrame, star: StarSchema) -> DataFrame:
    """Find attributes of insert-only dimensions whose values have since changed in Silver."""
    video_attributes = (
        "title",
        "description",
        "duration_seconds",
        "definition",
        "caption",
    )
    tracked_dimensions = {
        "dim_video": (VIDEOS, video_attributes),
        "dim_category": (CATEGORIES, ["category_name"]),
        "dim_country": (COUNTRIES, ["country_name"]),
    }
    drift_dfs = []
    for name, (dimension, attributes) in tracked_dimensions.items():
        outdated_df = dimension.outdated(star.table(name), silver, *attributes)
        drift_dfs.append(outdated_df.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, drift_dfs)


def plan_date_loads(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the action that loading `silver` takes per fact date: `load`, `replace` or `keep`."""

    def aggregate_by_date(df: DataFrame, prefix: str) -> DataFrame:
        dated_df = df.filter(col("ingestion_date").isNotNull())
        return dated_df.groupBy("ingestion_date").agg(
            count("*").alias(f"{prefix}_rows"),
            F.max("ingestion_timestamp").alias(f"{prefix}_run"),
        )

    if silver.filter(col("ingestion_date").isNotNull()).isEmpty():
        raise NoDatesError()
    action = (
        when(col("fact_rows") == 0, "load")
        .when(col("silver_rows") == 0, "keep")
        .otherwise("replace")
    )
    joined_df = aggregate_by_date(silver, "silver").join(
        aggregate_by_date(fact, "fact"), "ingestion_date", "full"
    )
    return joined_df.fillna(0, ["silver_rows", "fact_rows"]).select(
        "ingestion_date",
        "silver_rows",
        "fact_rows",
        action.alias("action"),
        (col("silver_run") > col("fact_run")).alias("silver_is_newer"),
    )


def compute_reload_diff(silver: DataFrame, star: StarSchema) -> DataFrame:
    """Compute the row-level diff of reloading dates present in both Silver and the fact table."""
    date_col = "ingestion_date"
    date_dfs = [
        df.select(date_col).distinct() for df in (silver, star.table(FACT_TABLE))
    ]
    is_reloaded = is_in_dates(
        date_col, get_distinct_dates(date_dfs[0].join(date_dfs[1], date_col), date_col)
    )

    join_keys = [date_col, "country_code", "video_id"]
    measures = struct("rank", "view_count", "like_count", "comment_count")
    facts = star.facts("country_code", "video_id")
    existing_df = facts.filter(is_reloaded).select(*join_keys, measures.alias("old"))
    incoming_df = silver.filter(is_reloaded & all_not_null(*REQUIRED_IDS)).select(
        *join_keys, measures.alias("new")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("updated")
    )
    return existing_df.join(incoming_df, join_keys, "full").select(
        *join_keys,
        change_type.alias("change"),
        old["rank"].alias("old_rank"),
        new["rank"].alias("new_rank"),
        try_subtract(new["view_count"], old["view_count"]).alias("view_change"),
    )
