"""Validity intervals: `valid_from` to `valid_to` inclusive, open-ended if `valid_to` is null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    shiftright,
    struct,
)

from chartlake.scratch import materialize_as_table


def is_valid_on(date_col: str) -> Column:
    """Return whether the row's interval includes the date in `date_col`."""
    return col(date_col).between(col("valid_from"), coalesce("valid_to", date_col))


def is_reversed_interval() -> Column:
    """Return whether the row's interval ends before it starts and is therefore empty."""
    return coalesce(col("valid_to") < col("valid_from"), lit(False))


def split_into_disjoint_intervals(
    versions: DataFrame, entity: str, key: str
) -> DataFrame:
    """Split each entity's possibly overlapping versions into disjoint intervals.

    Each interval has the columns of its highest-keyed version and a `matching_versions` count.
    """
    versions = versions.filter(~is_reversed_interval())
    boundaries = array_compact(array("valid_from", date_add("valid_to", 1)))
    next_boundary = lead("_start").over(Window.partitionBy(entity).orderBy("_start"))
    intervals = (
        versions.select(entity, explode(boundaries).alias("_start"))
        .withColumn("_next", next_boundary)
        .filter(~col("_start").eqNullSafe(col("_next")))
    )
    attrs = [
        name
        for name in versions.columns
        if name not in (entity, "valid_from", "valid_to")
    ]
    w = Window.partitionBy(entity, "_start")
    return (
        intervals.join(versions, entity)
        .filter(is_valid_on("_start"))
        .withColumns(
            {"matching_versions": count("*").over(w), "_top": F.max(key).over(w)}
        )
        .filter(col(key) == col("_top"))
        .select(
            entity,
            col("_start").alias("valid_from"),
            date_sub("_next", 1).alias("valid_to"),
            "matching_versions",
            *attrs,
        )
    )


def join_point_in_time(
    df: DataFrame,
    versions: DataFrame,
    entity: str,
    date_col: str,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the version of its entity that is valid on `date_col`.

    Where versions overlap, the highest `key` is used. Overlaps are resolved on the dimension first,
    so the join cannot fan out and the large side needs no deduplication. This leaves an equi-join
    with a range filter: Spark broadcasts the intervals if their measured size is small enough, and
    otherwise splits a skewed entity's rows across tasks.
    """
    dim = split_into_disjoint_intervals(versions, entity, key).withColumnRenamed(
        entity, "_entity"
    )
    join_condition = (col(entity) == col("_entity")) & is_valid_on(date_col)
    joined = df.join(materialize_as_table(dim), join_condition, how)
    return joined.drop("_entity", "valid_from", "valid_to")


def count_overlapping_pairs(versions: DataFrame, entity: str) -> DataFrame:
    """Count the `pairs` of overlapping versions per entity without enumerating them.

    Uses a sweep line over start and end dates: each starting version overlaps the versions still
    active and any others that start on the same date.
    """
    events = array(
        struct(col("valid_from").alias("day"), lit(1).alias("step")),
        struct(date_add("valid_to", 1).alias("day"), lit(-1).alias("step")),
    )
    counts = (
        versions.filter(~is_reversed_interval())
        .select(entity, inline(events))
        .filter(col("day").isNotNull())
        .groupBy(entity, "day")
        .agg(count_if(col("step") > 0).alias("starting"), F.sum("step").alias("net"))
    )
    num_starting = col("starting")
    num_active = (
        F.sum("net").over(Window.partitionBy(entity).orderBy("day")) - num_starting
    )
    num_pairs = num_active * num_starting + shiftright(
        num_starting * (num_starting - 1), 1
    )
    return (
        counts.withColumn("pairs", num_pairs)
        .groupBy(entity)
        .agg(F.sum("pairs").alias("pairs"))
    )
