"""Segment countries by the weekly category mix of their charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    zip_with,
)

from chartlake.analytics.base import DATE_COLUMN
from chartlake.functions.dates import week_start
from chartlake.functions.nulls import all_not_null
from chartlake.models.clustering import fit_centres, nearest_centre
from chartlake.scratch import materialize

_COUNTRY_WEEK_KEY = ("country_code", "week_start")


def cluster_by_category_mix(silver: DataFrame, k: int = 4) -> DataFrame:
    """Return each country-week's `cluster` and Euclidean `distance` from that cluster's mean."""
    entries = silver.filter(all_not_null("category_id", DATE_COLUMN))
    # Safe to collect: category cardinality stays low regardless of data volume.
    categories = sorted(entries.agg(collect_set("category_id")).first()[0])
    shares = [
        coalesce(try_element_at("slots", lit(category)), lit(0)) / col("chart_slots")
        for category in categories
    ]
    profiles = (
        entries.groupBy("country_code", week_start(DATE_COLUMN), "category_id")
        .count()
        .groupBy(*_COUNTRY_WEEK_KEY)
        .agg(
            F.sum("count").alias("chart_slots"),
            map_from_entries(collect_list(struct("category_id", "count"))).alias(
                "slots"
            ),
        )
        .select(
            *_COUNTRY_WEEK_KEY,
            "chart_slots",
            array(*shares).cast("array<double>").alias("vector")
        )
    )
    profiles = materialize(profiles)
    centres = fit_centres(profiles, _COUNTRY_WEEK_KEY, k, attempts=4)
    clustered = profiles.withColumn("cluster", nearest_centre("vector", centres))

    mean_mix = array(*[avg(col("vector")[index]) for index in range(len(categories))])
    means = clustered.groupBy("cluster").agg(
        mean_mix.cast("array<double>").alias("mean_mix")
    )
    squared_diffs = zip_with(
        "vector", "mean_mix", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one small row per cluster.
    return clustered.join(broadcast(means), "cluster").select(
        *_COUNTRY_WEEK_KEY, "chart_slots", "cluster", distance.alias("distance")
    )
