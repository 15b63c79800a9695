"""Country reports based on shared videos: locality, similarity and influence."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, size, unix_date, when

from chartlake.analytics.base import (
    DATE_COLUMN,
    get_first_chart_entries,
    filter_valid_video_rows,
)
from chartlake.functions.dates import week_start
from chartlake.operators.joins import join_skewed_totals
from chartlake.operators.kernels import coalesce_batches, ship_kernels
from chartlake.operators.pagerank import pagerank
from chartlake.operators.similarity import (
    SimilarityThreshold,
    find_most_similar,
    find_similarity_groups,
)
from chartlake.operators.tiles import SLICE_WIDTH, iter_pair_indices, build_tiles
from chartlake.scratch import materialize, materialize_as_table

# A country follows another if it first charts the same video at most this many days later.
MAX_FOLLOW_LAG_DAYS = 3

_PAIRS_PER_BATCH = 4_000_000


def compute_locality(silver_df: DataFrame) -> DataFrame:
    """Measure how much of each country's chart is exclusive to that country, per week.

    A video's reach is the number of countries that chart it that week. `local_share` is the fraction
    of chart slots whose video has a reach of 1, and `mean_reach` is the mean over all slots.
    """
    slots, reach = col("count"), col("reach")
    weekly_df = (
        filter_valid_video_rows(silver_df)
        .groupBy("video_id", week_start(DATE_COLUMN), "country_code")
        .count()
    )
    reach_df = weekly_df.groupBy("video_id", "week_start").agg(
        count("*").alias("reach")
    )
    return (
        join_skewed_totals(weekly_df, reach_df, "video_id", "week_start")
        .groupBy("country_code", "week_start")
        .agg(
            F.sum(slots).alias("chart_slots"),
            count("*").alias("videos"),
            count_if(reach == 1).alias("local_videos"),
            (F.sum(when(reach == 1, slots).otherwise(0)) / F.sum(slots)).alias(
                "local_share"
            ),
            (F.sum(slots * reach) / F.sum(slots)).alias("mean_reach"),
        )
    )


def build_follower_edges(
    first_entries_df: DataFrame, width: int = SLICE_WIDTH
) -> DataFrame:
    """Build edges whose `weight` counts the videos that `source` first charted soon after `target`.

    Pairs are generated per tile and pre-aggregated within tasks, so a video that charts in many
    countries causes neither a pairwise row explosion nor task skew.
    """
    ship_kernels()
    entry_days_df = first_entries_df.select(
        "video_id", "country_code", unix_date("arrival_date").alias("day")
    )
    return (
        build_tiles(entry_days_df, ["video_id"], "country_code", width)
        .filter(size("seats") > 1)
        .select("seats")
        .mapInArrow(
            _count_follows_by_tile, "source string, target string, weight bigint"
        )
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def find_similar_countries(silver_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each country's closest matches by video overlap, with its mean lead time in days."""
    first_entries_df = get_first_chart_entries(silver_df).select(
        "country_code", "video_id", unix_date("arrival_date")
    )
    first_entries_df = materialize_as_table(
        first_entries_df.toDF("owner", "video_id", "day")
    )
    top_pairs_df = materialize_as_table(
        find_most_similar(first_entries_df, ["video_id"], limit)
    )
    return (
        top_pairs_df.join(first_entries_df.toDF("a", "video_id", "a_day"), "a")
        .join(first_entries_df.toDF("b", "video_id", "b_day"), ["b", "video_id"])
        .groupBy("a", "position", "b", "shared", "similarity")
        .agg(avg(col("b_day") - col("a_day")).alias("mean_lead_days"))
        .withColumnsRenamed(
            {"a": "country_code", "b": "other_country", "shared": "shared_videos"}
        )
    )


def find_country_blocs(
    silver_df: DataFrame, threshold: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Group countries linked, directly or transitively, by high chart overlap."""
    videos_df = get_first_chart_entries(silver_df).select(
        col("country_code").alias("owner"), "video_id"
    )
    groups_df = find_similarity_groups(
        materialize(videos_df), ["video_id"], SimilarityThreshold(threshold)
    )
    return groups_df.toDF("country_code", "bloc", "bloc_size", "links")


def compute_influence_scores(silver_df: DataFrame) -> DataFrame:
    """Score each country's influence by running PageRank on follower-to-leader edges."""
    first_entries_df = materialize(
        get_first_chart_entries(silver_df).drop("entry_rank")
    )
    edges_df = materialize_as_table(build_follower_edges(first_entries_df))
    nodes_df = materialize(
        first_entries_df.select(col("country_code").alias("node")).distinct()
    )
    scores_df = pagerank(nodes_df, edges_df).toDF("country_code", "influence")
    for endpoint, total_col in [("target", "led"), ("source", "followed")]:
        totals_df = (
            edges_df.groupBy(endpoint).sum("weight").toDF("country_code", total_col)
        )
        scores_df = scores_df.join(totals_df, "country_code", "left").fillna(
            0, total_col
        )
    return scores_df.select("country_code", "led", "followed", "influence")


def _count_follows_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["seats"].flatten()
        countries = entries.field("country_code").dictionary_encode()
        codes, days = countries.indices.to_numpy(), entries.field("day").to_numpy()
        pair_batches = (
            _build_follower_pairs(codes[left], codes[right], days[right] - days[left])
            for left, right in iter_pair_indices(batch["seats"])
        )
        for pairs in coalesce_batches(pair_batches, _PAIRS_PER_BATCH):
            grouped_pairs = pairs.group_by(pairs.column_names, use_threads=False)
            counts = grouped_pairs.aggregate([([], "count_all")])
            decoded_cols = {
                name: countries.dictionary.take(counts[name])
                for name in pairs.column_names
            }
            yield from pa.table(
                decoded_cols | {"weight": counts["count_all"]}
            ).to_batches()


def _build_follower_pairs(
    left: np.ndarray, right: np.ndarray, lead_days: np.ndarray
) -> pa.RecordBatch:
    """Return (follower, leader) pairs whose first entries are 1 to `MAX_FOLLOW_LAG_DAYS` days apart."""
    is_within_lag = (lead_days != 0) & (abs(lead_days) <= MAX_FOLLOW_LAG_DAYS)
    endpoints = np.where(lead_days > 0, [right, left], [left, right])[:, is_within_lag]
    return pa.record_batch(list(endpoints), ["source", "target"])
