"""Recommend channels that are likely to enter a country's chart for the first time."""

import datetime
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    log1p,
    sequence,
)

from chartlake.analytics.base import DATE_COLUMN, filter_valid_channel_rows
from chartlake.operators.kernels import ship_kernels
from chartlake.operators.keys import number_rows
from chartlake.operators.ranking import top_n_per_group
from chartlake.scratch import materialize_as_table

_COUNTRY_CHANNEL_KEY = ["country_code", "channel_id"]

# Tile size: each task scores one block of countries against one shard of channels.
_COUNTRIES_PER_BLOCK = 512
_CHANNELS_PER_SHARD = 50_000


def recommend_channels(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` channels that have not yet charted in each country in `history`.

    Implicit ALS learns latent factors from all country-channel pairs, with higher confidence for
    pairs with more videos. A score is the dot product of two factor vectors. Each task scores a
    block of countries against a shard of channels and emits only the top results per country.
    """
    by_pair = filter_valid_channel_rows(history).groupBy(*_COUNTRY_CHANNEL_KEY)
    interactions = materialize_as_table(
        by_pair.agg(log1p(count_distinct("video_id")).alias("rating"))
    )
    scored = (
        _get_top_unseen_channels(interactions, limit)
        if interactions.count()
        else interactions.toDF(*_COUNTRY_CHANNEL_KEY, "score")
    )
    top = top_n_per_group(
        scored, ["country_code"], [desc("score"), "channel_id"], limit
    )
    return top.select("country_code", "position", "channel_id", "score")


def backtest_recommendations(silver: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Recommend channels from rows before `cutoff` and flag the hits in `charted_later`."""
    holdout_pairs = (
        silver.filter(col(DATE_COLUMN) >= lit(cutoff))
        .select(*_COUNTRY_CHANNEL_KEY)
        .distinct()
    )
    return (
        recommend_channels(silver.filter(col(DATE_COLUMN) < lit(cutoff)))
        .join(
            holdout_pairs.withColumn("charted_later", lit(True)),
            _COUNTRY_CHANNEL_KEY,
            "left",
        )
        .fillna({"charted_later": False})
        .select("country_code", "position", "channel_id", "score", "charted_later")
    )


def _get_top_unseen_channels(interactions: DataFrame, limit: int) -> DataFrame:
    """Fit ALS and return the top `limit` unseen channels per country and channel shard."""
    ship_kernels()
    countries, channels = (
        number_rows(
            interactions.select(key_col).distinct(), [key_col], index_col, start=0
        )
        for key_col, index_col in zip(_COUNTRY_CHANNEL_KEY, ("user", "item"))
    )
    ratings = materialize_as_table(
        interactions.join(countries, _COUNTRY_CHANNEL_KEY[0]).join(
            channels, _COUNTRY_CHANNEL_KEY[1]
        )
    )
    parallelism = interactions.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=6, implicitPrefs=True, alpha=2.0, regParam=0.1, seed=0)
    model = als.setNumBlocks(parallelism).fit(ratings)

    num_blocks = math.ceil(countries.count() / _COUNTRIES_PER_BLOCK)
    num_shards = math.ceil(channels.count() / _CHANNELS_PER_SHARD)
    block = col("user") % num_blocks
    shard = col("item") % num_shards
    seen_items = ratings.groupBy("user", shard.alias("shard")).agg(
        collect_list("item").alias("held")
    )
    country_factors = (
        countries.join(model.userFactors.withColumnRenamed("id", "user"), "user")
        .select(
            "*", block.alias("block"), _explode_shard_ids(num_shards).alias("shard")
        )
        .join(seen_items, ["user", "shard"], "left")
    )
    channel_factors = channels.join(
        model.itemFactors.withColumnRenamed("id", "item"), "item"
    )
    channel_factors = channel_factors.select(
        "*", _explode_shard_ids(num_blocks).alias("block"), shard.alias("shard")
    )
    tiles = country_factors.groupBy("block", "shard").cogroup(
        channel_factors.groupBy("block", "shard")
    )
    return tiles.applyInArrow(
        lambda left, right: _get_top_channels_in_tile(left, right, limit),
        "country_code string, channel_id string, score double",
    )


def _get_top_channels_in_tile(
    countries: pa.Table, channels: pa.Table, limit: int
) -> pa.Table:
    channels = channels.sort_by("item")
    items = channels["item"].to_numpy()
    country_factors, channel_factors = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
        for table in (countries, channels)
    )
    results = []
    for code, country_vector, seen_items in zip(
        countries["country_code"], country_factors, countries["held"]
    ):
        unseen_indices = np.flatnonzero(~np.isin(items, seen_items.as_py() or []))
        scores = (channel_factors[unseen_indices] * country_vector).sum(axis=1)
        top_indices = np.argsort(-scores, kind="stable")[:limit]
        ids = channels["channel_id"].take(unseen_indices[top_indices])
        results.append(
            pa.table(
                [pa.repeat(code, len(top_indices)), ids, scores[top_indices]],
                [*_COUNTRY_CHANNEL_KEY, "score"],
            )
        )
    return pa.concat_tables(results)


def _explode_shard_ids(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)).cast("array<bigint>"))
