"""Bradley-Terry strength estimation from round-robin contests."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from chartlake.operators.kernels import ship_kernels
from chartlake.operators.keys import number_rows
from chartlake.operators.tiles import SLICE_WIDTH, iter_pair_indices, build_tiles
from chartlake.scratch import materialize

_TILES_PER_PACK = 512

_PLAYER_STATS_SCHEMA = "pack bigint, player string, matches bigint, wins double"


def bradley_terry(
    rankings: DataFrame,
    contest_keys: Sequence[str],
    iterations: int,
    width: int = SLICE_WIDTH,
    tiles_per_pack: int = _TILES_PER_PACK,
) -> DataFrame:
    """Compute `matches`, `wins` and `strength` per `player` from their `place` in each contest.

    `rankings` has one row per contest and player. The smaller place wins and a tie is half a win.
    Strengths start at 1, and each iteration sets s to
    (wins + 1) / (2 / (s + 1) + the sum of 1 / (s + opponent's s) over all matches): the
    minorize-maximize update of Hunter (2004), smoothed by one win and one loss against strength 1.

    Pairwise matches are never materialized as rows. Contests are stored once as tiles, with adjacent
    contests batched by `pack`. Each iteration aggregates within batches and then per player, so it
    shuffles only one row per batch and player, even for a player that is in every contest.
    """
    ship_kernels()
    tiles = build_tiles(materialize(rankings), contest_keys, "player", width)
    batched_tiles = number_rows(
        tiles, [*contest_keys, "tile"], "tile_no", start=0
    ).select(floor(col("tile_no") / tiles_per_pack).alias("pack"), "seats")
    ratings = materialize(
        batched_tiles.groupBy("pack")
        .applyInArrow(_count_matches_and_wins, _PLAYER_STATS_SCHEMA)
        .withColumns(
            {
                "matches": _sum_per_player("matches"),
                "wins": _sum_per_player("wins"),
                "strength": lit(1.0),
            }
        )
    )
    new_strength = (col("wins") + 1) / (
        2 / (col("strength") + 1) + _sum_per_player("exposure")
    )
    for _ in range(iterations):
        ratings = (
            batched_tiles.groupBy("pack")
            .cogroup(ratings.groupBy("pack"))
            .applyInArrow(
                _sum_inverse_pair_strengths,
                f"{_PLAYER_STATS_SCHEMA}, strength double, exposure double",
            )
            .withColumn("strength", new_strength)
            .drop("exposure")
        )
    return ratings.drop("pack").distinct()


def _sum_per_player(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("player"))


def _count_matches_and_wins(pack: pa.Table) -> pa.Table:
    """Count each player's matches and wins in one batch of tiles."""
    tiles = pack["seats"].combine_chunks()
    players = tiles.flatten().field("player").dictionary_encode()
    player_idx = players.indices.to_numpy()
    num_players = len(players.dictionary)
    ranks = tiles.flatten().field("place").to_numpy()
    matches = np.zeros(num_players, np.int64)
    wins = np.zeros(num_players)
    for left, right in iter_pair_indices(tiles):
        for player, opponent in ((left, right), (right, left)):
            outcomes = (ranks[player] < ranks[opponent]) + (
                ranks[player] == ranks[opponent]
            ) / 2
            matches += np.bincount(player_idx[player], minlength=num_players)
            wins += np.bincount(player_idx[player], outcomes, num_players)
    columns = [
        pa.repeat(pack["pack"][0], num_players),
        players.dictionary,
        matches,
        wins,
    ]
    return pa.table(columns, ["pack", "player", "matches", "wins"])


def _sum_inverse_pair_strengths(pack: pa.Table, players: pa.Table) -> pa.Table:
    """Sum 1 / (own strength + opponent's strength) over each player's matches in one batch."""
    tiles = pack["seats"].combine_chunks()
    player_idx = pc.index_in(
        tiles.flatten().field("player"), players["player"]
    ).to_numpy()
    strengths = players["strength"].to_numpy()[player_idx]
    inverse_sums = np.zeros(len(players))
    for left, right in iter_pair_indices(tiles):
        terms = 1 / (strengths[left] + strengths[right])
        inverse_sums += np.bincount(player_idx[left], terms, len(players))
        inverse_sums += np.bincount(player_idx[right], terms, len(players))
    return players.append_column("exposure", pa.array(inverse_sums))
