"""Test operators against brute-force references. Small limits force the large-input code paths."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from chartlake.analytics.countries import MAX_FOLLOW_LAG_DAYS, build_follower_edges
from chartlake.operators.components import connected_components
from chartlake.operators.convergence import ConvergenceError, bounded_iterations
from chartlake.operators.intervals import join_point_in_time, count_overlapping_pairs
from chartlake.operators.joins import join_null_safe
from chartlake.operators.keys import number_rows, assign_surrogate_keys
from chartlake.operators.pagerank import pagerank
from chartlake.operators.percentiles import exact_percentiles
from chartlake.operators.ratings import bradley_terry
from chartlake.operators.similarity import (
    SimilarityThreshold,
    build_chunked_sets,
    generate_top_k_candidates,
    find_most_similar,
    find_similarity_groups,
)
from chartlake.operators.tiles import build_tiles
from tests.support import assert_results_equal, january_date, create_df, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_rows_are_numbered_across_partitions(spark):
    values_df = spark.range(1000).select((col("id") * 7 % 1000).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(values_df, [desc("value")], "number", start=5)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df) == [(value, 1004 - value) for value in range(1000)]


@pytest.mark.parametrize("stored_keys, first", [([], 1), ([3, 2**40], 2**40 + 1)])
def test_surrogate_keys_start_after_max_existing_key(spark, stored_keys, first):
    existing_df = create_df(spark, "key bigint", [(key,) for key in stored_keys])
    members_df = create_df(spark, "id string", [("9",), ("104",)])
    keyed_df = assign_surrogate_keys(members_df, existing_df, "key", ["id"])
    assert rows(keyed_df) == [("104", first), ("9", first + 1)]
    assert assign_surrogate_keys(
        members_df.limit(0), existing_df, "key", ["id"]
    ).isEmpty()


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3)])
    assert rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("", 2, None),
    ]


def test_percentiles_of_a_group_that_spans_partitions(spark):
    rng = random.Random(1)
    groups = {"hot": [rng.randint(-9, 9) for _ in range(500)], "one": [4], None: [1, 2]}
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    values_df = create_df(spark, "key string, value double", [*records, ("one", None)])
    quantiles = {"low": 0.0, "median": 0.5, "p93": 0.93, "high": 1.0}
    with settings(spark, NO_COALESCE_CONF):
        actual = exact_percentiles(values_df, ["key"], "value", quantiles)
    expected = [
        (key, *np.quantile(values, [*quantiles.values()]))
        for key, values in groups.items()
    ]
    assert_results_equal(actual, create_df(spark, actual.schema, expected))


def test_interval_operators_with_overlapping_and_inverted_intervals(spark):
    rng = random.Random(2)
    versions = []
    for key in range(60):
        start = rng.randint(1, 20)
        end = rng.choice(
            [None, *[january_date(start + length) for length in range(-2, 5)]]
        )
        versions.append((key, rng.choice("abcdef"), january_date(start), end))
    observations = [
        (entity, january_date(day))
        for entity in [*"abcdefg", None]
        for day in range(30)
    ]
    versions_df = create_df(
        spark, "key bigint, entity string, valid_from date, valid_to date", versions
    )

    expected_matches, overlapping_pairs = [("a", None, None, None)], set()
    for entity, date in observations:
        keys = [
            v[0] for v in versions if v[1] == entity and v[2] <= date <= (v[3] or date)
        ]
        expected_matches.append(
            (entity, date, len(keys) or None, max(keys, default=None))
        )
        overlapping_pairs |= {
            (entity, *pair) for pair in itertools.combinations(keys, 2)
        }

    observations_df = create_df(
        spark, "entity string, day date", [*observations, ("a", None)]
    )
    actual = join_point_in_time(
        observations_df, versions_df, "entity", "day", "key", "left"
    )
    assert_results_equal(actual, create_df(spark, actual.schema, expected_matches))
    overlap_counts_df = count_overlapping_pairs(versions_df, "entity").filter(
        "pairs > 0"
    )
    assert dict(rows(overlap_counts_df)) == Counter(
        entity for entity, _, _ in overlapping_pairs
    )


@pytest.mark.parametrize("partitioning", [NO_COALESCE_CONF, {}])
def test_connected_components_of_path_star_and_single_edge(spark, partitioning):
    edges = [
        *[(n, n + 1) for n in range(60)],
        *[(100, n) for n in range(101, 140)],
        (200, 201),
    ]
    with settings(spark, partitioning):
        labels_df = connected_components(create_df(spark, "a int, b int", edges))
    actual = defaultdict(set)
    for node, component in rows(labels_df):
        actual[component].add(node)
    expected = compute_expected_components(itertools.chain(*edges), edges)
    assert set(map(frozenset, actual.values())) == set(expected.values())


@pytest.mark.parametrize(
    "overlap, chunk_size",
    [
        (SimilarityThreshold(Fraction(2, 5), 3), 4),
        (SimilarityThreshold(Fraction(1, 2)), 4096),
    ],
)
def test_similarity_groups_with_duplicate_sets_and_hot_element(
    spark, overlap, chunk_size
):
    rng = random.Random(3)
    sets = {}
    for i in range(70):
        element_pool = range(i // 7 * 6 + 1, i // 7 * 6 + 12)
        sets[f"s{i}"] = {0, *rng.sample(element_pool, rng.choice([0, 1, 2, 4, 6, 9]))}
    sets |= {f"copy{i}": sets[f"s{i % 6}"] for i in range(30)}

    def are_similar(a: set, b: set) -> bool:
        return len(a & b) >= max(overlap.min_shared, overlap.threshold * len(a | b))

    edges = [
        (a, b)
        for a, b in itertools.permutations(sets, 2)
        if are_similar(sets[a], sets[b])
    ]
    degrees = Counter(a for a, _ in edges)
    groups = compute_expected_components(sets, edges)
    expected = [
        (set_id, min(group), len(group), degrees[set_id])
        for set_id, group in groups.items()
    ]

    records = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    members_df = create_df(spark, "owner string, element int", records + records[::3])
    actual = find_similarity_groups(members_df, ["element"], overlap, chunk_size)
    assert_results_equal(actual, create_df(spark, actual.schema, expected))


@pytest.mark.parametrize("size, damping", [(10, 0.6), (60, 0.85)])
def test_pagerank_with_dangling_nodes_matches_power_iteration(spark, size, damping):
    rng = random.Random(4)
    weights = np.zeros((size, size))
    for _ in range(2 * size):
        weights[rng.randrange(size - 1), rng.randrange(size - 3)] = rng.randint(1, 5)
    edges = [
        (int(src), int(dst), weights[dst, src]) for dst, src in zip(*weights.nonzero())
    ]

    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.full(size, 1 / size)
    for _ in range(500):
        expected = (1 - damping) / size + damping * weights / weights.sum(
            axis=0
        ) @ expected

    nodes_df = spark.range(size).toDF("node")
    edges_df = create_df(spark, "source bigint, target bigint, weight double", edges)
    scores_df = pagerank(nodes_df, edges_df, damping)
    assert [score for _, score in rows(scores_df)] == pytest.approx(expected, abs=1e-10)


def test_bounded_iterations_raises_without_convergence():
    with pytest.raises(ConvergenceError, match="Waiting did not converge in 3"):
        list(bounded_iterations("Waiting", limit=3))


def test_top_k_similarity_is_exact_and_prunes_hot_element_candidates(spark):
    rng = random.Random(7)
    sets = {
        set_id: {
            0,
            *(set_id // 8 * 100 + n for n in rng.sample(range(1, 30), 8 + set_id % 9)),
        }
        for set_id in range(160)
    } | {set_id: {0, -set_id} for set_id in range(160, 240)}
    records = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    members_df = create_df(spark, "owner bigint, element bigint", records)

    def find_nearest_neighbours(a: int) -> list[int]:
        other_ids = sorted(sets.keys() - {a})
        return sorted(
            other_ids, key=lambda b: -len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        )[:3]

    expected = [
        (a, position, b)
        for a in sets
        for position, b in enumerate(find_nearest_neighbours(a), 1)
    ]
    actual = find_most_similar(members_df, ["element"], 3, chunk_size=16)
    assert rows(actual, "a", "position", "b") == expected
    assert (
        generate_top_k_candidates(
            build_chunked_sets(members_df, ["element"], 16), 3
        ).count()
        < len(sets) ** 2 / 25
    )


def test_large_group_is_split_into_bounded_tiles(spark):
    members_df = spark.range(400).select(lit("all").alias("group"), "id")
    tile_sizes = rows(
        build_tiles(members_df, ["group"], "id", width=20).select(F.size("seats"))
    )
    assert len(tile_sizes) == 20 * 21 // 2
    assert max(tile_sizes) < (80,)


def test_bradley_terry_with_large_contest_ties_and_isolated_player(spark):
    rng = random.Random(5)
    players = [f"p{i}" for i in range(25)]
    contests = [
        {player: rng.randint(1, 6) for player in rng.sample(players, size)}
        for size in (25, 2, 3, 5, 9)
    ] + [{"alone": 1}]
    matches = [
        (player, opponent, (np.sign(ranks[opponent] - ranks[player]) + 1) / 2)
        for ranks in contests
        for player, opponent in itertools.permutations(ranks, 2)
    ]
    strengths = dict.fromkeys([*players, "alone"], 1.0)
    opponents = {
        name: [opponent for player, opponent, _ in matches if player == name]
        for name in strengths
    }
    wins = {
        name: sum(score for player, _, score in matches if player == name)
        for name in strengths
    }
    for _ in range(3):
        strengths = {
            player: (wins[player] + 1)
            / (
                2 / (strength + 1)
                + sum(
                    1 / (strength + strengths[opponent])
                    for opponent in opponents[player]
                )
            )
            for player, strength in strengths.items()
        }

    records = [
        (contest_id, *pair)
        for contest_id, ranks in enumerate(contests)
        for pair in ranks.items()
    ]
    rankings_df = create_df(spark, "contest int, player string, place int", records)
    actual = bradley_terry(
        rankings_df, ["contest"], iterations=3, width=4, tiles_per_pack=5
    )
    expected = [
        (name, len(opponents[name]), wins[name], strengths[name]) for name in strengths
    ]
    assert_results_equal(actual, create_df(spark, actual.schema, expected))


def test_follower_edges_with_video_in_every_country(spark):
    rng = random.Random(6)
    countries = [f"X{i}" for i in range(15)]
    videos = [
        {country: rng.randint(1, 8) for country in rng.sample(countries, country_count)}
        for country_count in (15, 1, 2, 6, 6)
    ]
    edge_counts = Counter(
        (follower, leader)
        for arrival_days in videos
        for follower, leader in itertools.permutations(arrival_days, 2)
        if 0 < arrival_days[follower] - arrival_days[leader] <= MAX_FOLLOW_LAG_DAYS
    )

    records = [
        (f"v{i}", country, january_date(day))
        for i, arrival_days in enumerate(videos)
        for country, day in arrival_days.items()
    ]
    arrivals_df = create_df(
        spark, "video_id string, country_code string, arrival_date date", records
    )
    expected = sorted((*pair, count) for pair, count in edge_counts.items())
    assert rows(build_follower_edges(arrivals_df, width=3)) == expected
