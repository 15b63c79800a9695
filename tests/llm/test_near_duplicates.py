"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chartlake.llm import queries
from chartlake.llm.darts import WeightedSets, compute_signatures
from chartlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
    find_singletons,
)
from chartlake.llm.words import mix64
from tests.llm.samples import (
    replace_random_words,
    create_df,
    generate_text,
    collect_sorted_rows,
    table_rows,
    with_conflicting_columns,
)


def brute_force_near_duplicates(rows) -> list[tuple]:
    def count_shingles(text):
        words = (text or "").split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = [count_shingles(text) for _, text in rows]
    classes = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(set)
    for i, shingles in enumerate(shingle_counts):
        for j in set().union(*(inverted_index[shingle] for shingle in shingles)):
            overlap = (shingles & shingle_counts[j]).total()
            if (
                overlap / (shingles.total() + shingle_counts[j].total() - overlap)
                >= 0.8
            ):
                merged_class = classes[i] | classes[j]
                for member in merged_class:
                    classes[member] = merged_class
        for shingle in shingles:
            inverted_index[shingle].add(i)
    member_ids = [{rows[i][0] for i in members} - {None} for members in classes]
    assignments = [
        (doc_id, min(member_ids[i], default=None), len(classes[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]
    return sorted(assignments, key=repr)


def make_edge_case_rows():
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 50_000)
    edit_chain = [generate_text(3, 300)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    return [
        *[(7, base_text)] * 3,
        (None, base_text),
        (8, base_text.replace(" ", "\n")),
        (9, replace_random_words(base_text, 1, 2)),
        (10, replace_random_words(base_text, 2, 30)),
        (10, generate_text(4, 50)),
        (None, generate_text(5, 50)),
        (11, long_text),
        (-12, replace_random_words(long_text, 3, 100)),
        (13, f"{long_text[:2000]} {generate_text(6, 3000)}"),
        *[(20, None), (21, ""), (22, " "), (23, "a b"), (24, "a  b"), (25, "b a")],
        *[(30, "go " * 104), (31, "go " * 84), (32, "go " * 60)],
        *enumerate(edit_chain, 40),
    ]


@pytest.mark.parametrize("scale", [1, 0.3, 40])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(0).uniform(0.5, 6, (2, 60)) * scale
    elements = np.tile(mix64(np.arange(60)), 2)
    sets = WeightedSets(3, np.repeat([0, 1], 60), elements, weights.ravel())
    signature_a, signature_b, empty_signature = compute_signatures(sets, 20_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.015)
    assert np.isfinite(signature_a).all() and np.isinf(empty_signature).all()


def test_edge_cases_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert collect_sorted_rows(
        find_duplicate_classes(with_conflicting_columns(create_df(spark, rows)))
    ) == brute_force_near_duplicates(rows)


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = collect_sorted_rows(deduplicated_df)
    assert set(rows) <= set(collect_sorted_rows(docs))
    expected_ids = [7, 10, 10, None, -12, 13, 20, 23, 25, 30, 32, 40]
    assert Counter(row[0] for row in rows) == Counter(expected_ids)


def test_tiling_large_buckets_preserves_duplicate_classes(spark):
    base_text = generate_text(1, 150)
    texts = [replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(150)]
    # Each of these is a near duplicate of one heavily edited variant and of no other text.
    texts += [
        replace_random_words(text, 1000 + seed, 3)
        for seed, text in enumerate(texts[5::6])
    ]
    rows = list(enumerate(texts))
    small_tile_config = SimilarityConfig(band_rows=1, bands=6, tile_bytes=20_000)
    classes_df = find_duplicate_classes(create_df(spark, rows), small_tile_config)
    assert collect_sorted_rows(classes_df) == brute_force_near_duplicates(rows)


def test_finds_near_duplicates_despite_shared_boilerplate(spark):
    boilerplate = generate_text(1, 200)
    texts = [f"{boilerplate} {generate_text(100 + seed, 70)}" for seed in range(150)]
    texts += [
        replace_random_words(text, seed, 2) for seed, text in enumerate(texts[::10])
    ]
    # These reach the similarity threshold through the shared boilerplate alone.
    texts += [
        f"{boilerplate} {generate_text(seed, n_words)}"
        for seed, n_words in ((7, 1), (8, 20), (9, 45))
    ]
    rows = list(enumerate(texts))
    small_tile_config = SimilarityConfig(band_rows=1, bands=8, tile_bytes=20_000)
    assert collect_sorted_rows(
        find_duplicate_classes(create_df(spark, rows), small_tile_config)
    ) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_text_at_similarity_threshold_is_not_a_singleton(spark, partitions):
    eighty_shingles = generate_text(1, 84)
    texts = {
        "common part": eighty_shingles,
        "at the threshold": f"{eighty_shingles} {generate_text(2, 20)}",
        "just below": f"{eighty_shingles} {generate_text(3, 21)}",
        "repeats only itself": "go " * 100,
        "empty": "",
    }
    docs = create_df(spark, texts.items(), "digest string, text string").repartition(
        partitions
    )
    singleton_digests = {
        row.digest for row in find_singletons(docs, SimilarityConfig()).collect()
    }
    assert singleton_digests == {"just below", "repeats only itself", "empty"}


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_input_without_duplicates(spark, rows):
    assert collect_sorted_rows(
        find_duplicate_classes(create_df(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert collect_sorted_rows(drop_near_duplicates(create_df(spark, rows))) == rows


def test_query_matches_brute_force(spark, ordinary_dir):
    expected = brute_force_near_duplicates(
        table_rows(ordinary_dir, "documents", "doc_id", "text")
    )
    classes_df = queries.near_duplicate_classes(spark, ordinary_dir)
    assert collect_sorted_rows(classes_df) == [row[:2] for row in expected]
