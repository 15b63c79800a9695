"""Tests for weighted hierarchical token budgets and seeded, epoch-by-epoch sampling of each leaf."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from chartlake.llm import corpus, queries
from chartlake.llm.mixing import Level, Recipe, allocate_leaf_budgets, sample_mixture
from tests.llm.samples import (
    create_df,
    generate_text,
    collect_sorted_rows,
    table_rows,
    with_conflicting_columns,
)

MIXTURE_LEVELS = [
    Level("domain", {"web": 3, "spam": 0}),
    Level("lang", {"en": 2}),
    Level("source"),
]
LEAF_SIZES = {
    ("web", "en", "a"): 10,
    ("web", "en", "b"): 300,
    ("web", "de", "c"): 200,
    ("books", "en", "d"): 1000,
    ("spam", "en", "e"): 1000,
}
SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    "total, expected",
    [
        pytest.param(40, [10, 10, 10, 10, 0], id="no shortage"),
        pytest.param(400, [20, 180, 100, 100, 0], id="a sibling makes up"),
        pytest.param(1280, [20, 600, 340, 320, 0], id="then another language"),
        pytest.param(2000, [20, 600, 400, 980, 0], id="then another domain"),
        pytest.param(10**15, [20, 600, 400, 2000, 0], id="all exhausted"),
        pytest.param(0, [0, 0, 0, 0, 0], id="nothing wanted"),
    ],
)
def test_shortfall_is_redistributed_at_lowest_possible_level(spark, total, expected):
    leaves = create_df(spark, LEAF_SIZES.items(), "path array<string>, tokens bigint")
    budgets = allocate_leaf_budgets(
        leaves, Recipe(MIXTURE_LEVELS, total, max_epochs=2)
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(LEAF_SIZES, expected)
    )


def test_rounding_preserves_total_budget(spark):
    leaves = create_df(
        spark, [([str(n)], 100) for n in range(7)], "path array<string>, tokens bigint"
    )
    budgets = allocate_leaf_budgets(leaves, Recipe([Level("source")], 100)).collect()
    assert Counter(row.budget for row in budgets) == {14: 5, 15: 2}


def test_sample_matches_sequential_epoch_sampling_per_leaf(spark):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 17), "hot" if doc_id % 10 else None)
        for doc_id in range(600)
    ]
    rows += [(1, "twice the same", "hot")] * 2
    rows += [(None, "no id", None), (2, generate_text(2, 30_000), "big")]
    rows += [(3, None, "hot"), (4, "", None), (5, " ", "blank")]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    recipe = Recipe(
        [Level("source", {"hot": 2, "big": 20})], total_tokens=23 * 1300, seed=5
    )
    budgets = {"hot": 2600, None: 1300, "big": 26_000}

    sort_key_cols = [
        xxhash64(lit(5), lit(epoch), xxhash64("doc_id", "text")) for epoch in range(4)
    ]
    candidates = defaultdict(Counter)
    for doc_id, text, source, *sort_keys in docs.select(
        "doc_id", "text", "source", *sort_key_cols
    ).collect():
        if n_tokens := len((text or "").split()):
            candidates[source].update(
                (epoch, key, doc_id, n_tokens) for epoch, key in enumerate(sort_keys)
            )
    expected = []
    for source, remaining_budget in budgets.items():
        for (epoch, _, doc_id, n_tokens), n_copies in sorted(
            candidates[source].items()
        ):
            if 2 * remaining_budget < n_tokens * n_copies:
                break
            remaining_budget -= n_tokens * n_copies
            expected += [(doc_id, source, epoch, "mine")] * n_copies

    mixed_df = sample_mixture(docs, recipe)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    columns = "doc_id", "source", "epoch", "plan"
    assert collect_sorted_rows(mixed_df.select(*columns)) == sorted(expected, key=repr)
    reseeded_df = sample_mixture(docs, replace(recipe, seed=6))
    assert collect_sorted_rows(reseeded_df.select(*columns)) != sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert (
        sample_mixture(
            create_df(spark, rows, SCHEMA), Recipe([Level("source")], 100)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})


def test_query_token_counts_match_domain_weights(spark, large_dir):
    texts = table_rows(large_dir, "documents", "text")
    total_budget = corpus.RECIPE.corpus_share * sum(
        len(text.split()) for (text,) in texts
    )
    actual = (
        queries.source_mixture(spark, large_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    expected = {
        domain: weight * total_budget
        for domain, weight in corpus.RECIPE.levels[0].weights.items()
    }
    assert dict(actual) == pytest.approx(expected, rel=0.02)
