"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import random
import re

import duckdb
import pytest

from chartlake.llm import queries
from chartlake.llm.substrings import doubling_lengths, remove_duplicate_substrings
from chartlake.llm.words import WORD_PATTERN
from chartlake.statements import get_query_sql
from tests.llm.samples import (
    replace_random_words,
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows, window):
    tokenized_rows = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, words in sorted(
        tokenized_rows, key=lambda row: (row[0] is None, row[0])
    ):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), deduplicated_text


def assert_matches_brute_force(spark, rows, window=13, **options):
    result = remove_duplicate_substrings(
        with_conflicting_columns(create_df(spark, rows)), window, **options
    ).collect()
    actual = [
        (
            doc_id,
            n_words,
            n_removed,
            [position for span in spans for position in range(*span)],
            text,
        )
        for doc_id, n_words, n_removed, spans, text in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, window), key=repr
    )


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(4, 13) == [4, 8, 13]
    assert doubling_lengths(1, 8) == [1, 2, 4, 8]
    assert doubling_lengths(4, 3) == [3]


@pytest.mark.parametrize("window, first_length", [(13, 4), (8, 1), (3, 4)])
def test_repetitive_texts_match_brute_force(spark, window, first_length):
    word_counts = random.Random(window).choices(range(90), k=120)
    rows = [
        (i * 7 % 120, generate_text(i, n_words, vocabulary=2))
        for i, n_words in enumerate(word_counts)
    ]
    assert_matches_brute_force(
        spark, rows, window, first_length=first_length, block_bytes=2000
    )


@pytest.mark.parametrize("block_bytes", [50_000, 1 << 22])
def test_edge_cases_match_brute_force(spark, block_bytes):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    twelve_word_prefix = " ".join(passage.split()[:12])
    rows = [
        *[(5, passage)] * 2,
        *[(9, f"{generate_text(3, 5)} {passage}")] * 2,
        (5, f"{passage} {passage}"),
        (None, passage),
        (None, generate_text(4, 20)),
        (-3, twelve_word_prefix),
        (6, "\t\r\n\v\f ".join(passage.split())),
        (7, passage.replace(" ", " ")),
        (8, replace_random_words(passage, 1, 2)),
        (10, long_text),
        (11, replace_random_words(long_text, 2, 50)),
        (12, "x" * 100_000),
        (13, None),
        (14, ""),
        (15, " \n "),
        *[(100 + i, f"{generate_text(100 + i, 9)} {passage}") for i in range(200)],
    ]
    assert_matches_brute_force(spark, rows, block_bytes=block_bytes)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (2, "a b")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_query_matches_reference_sql_with_single_file_scan(spark, ordinary_dir):
    result = queries.repeated_passage_removal(spark, ordinary_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{ordinary_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_query_sql(queries.repeated_passage_removal)).fetchall()
    assert collect_sorted_rows(result) == sorted(expected, key=repr)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Initial Plan")[0].count("FileScan") == 1
