"""Tests for toxicity detection, including obfuscated spellings. All example text is synthetic."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chartlake.llm import queries
from chartlake.llm.lexicon import NO_TERM, TermMatcher, max_edit_distance
from chartlake.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    replace_random_words,
    create_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

INSULTS = ["dolt", "nitwit", "blockhead", "dummkopf"]
LABELS_SCHEMA = "doc_id bigint, toxic int"

EXPECTED_TOXICITY = {
    "you are a nitwit and a dolt": True,
    "What a NITWIT, what a blockhead!!": True,
    "such a n1tw1t bl0ckhe@d and d*lt": True,
    "such a nittwit and blokhed": True,
    "quel dolt,l'nitwit": True,
    '"hello" you nitwit and dolt "goodbye"': True,
    f"{generate_text(1, 50_000)} nitwit blockhead dolt nitwit": True,
    'the witness said "that nitwit and dolt" to the court': False,
    "der Begriff „Dummkopf“ und das Wort «nitwit»": False,
    "a bolt and a colt and a bolt": False,
    generate_text(2, 300): False,
    "'": False,
    " ": False,
    "": False,
    None: False,
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10)),
    st.lists(st.text("abéx", max_size=11)),
)
def test_matcher_finds_nearest_term_by_edit_distance(terms, words):
    words = (
        words
        + [term[1:] + "x" for term in terms]
        + [term[:2] + term[3:] for term in terms]
    )
    matches = zip(*TermMatcher(terms).match(pa.array(words, pa.string())))
    for word, (term_index, edits) in zip(words, matches, strict=True):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            pair
            for pair, term in zip(distances, terms)
            if pair[0] <= max_edit_distance(term)
        ]
        assert (edits, term_index) == min(candidates, default=(0, NO_TERM))


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id: int) -> str:
        words = (
            (INSULTS[doc_id % 4], INSULTS[doc_id // 4 % 4])
            if doc_id % 7 == 0
            else ("bolt", "colt")
        )
        return " ".join(
            f"{generate_text(2 * doc_id + i, 30, 400)} {word}"
            for i, word in enumerate(words)
        )

    duplicated_text = f"{generate_text(0, 99, 400)} a rarity indeed {make_text(7)}"
    rows = [(doc_id, make_text(doc_id), int(doc_id % 7 == 0)) for doc_id in range(1000)]
    rows += [
        (doc_id, replace_random_words(duplicated_text, doc_id, 1), 1)
        for doc_id in range(1000, 1030)
    ]
    # Flip all held-out labels; they must not affect training.
    labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, _, toxic in rows
    ]
    labels += [(1, 0), (2, 1), (3, None), (None, 1), (5000, 1), (2001, 0)]
    docs = create_df(
        spark,
        [row[:2] for row in rows] + [(1, make_text(1)), (None, "dolt"), (2001, None)],
    )
    return ToxicityModel.fit(
        with_conflicting_columns(docs),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )


def test_lexicon_learns_insults_and_excludes_rare_words_from_near_duplicates(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)
    assert {"bolt", "colt"} <= model.lexicon.innocent


def test_predictions_match_expected_toxicity(spark, model):
    docs = create_df(spark, enumerate([*EXPECTED_TOXICITY] * 2))
    scores = [row[0] for row in docs.select(model.score(col("text"))).collect()]
    assert [score >= 0.5 for score in scores] == [*EXPECTED_TOXICITY.values()] * 2
    assert scores[: len(EXPECTED_TOXICITY)] == scores[len(EXPECTED_TOXICITY) :]
    assert all(0 <= score <= 1 for score in scores)


def test_explanation_distinguishes_quotation_from_abuse(spark, model):
    docs = create_df(
        spark, [(1, f'they wrote "dolt". {generate_text(1, 20)} you nitwitt')]
    )
    quoted, abusive = docs.select(model.explain(col("text"))).first()[0]
    assert (quoted.position, quoted.term, quoted.edits) == (2, "dolt", 0)
    assert (abusive.position, abusive.term, abusive.edits, abusive.is_addressed) == (
        24,
        "nitwit",
        1,
        True,
    )
    assert quoted.abuse < 0.1 and abusive.abuse == 1


def test_learns_term_quoted_equally_often_in_non_toxic_texts(spark):
    templates = {0: "{} dolt {}", 1: '{} "dolt" {}'}
    texts = [
        templates.get(doc_id % 8, "{} {}").format(
            generate_text(2 * doc_id, 20, 400), generate_text(2 * doc_id + 1, 20, 400)
        )
        for doc_id in range(808)
    ]
    docs = create_df(spark, enumerate(texts))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(800)]
    model = ToxicityModel.fit(docs, create_df(spark, labels, LABELS_SCHEMA))
    flagged_df = docs.filter("doc_id >= 800").filter(model.score(col("text")) >= 0.5)
    assert [row.doc_id for row in flagged_df.collect()] == [800]


@pytest.mark.parametrize(
    "terms, expected", [([], [False, False]), (["Dolt"], [True, False])]
)
def test_falls_back_to_known_terms_without_training_data(spark, terms, expected):
    model = ToxicityModel.fit(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA), known_terms=terms
    )
    is_toxic = model.score(col("text")) >= 0.5
    docs = create_df(spark, [(1, "you dolt"), (2, "hello")])
    assert [row[0] for row in docs.select(is_toxic).collect()] == expected
    assert create_df(spark, []).select(is_toxic).collect() == []


def test_held_out_recall_per_class(spark, large_dir):
    labels = dict(table_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted for row in held_out_rows if labels[row.doc_id] == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall
