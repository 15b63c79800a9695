"""Tests for the quality classifier. Low-quality samples are deliberately corrupted synthetic text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from chartlake.llm import queries
from chartlake.llm.network import Network, fit_temperature
from chartlake.llm.quality import QualityModel, build_context_vectors, pool_word_vectors
from chartlake.llm.training import sample_labelled_docs, sigmoid
from tests.llm.samples import (
    create_df,
    generate_text,
    collect_sorted_rows,
    table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def text(doc_id: int) -> str:
    clean_text = generate_text(doc_id, 20 + doc_id % 80, vocabulary=300)
    return {
        0: clean_text.replace(" ", "### "),
        1: f"{clean_text.split()[0]} " * 50,
    }.get(doc_id % 6, clean_text)


def collect_scores(model, docs) -> list[float]:
    return [row[0] for row in docs.select(model.score(col("text"))).collect()]


def test_words_in_same_context_get_similar_vectors(spark):
    texts = [f"the {animal} eats" for animal in ("cat", "dog")] + ["some prices rose"]
    context_vectors = build_context_vectors(
        create_df(spark, enumerate(texts)), slots=1 << 15
    )
    vectors = pool_word_vectors(context_vectors, pa.array(["cat", "dog", "prices"]))[
        :, : context_vectors.shape[1]
    ]
    cat, dog, prices = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert cat @ dog == pytest.approx(1) and cat @ prices < 0.6


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).uniform(-1, 1, (2000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = Network.fit(inputs[:1500], labels[:1500])
    assert ((network.probabilities(inputs[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_model_is_unaffected_by_edge_cases_and_flipped_held_out_labels(spark):
    rows = [(doc_id, text(doc_id)) for doc_id in range(300)]
    docs = with_conflicting_columns(
        create_df(spark, rows + [rows[2], (None, text(3)), (900, None), (901, "")])
    )
    labels = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(300)]
    noisy_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    noisy_labels += [
        noisy_labels[2],
        (None, 0),
        (3, None),
        (4, 7),
        (5000, 1),
        (901, 0),
        (901, 1),
    ]
    model, noisy_model = (
        QualityModel.fit(docs, create_df(spark, label_rows, LABELS_SCHEMA))
        for label_rows in (labels, noisy_labels)
    )
    assert collect_scores(model, docs) == collect_scores(noisy_model, docs.coalesce(1))
    assert all(0 <= score <= 1 for score in collect_scores(model, docs))

    long_clean_text = generate_text(1, 100_000, 300)
    long_corrupted_text = f"{text(2)} {text(6) * 3000}"
    unseen_rows = (
        [(doc_id, text(doc_id)) for doc_id in range(300, 360)]
        + [(2, long_clean_text)] * 2
        + [(0, long_corrupted_text)]
    )
    filtered_df = model.keep_good(
        with_conflicting_columns(create_df(spark, unseen_rows))
    )
    assert filtered_df.columns == docs.columns
    expected = [(doc_id, "mine") for doc_id, _ in unseen_rows if doc_id % 6 > 1]
    assert collect_sorted_rows(filtered_df.select("doc_id", "score")) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("ids, expected", [([], 0.5), ([1, 2, 3], 0.8)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, ids, expected):
    docs = create_df(spark, [(doc_id, "a b") for doc_id in ids])
    labels = [(doc_id, 1) for doc_id in ids]
    model = QualityModel.fit(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert collect_scores(
        model, create_df(spark, [(1, "any"), (2, None)])
    ) == pytest.approx([expected] * 2)
    assert model.keep_good(create_df(spark, [])).collect() == []


def test_training_sample_respects_max_rows(spark):
    docs = create_df(spark, [(i % 100, f"text {i}") for i in range(500)])
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1000)], LABELS_SCHEMA
    )
    assert sample_labelled_docs(docs, labels, "quality", max_rows=30).count() == 30


def test_held_out_recall_per_class(spark, large_dir):
    labels = dict(table_rows(large_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, large_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        predictions = [
            row.predicted for row in held_out_rows if labels[row.doc_id] == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall
