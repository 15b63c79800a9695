"""End-to-end tests for the corpus pipeline. The low-quality text and credential are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from chartlake.llm.corpus import DOCUMENT_COLUMNS, RECIPE
from chartlake.scratch import materialize_as_table
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


def write_input_tables(spark, data_dir, docs, labels) -> str:
    with_conflicting_columns(create_df(spark, docs, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def make_document(doc_id, text):
    return (
        doc_id,
        text,
        ["en", "de", None][len(text) % 3],
        f"src{len(text) % 2}",
        len(text),
    )


def test_chained_stages_produce_expected_output(spark, tmp_path):
    clean_docs = [
        make_document(doc_id, generate_text(doc_id, 150)) for doc_id in range(200)
    ]
    low_quality_docs = [
        make_document(doc_id, generate_text(doc_id, 150).replace(" ", "$$$ "))
        for doc_id in range(200, 250)
    ]
    duplicates = [
        clean_docs[0],
        make_document(300, clean_docs[1][1]),
        make_document(301, replace_random_words(clean_docs[2][1], 1, 1)),
    ]
    secret_template = f'{generate_text(400, 150)} token = "{{}}"'
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id in range(0, 250, 2)]
    doc_with_secret = make_document(400, secret_template.format(FAKE_TOKEN))
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*clean_docs, *low_quality_docs, *duplicates, doc_with_secret],
        labels,
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    assert Counter(filtered) == Counter([*clean_docs, *duplicates, doc_with_secret])
    assert Counter(deduplicated) == Counter([*clean_docs, doc_with_secret])
    redacted_text = secret_template.format("[SECRET]")
    assert Counter(redacted) == Counter(
        [*clean_docs, (400, redacted_text, *doc_with_secret[2:4], len(redacted_text))]
    )
    assert set(mixed) < set(redacted)
    assert len(mixed) == pytest.approx(RECIPE.corpus_share * len(redacted), abs=4)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 150 for row in encoded
    )


def test_each_stage_handles_edge_cases(spark, tmp_path):
    long_doc = make_document(3, generate_text(1, 60_000))
    rows = [
        (None,) * 5,
        (1, None, "en", "src0", 0),
        make_document(2, ""),
        long_doc,
        long_doc,
    ]
    data_dir = write_input_tables(spark, tmp_path, rows, [(None, None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.columns == list(DOCUMENT_COLUMNS) for result in results[:-1])
    assert [len(result.collect()) for result in results] == [5, 2, 5, 2, 5]


def test_run_on_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
    assert "token_ids" in result.columns and result.collect() == []
