"""Tests for secret detection, false-positive filtering and redaction. All credentials are fake."""

import hashlib
import random
import string

import pytest

from chartlake.llm import corpus
from chartlake.llm.secret_examples import generate_synthetic_findings
from chartlake.llm.secret_scan import SecretScanner, dictionary_coverage
from tests.llm.samples import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


FAKE_HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
FAKE_AWS_ACCESS_KEY = "AKIA" + random_string(16, string.ascii_uppercase + string.digits)
FAKE_PRIVATE_KEY = "\n".join(
    [
        "-----BEGIN PRIVATE KEY-----",
        random_string(64),
        random_string(63),
        "QQ==",
        "-----END PRIVATE KEY-----",
    ]
)
SECRET_CASES = [
    ('so token = "{}" and on', FAKE_HEX_TOKEN),
    ('SO!! TOKEN = "{}"!!', FAKE_HEX_TOKEN.upper()),
    ("é😀 in prose {} goes on", FAKE_AWS_ACCESS_KEY),
    ("see https://example.org/keys/{} there", FAKE_AWS_ACCESS_KEY),
    ("{}", "ghp_" + random_string(36)),
    ("export DB_PASSWORD={}", random_string(14)),
    ("mysql://admin:{}@db.example.org", random_string(12)),
    ("Authorization: Bearer {}", random_string(40)),
    ("the key\n{}\nends here", FAKE_PRIVATE_KEY),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {FAKE_HEX_TOKEN} yesterday",
    f'checksum = "{FAKE_HEX_TOKEN}"',
    'api_key = "your_api_key_here"',
    "password: ********",
    "token = get_token()",
    "AKIA" + "X" * 16,
    "order 4845168114407329 of 123e4567-e89b-12d3-a456-426614174000",
    "AbstractSingletonProxyFactory in annual-report-summary-2019",
    generate_text(1, 500),
]


@pytest.fixture(scope="module")
def words():
    return corpus.read_vocabulary().words()


@pytest.fixture(scope="module")
def scanner(spark, words):
    return SecretScanner.fit(generate_synthetic_findings(spark, words), words)


def test_dictionary_coverage():
    assert (
        dictionary_coverage("xxOpenSesame", frozenset({"open", "pens", "sesame"}))
        == 10 / 12
    )
    assert dictionary_coverage("", frozenset()) == 0


def test_flags_only_secrets(spark, scanner):
    texts = [
        template.format(value) for template, value in SECRET_CASES
    ] + NON_SECRET_TEXTS
    findings_df = scanner.scan(
        with_conflicting_columns(create_df(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, template.index("{"), value)
        for doc_id, (template, value) in enumerate(SECRET_CASES)
    ]
    assert (
        collect_sorted_rows(
            findings_df.filter("is_secret").select("doc_id", "start", "value")
        )
        == expected
    )
    assert findings_df.filter("NOT is_secret").count() >= len(NON_SECRET_TEXTS)


def test_weak_password_classification_depends_on_path(spark, scanner):
    paths = ["config/prod.yml", "tests/test_db.py"]
    docs = create_df(
        spark, [(1, 'password = "Winter2019"', path) for path in paths], SCHEMA
    )
    findings_df = scanner.scan(docs, path="source").select("path", "is_secret")
    assert collect_sorted_rows(findings_df) == list(zip(paths, [True, False]))


def test_held_out_accuracy(spark, scanner, words):
    examples = generate_synthetic_findings(spark, words, count=1000, seed=1).collect()
    rows = [
        (doc_id, row.before + row.value + row.after, row.path)
        for doc_id, row in enumerate(examples)
    ]
    secrets_df = scanner.scan(create_df(spark, rows, SCHEMA), path="source").filter(
        "is_secret"
    )
    flagged_ids = {row.doc_id for row in secrets_df.collect()}
    is_correct = [
        (doc_id in flagged_ids) == row.is_secret for doc_id, row in enumerate(examples)
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_redaction_replaces_only_secrets(spark, scanner):
    long_text = generate_text(2, 100_000)
    templates = [
        *[(1, "{0} 😀 {0}")] * 2,
        (1, "other {0}."),
        (None, "{0}"),
        (2, long_text + " {0}"),
    ]
    non_secret_rows = [(3, None, "a"), (4, "", None), (5, "1" * 50_000, None)]
    non_secret_rows += [(6, text, "a") for text in NON_SECRET_TEXTS]

    def create_docs(value: str):
        rows = [
            (doc_id, template.format(value), None) for doc_id, template in templates
        ]
        return with_conflicting_columns(
            create_df(spark, rows + non_secret_rows, SCHEMA)
        )

    redacted_df = scanner.redact(create_docs(FAKE_AWS_ACCESS_KEY), path="source")
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        create_docs("[SECRET]")
    )


def test_empty_input_returns_no_rows(spark, scanner):
    assert scanner.scan(create_df(spark, [])).collect() == []
    assert scanner.redact(create_df(spark, [])).collect() == []
