"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random

import pytest
import tiktoken

from chartlake.llm import bpe, corpus, queries
from chartlake.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    create_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

ALPHABET = [
    *"ab sn't'll\n\t\r\x0b\x1c\x00\x85\xa0 　é日本😀٣²01.-ßЖ́",
    "  ",
    "'s",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.read_vocabulary()


def build_tiktoken_encoder(vocabulary):
    options = {"pat_str": bpe.SPLIT_PATTERN, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def assert_round_trip(spark, vocabulary, texts):
    docs = with_conflicting_columns(create_df(spark, enumerate(texts))).coalesce(2)
    encoded = bpe.encode(docs, vocabulary)
    assert encoded.columns == ["doc_id", *CONFLICTING_COLUMN_NAMES, "token_ids"]
    actual = encoded.select(
        "doc_id", "token_ids", bpe.decode("token_ids", vocabulary), "known"
    )
    encode = build_tiktoken_encoder(vocabulary)
    texts = [text or "" for text in texts]
    expected = [
        (doc_id, encode(text), text.encode(), "mine")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_round_trips_edge_case_texts(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        *[None, "", " ", "a", "<|endoftext|>", "same text", "same text", " \n \n  x  "],
        *["a" * size for size in (2, 3, 7, 255, 256, 257, 20_000)],
        "".join(rng.choices("abcdefgh", k=20_000)),
        " " * 3000 + "=" * 3000,
        generate_text(1, 100_000),
        *["".join(rng.choices(ALPHABET, k=40)) for _ in range(1000)],
    ]
    assert_round_trip(spark, vocabulary, texts)


def test_round_trips_with_word_cache_eviction(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_WORDS_REMEMBERED", 150)
    monkeypatch.setattr(bpe, "_BYTES_AT_ONCE", 3000)
    assert_round_trip(
        spark,
        vocabulary,
        [generate_text(i % 40, i % 30) for i in range(200)] + [""] * 9,
    )


def test_round_trips_with_out_of_order_ranks_and_unreachable_token(spark):
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aab",
        b"bab",
        b"ab",
        b"aa",
        b"bbb",
        b"ba",
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(300)]
    assert_round_trip(spark, vocabulary, ["bbb", "bbbb", *words])


def test_encode_handles_empty_input(spark, vocabulary):
    assert bpe.encode(create_df(spark, []), vocabulary).collect() == []


def test_decode_skips_unknown_and_null_ids(spark, vocabulary):
    ids_df = create_df(
        spark, [(None,), ([-1, vocabulary.ranks[b"a"], None, 10**6],)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [b"", b"a"]


def test_query_digests_match_tiktoken(spark, vocabulary, ordinary_dir):
    def build_expected_row(doc_id, text):
        token_ids = encode(text)
        joined_ids = " ".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (joined_ids, text)
            ),
        )

    encode = build_tiktoken_encoder(vocabulary)
    expected = {
        build_expected_row(*row)
        for row in table_rows(ordinary_dir, "documents", "doc_id", "text")
    }
    assert set(queries.token_round_trip(spark, ordinary_dir).collect()) == expected
