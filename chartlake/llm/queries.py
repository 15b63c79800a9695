"""Queries that run each corpus operator on a full table. All take a session and data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size

from chartlake.llm import bpe, corpus
from chartlake.llm.corpus import read_table
from chartlake.llm.exact_search import quantize, find_top_inner_products
from chartlake.llm.extraction import extract_main_text
from chartlake.llm.mixing import sample_mixture
from chartlake.llm.near_duplicates import find_duplicate_classes
from chartlake.llm.permutation_index import PermutationIndex
from chartlake.llm.quality import QualityModel
from chartlake.llm.substrings import remove_duplicate_substrings
from chartlake.llm.toxicity import ToxicityModel
from chartlake.llm.training import is_held_out
from chartlake.llm.words import word_count


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per document per epoch it is sampled in."""
    docs = read_table(spark, data_dir, "documents")
    mixture = sample_mixture(
        docs.withColumn("domain", corpus.domain_of(docs["source"])), corpus.RECIPE
    )
    n_tokens = word_count("text").alias("n_tokens")
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", n_tokens)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept text's digest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by quantized inner product for every 100th vector."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return find_top_inner_products(vectors.filter(_is_query()), vectors, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return _score_and_classify(
        docs, model.score(docs["text"]), corpus.TOXICITY_THRESHOLD
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = corpus.read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids = col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by its smallest id."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and classification of each candidate credential, omitting its value."""
    docs = read_table(spark, data_dir, "documents")
    findings = corpus.secret_scanner(spark, data_dir).scan(docs, path="source")
    length = F.length("value").alias("length")
    return findings.select(
        "doc_id", "kind", "start", length, "probability", "is_secret"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a permutation index of all vectors for every 100th vector's 10 nearest neighbours."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(vectors.filter(_is_query()), k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and return each document's probability of being good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return _score_and_classify(
        docs, model.score(docs["text"]), corpus.QUALITY_THRESHOLD
    )


def _is_query() -> Column:
    return col("vec_id") % 100 == 0


def _score_and_classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
