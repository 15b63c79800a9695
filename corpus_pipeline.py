"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return only the columns of `documents`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5, size, when

from chartlake.llm import bpe, corpus
from chartlake.llm.batches import null_to_empty
from chartlake.llm.corpus import DOCUMENT_COLUMNS, read_table
from chartlake.llm.mixing import sample_mixture
from chartlake.llm.near_duplicates import drop_near_duplicates
from chartlake.llm.quality import QualityModel
from chartlake.scratch import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs.select(*DOCUMENT_COLUMNS), corpus.QUALITY_THRESHOLD)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Update `n_chars` if the text length changes."""
    docs_with_length = docs.select(
        *DOCUMENT_COLUMNS, length("text").alias("old_length")
    )
    redacted = corpus.secret_scanner(spark, sf_dir).redact(
        docs_with_length, path="source"
    )
    new_length = length("text")
    n_chars = when(new_length != col("old_length"), new_length).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. Rows appear once per epoch; rows with no words are dropped."""
    docs_with_domain = docs.select(
        *DOCUMENT_COLUMNS, corpus.domain_of(docs["source"]).alias("domain")
    )
    return sample_mixture(docs_with_domain, corpus.RECIPE).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` (empty for null text) and whether they decode to the input."""
    vocabulary = corpus.read_vocabulary()
    docs_with_digest = docs.select(
        "doc_id", "lang", "source", "text", md5(null_to_empty("text")).alias("digest")
    )
    return bpe.encode(docs_with_digest, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (md5(bpe.decode("token_ids", vocabulary)) == col("digest")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each output as a Parquet table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
