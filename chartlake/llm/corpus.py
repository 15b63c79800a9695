"""Corpus table readers and configuration for corpus queries and pipeline stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from chartlake.llm.mixing import Level, Recipe
from chartlake.llm.secret_examples import generate_synthetic_findings
from chartlake.llm.secret_scan import SecretScanner
from chartlake.llm.vocabulary import Vocabulary
from chartlake.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5

# Sources for each curated domain. All other sources map to "web".
DOMAINS = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "science": ["src8", "src9"],
}

RECIPE = Recipe(
    levels=[
        Level("domain", {"web": 0.4, "books": 0.25, "news": 0.2, "science": 0.15}),
        Level("lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, unlisted=0.02),
        Level("source"),
    ],
    corpus_share=0.7,
    max_epochs=2,
    seed=1,
)

# These settings limit memory usage and do not affect results.
_SESSION_DEFAULTS = {
    # Spark's default batch sizes suit short rows and would hold too many long texts in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The session retains every plan string, and encoding plans embed the whole vocabulary.
    "spark.sql.maxPlanStringLength": "65536",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, applying text-processing defaults to any unset session configs."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet(_get_table_path(data_dir, name))


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Read the `byte_bpe_50k` vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.read(directory / "byte_bpe_50k.tiktoken")


def secret_scanner(spark: SparkSession, data_dir: str) -> SecretScanner:
    """Train a scanner on synthetic findings plus the `secret_findings` table, if it exists."""
    words = read_vocabulary().words()
    findings = generate_synthetic_findings(spark, words)
    if files.exists(spark, _get_table_path(data_dir, "secret_findings")):
        reviewed_findings = read_table(spark, data_dir, "secret_findings")
        findings = findings.union(reviewed_findings.select(findings.columns))
    return SecretScanner.fit(findings, words)


def domain_of(source: Column) -> Column:
    """Map `source` to its domain, defaulting to `web`."""
    curated_domains = [
        when(source.isin(sources), domain) for domain, sources in DOMAINS.items()
    ]
    return coalesce(*curated_domains, lit("web"))


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
