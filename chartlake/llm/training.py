"""Training data helpers for the document classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from chartlake.llm.batches import null_to_empty


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for testing; false for a null id."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of at most `max_rows` documents.

    Held-out documents, labels other than 0 and 1, null ids and ids with conflicting labels are
    excluded. Rows that share an id are deduplicated by keeping the lexicographically greatest text.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    consistent_labels = (
        int_labels.filter(col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(col("label") == col("other"))
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.agg(F.max("text").alias("text")).select("text", "label")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
