"""Detect and redact credentials using regex candidate matching and a random forest classifier.

Features include a candidate's length, character class transitions, dictionary coverage, document
path and surrounding words. These let the classifier distinguish a real key from a commit hash or a
placeholder with the same format.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    md5,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chartlake.llm.batches import map_texts, null_to_empty, make_unique_column_name
from chartlake.llm.secret_candidates import (
    CREDENTIAL_WORD,
    KNOWN_PREFIX,
    CANDIDATE_PREFILTER,
    find_candidates,
)
from chartlake.scratch import materialize_as_table

_CANDIDATE_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "value": "string",
        "before": "string",
        "after": "string",
    }
)
_WORD_SIZES = range(4, 13)

# Each pattern yields one feature: its match count divided by the length of the value.
_COUNT_FEATURE_PATTERNS = {
    "digits": "[0-9]",
    "capitals": "[A-Z]",
    "hexadecimal": "[0-9A-Fa-f]",
    "symbols": "[^0-9A-Za-z]",
    "letter to digit or back": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "lower case to capital": "[a-z](?=[A-Z])",
    "to the same character": r"(.)(?=\1)",
}
_TRAILING_SEPARATORS = r"\W{0,8}$"
# Each (column, pattern) pair yields one binary feature: whether the column matches the pattern.
_FLAG_FEATURE_PATTERNS = [
    ("kind", "private_key"),
    ("kind", "url_password"),
    ("value", f"^{KNOWN_PREFIX}"),
    ("value", r"(?i)example|changeme|redacted|your[_-]|xxxxx|^[<$]|[(\[{]"),
    ("before", f"(?i){CREDENTIAL_WORD}{_TRAILING_SEPARATORS}"),
    (
        "before",
        f"(?i)(commit|checksum|digest|etag|hash|id|md5|sha\\d*|base64){_TRAILING_SEPARATORS}",
    ),
    ("before", f"[:=]{_TRAILING_SEPARATORS}"),
    ("after", "^[\"']"),
    ("path", r"(?i)test|example|sample|fixture|mock|readme|docs?/"),
    ("path", r"(?i)\.env|conf|credential|deploy|prod|secret"),
]


@dataclass(frozen=True)
class SecretScanner:
    """A random forest trained on labelled findings, with the dictionary used for its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, dictionary: Iterable[str], max_examples: int = 100_000
    ) -> "SecretScanner":
        """Train on a hash-based sample of at most `max_examples` rows of `findings`.

        `findings` needs `kind`, `value`, `before`, `after` and `path` as returned by `scan`, plus a
        reviewed `is_secret` label. Rows with a null label are dropped; at least one must remain.
        """
        words = frozenset(
            word.lower() for word in dictionary if len(word) in _WORD_SIZES
        )
        columns = ["kind", "value", "before", "after", "path", "is_secret"]
        labelled = findings.select(columns).dropna(subset="is_secret")
        sample = labelled.orderBy(xxhash64(*columns)).limit(max_examples)
        examples = sample.select(
            _build_features(words), col("is_secret").cast("double").alias("label")
        )
        classifier = RandomForestClassifier(numTrees=40, maxDepth=10, seed=0)
        return cls(classifier.fit(materialize_as_table(examples)), words)

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return one scored row per candidate secret in the `text` column of `docs`.

        Output columns are `doc_id`, `path`, `kind`, `start` (zero-based, in code points), `value`,
        the `before` and `after` context, `probability` and `is_secret` (probability >= threshold).
        `path` optionally names a column holding the document's source path; a null path provides
        no signal. Null and empty texts yield no candidates, duplicate rows yield duplicate
        candidates, and other columns are ignored.
        """
        return self._judged(
            docs.select("doc_id", _path_or_null(path).alias("path"), "text")
        )

    def redact(
        self, docs: DataFrame, path: str | None = None, mask: str = "[SECRET]"
    ) -> DataFrame:
        """Return all rows of `docs` with each secret in `text` replaced by `mask`.

        Everything else is unchanged, and null text stays null. Only the secret offsets are joined
        back to the documents, so Spark can broadcast them when their size is small enough.
        """
        key_col = make_unique_column_name(docs, "key")
        spans_col = make_unique_column_name(docs, "spans")
        key_json = to_json(
            array(col("doc_id").cast("string"), _path_or_null(path), md5("text"))
        )
        keyed = docs.withColumn(key_col, unhex(md5(key_json)))
        findings = self._judged(
            keyed.select(key_col, _path_or_null(path), "text").toDF(
                "doc_id", "path", "text"
            )
        )
        span = array("start", col("start") + F.length("value"))
        secrets = findings.where("is_secret").groupBy(col("doc_id").alias(key_col))
        secrets = secrets.agg(flatten(sort_array(collect_set(span))).alias(spans_col))
        joined = keyed.join(materialize_as_table(secrets), key_col, "left")
        masked = joined.withColumn(
            "text", _mask_spans(col("text"), col(spans_col), mask)
        )
        return masked.drop(key_col, spans_col)

    def _judged(self, docs: DataFrame) -> DataFrame:
        candidates = docs.select(
            "doc_id", "path", inline_outer(_extract_candidates(col("text")))
        )
        candidates = candidates.where(col("kind").isNotNull())
        scored = self.forest.transform(
            candidates.select("*", _build_features(self.dictionary))
        )
        probability = 1 - vector_to_array(col("probability"))[0]
        scored = scored.select(*candidates.columns, probability.alias("probability"))
        return scored.withColumn("is_secret", col("probability") >= self.threshold)


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters in `value` that are covered by a dictionary word."""
    value, n_covered, covered_end = value.lower(), 0, 0
    for start in range(len(value)):
        sizes = (
            size for size in _WORD_SIZES if value[start : start + size] in dictionary
        )
        covered_end = max(covered_end, start + max(sizes, default=0))
        n_covered += start < covered_end
    return n_covered / max(len(value), 1)


def _path_or_null(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def _extract_candidates(text: Column) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        passes_prefilter = pc.match_substring_regex(texts, CANDIDATE_PREFILTER)
        prefiltered = pc.if_else(passes_prefilter, texts, "").to_pylist()
        return pa.array(
            [list(find_candidates(text)) for text in prefiltered],
            pa.list_(_CANDIDATE_TYPE),
        )

    return map_texts(
        text, extract_batch, from_arrow_type(pa.list_(_CANDIDATE_TYPE)).simpleString()
    )


def _build_features(dictionary: frozenset[str]) -> Column:
    value = null_to_empty("value")
    length = greatest(F.length(value), lit(1))
    rates = [
        regexp_count(value, lit(pattern)) / length
        for pattern in _COUNT_FEATURE_PATTERNS.values()
    ]
    flags = [
        null_to_empty(column).rlike(pattern).cast("double")
        for column, pattern in _FLAG_FEATURE_PATTERNS
    ]
    spelling = map_texts(
        value, partial(_compute_spelling_features, dictionary), "array<double>"
    )
    return array_to_vector(concat(array(length, *rates, *flags), spelling)).alias(
        "features"
    )


def _compute_spelling_features(
    dictionary: frozenset[str], values: pa.Array
) -> pa.Array:
    """Compute dictionary coverage, entropy and the rate of sequential characters (e.g. `abcd`)."""
    rows = []
    for value in values.to_pylist():
        size = max(len(value), 1)
        entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
        n_sequential = sum(ord(b) - ord(a) == 1 for a, b in zip(value, value[1:]))
        rows.append(
            [dictionary_coverage(value, dictionary), entropy, n_sequential / size]
        )
    return pa.array(rows, pa.list_(pa.float64()))


def _mask_spans(text: Column, offsets: Column, mask: str) -> Column:
    """Replace each span of `text` with `mask`.

    `offsets` is a flat array of start and end pairs. If it is null, `text` is returned unchanged.
    """

    def get_unmasked_segment(index: Column) -> Column:
        start = coalesce(get(offsets, 2 * index - 1), lit(0))
        end = coalesce(get(offsets, 2 * index), F.length(text))
        return substring(text, start + 1, end - start)

    segments = transform(
        sequence(lit(0), shiftright(F.size(offsets), 1)), get_unmasked_segment
    )
    return when(offsets.isNull(), text).otherwise(array_join(segments, mask))
