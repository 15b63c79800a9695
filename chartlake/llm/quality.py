"""Score text quality with random-indexing word vectors (Sahlgren, 2005).

An index vector is a sparse vector with +1 and -1 entries at hashed positions. A word vector has two
parts. Its *context* vector sums the index vectors of the word's neighbours across the corpus. Its
*form* vector sums the index vectors of the word itself, its prefix, its suffix and its length, so
it also covers out-of-vocabulary words. A text's word vectors are mean-pooled, and a small neural
network maps the result to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, xxhash64

from chartlake.llm.batches import (
    map_texts,
    matrix_to_list_array,
    null_to_empty,
    iter_slices,
)
from chartlake.llm.network import Network
from chartlake.llm.training import sample_labelled_docs
from chartlake.llm.words import Words, mix64
from chartlake.operators.kernels import with_memory_release, ship_kernels

_CONTEXT_WIDTH, _FORM_WIDTH = 32, 128
_TEXT_WIDTH = _CONTEXT_WIDTH + _FORM_WIDTH + 4
# Number of zero vectors added to smooth each mean, so short texts do not get extreme values.
_NEUTRAL_WORDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Unit-length context vectors indexed by word hash, and a classifier for pooled vectors."""

    contexts: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        slots: int = 1 << 15,
    ) -> "QualityModel":
        """Build context vectors from all of `docs` and train the network on `labels.quality`.

        Training uses at most `max_examples` documents and excludes held-out ones. Words are hashed
        into `slots` context vectors, which fixes the model size. If either class has no examples,
        every text scores the smoothed fraction of good examples, or 0.5 with no examples at all.
        """
        contexts = build_context_vectors(docs, slots)
        features = map_texts(
            col("text"), partial(_pool_to_list_array, contexts), "array<float>"
        )
        examples = sample_labelled_docs(docs, labels, "quality", max_examples)
        training_df = examples.select(
            xxhash64("text", "label").alias("hash"), "label", features
        )
        # Train on the bounded sample in a single task, so the driver collects only the weights.
        train = with_memory_release(_train_network)
        weights_df = training_df.repartition(1).mapInArrow(
            train, "values array<double>"
        )
        if weights := [row[0] for row in weights_df.collect()]:
            return cls(contexts, Network.from_lists(weights))
        return cls(contexts, Network.fit(np.empty((0, _TEXT_WIDTH)), np.empty(0)))

    def score(self, text: Column) -> Column:
        """Return the probability that the full `text` is of good quality.

        The score depends only on the text, so identical texts get identical scores. Null is treated
        as empty text, which is scored as the zero vector.
        """
        return map_texts(
            text, partial(_predict_probabilities, self.contexts, self.network), "double"
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows of `docs`, unchanged, whose `text` scores at least `threshold`."""
        return docs.filter(self.score(docs["text"]) >= threshold)


def build_context_vectors(docs: DataFrame, slots: int) -> np.ndarray:
    """Return, per hash slot, the L2-normalized sum of its words' neighbours' index vectors."""
    ship_kernels()
    dim_cols = [f"c{dim}" for dim in range(_CONTEXT_WIDTH)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((slots, _CONTEXT_WIDTH), np.int64)
        for batch in batches:
            for rows in iter_slices(batch[0]):
                _accumulate_neighbour_vectors(sums, Words(batch[0][rows]))
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *dim_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ["slot", *dim_cols])
    partial_sums = docs.select(null_to_empty("text")).mapInArrow(
        with_memory_release(compute_partial_sums), schema
    )
    totals = partial_sums.groupBy("slot").agg(
        array(*map(F.sum, dim_cols)).cast("array<float>")
    )
    sums = np.zeros((slots, _CONTEXT_WIDTH), np.float32)
    for batch in totals.toArrow().to_batches():
        sums[batch[0]] = batch[1].flatten().to_numpy().reshape(-1, _CONTEXT_WIDTH)
    return sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)


def pool_word_vectors(contexts: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean-pool each text's word vectors and append summary features.

    These are the norms of the means, the similarity of adjacent words and the log word count. The
    norms and the similarity are high for repetitive text.
    """
    words = Words(texts)
    form_sums = np.zeros(len(texts) * _FORM_WIDTH)
    row_offsets = words.owners * _FORM_WIDTH
    adjacent_matches = np.zeros(len(row_offsets), np.int8)
    for feature in _hash_word_forms(words):
        adjacent_matches[1:] += feature[1:] == feature[:-1]
        for indices, signs in _iter_index_vectors(feature, _FORM_WIDTH):
            form_sums += np.bincount(row_offsets + indices, signs, len(form_sums))
    adjacent_matches[words.offsets[:-1][words.counts > 0]] = 0
    match_counts = np.bincount(words.owners, adjacent_matches, len(texts))[:, None]

    context_sums = np.zeros((len(texts), _CONTEXT_WIDTH))
    slots = _hash_to_slots(words, len(contexts))
    for text_idx in np.flatnonzero(words.counts):
        start, end = words.offsets[text_idx : text_idx + 2]
        text_slots, counts = np.unique(slots[start:end], return_counts=True)
        context_sums[text_idx] = counts @ contexts[text_slots]

    smoothed_counts = words.counts[:, None] + _NEUTRAL_WORDS
    means = (
        context_sums / smoothed_counts,
        form_sums.reshape(len(texts), -1) / smoothed_counts,
    )
    norms = [np.linalg.norm(mean, axis=1) for mean in means]
    columns = [
        *means,
        *norms,
        match_counts / smoothed_counts,
        np.log1p(words.counts) / 10,
    ]
    return np.column_stack(columns).astype(np.float32)


def _train_network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the network to all examples, sorted by hash."""
    if examples := list(batches):
        _, labels, vectors = pa.Table.from_batches(examples).sort_by("hash").columns
        inputs = vectors.combine_chunks().flatten().to_numpy().reshape(-1, _TEXT_WIDTH)
        yield pa.record_batch(
            {"values": Network.fit(inputs, labels.to_numpy()).to_lists()}
        )


def _predict_probabilities(
    contexts: np.ndarray, network: Network, texts: pa.Array
) -> pa.Array:
    # Round off floating-point noise, which varies with the batch size of the matrix multiplication.
    return pa.array(network.probabilities(pool_word_vectors(contexts, texts)).round(9))


def _pool_to_list_array(contexts: np.ndarray, texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(pool_word_vectors(contexts, texts))


def _accumulate_neighbour_vectors(sums: np.ndarray, words: Words) -> None:
    row_offsets = _hash_to_slots(words, len(sums)) * _CONTEXT_WIDTH
    in_same_text = words.owners[:-1] == words.owners[1:]
    for indices, signs in _iter_index_vectors(words.hashes, _CONTEXT_WIDTH):
        np.add.at(
            sums.ravel(), row_offsets[1:] + indices[:-1], signs[:-1] * in_same_text
        )
        np.add.at(
            sums.ravel(), row_offsets[:-1] + indices[1:], signs[1:] * in_same_text
        )


def _hash_to_slots(words: Words, n_slots: int) -> np.ndarray:
    return ((words.hashes >> np.uint64(32)).view(np.int64) * n_slots) >> 32


def _iter_index_vectors(
    hashes: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and signs of each index vector's two entries. `width` must be a power of 2."""
    bits = hashes.view(np.int64)
    for shift in (0, 16):
        yield (bits >> shift) & (width - 1), ((bits >> (shift + 14)) & 2) - 1


def _hash_word_forms(words: Words) -> list[np.ndarray]:
    lengths = words.ends - words.starts
    prefixes = words.packed(words.starts, np.minimum(lengths, 2))
    suffixes = words.data[words.ends - 1]
    features = [prefixes, suffixes, np.minimum(lengths, 20)]
    return [
        words.hashes,
        *(mix64(values, seed) for seed, values in enumerate(features)),
    ]
