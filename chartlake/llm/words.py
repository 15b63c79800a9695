"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend only on the bytes of the words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from chartlake.llm.batches import expand_group_indices, null_to_empty, to_utf8_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers one-to-one to pseudo-random 64-bit values, uncorrelated across seeds."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_GAMMA) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def position_weights(length: int, seed: int = 0) -> np.ndarray:
    """Return the odd per-position multipliers that combine element hashes into a sequence hash."""
    return mix64(np.arange(length), seed) | np.uint64(1)


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` contains
    `counts[t]` words, starting at index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = to_utf8_buffers(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eight_bytes_from = np.ndarray(
            len(self.data) + 1, "<u8", padded, strides=(1,)
        )
        self.hashes = self._hash_words()

    def packed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack the `sizes` bytes at each of `starts` into an integer, truncating to eight bytes."""
        return self._eight_bytes_from[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return self.offsets[1:][self.owners] - np.arange(len(self.owners))

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the windows of `length` words that begin at the word indices in `starts`."""
        weighted_sums = np.zeros(len(self.hashes), np.uint64)
        for position, weight in enumerate(
            position_weights(length, seed)[: len(weighted_sums)]
        ):
            weighted_sums[: len(weighted_sums) - position] += (
                self.hashes[position:] * weight
            )
        return mix64(weighted_sums[starts])

    def _hash_words(self) -> np.ndarray:
        sizes = self.ends - self.starts
        hashes = mix64(self.packed(self.starts, sizes))
        long_word_idx = np.flatnonzero(sizes > 8)
        word_idx, chunk_idx = expand_group_indices((sizes[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = self.packed(
            self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + byte_offsets.astype(np.uint64))
        )
        return mix64(hashes + sizes.astype(np.uint64))
