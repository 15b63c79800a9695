"""Deduplicate substrings across documents by doubling the window length at each level.

A word sequence can be shared between documents only if every shorter window inside it is. Short
windows are therefore compared first, using four-byte fingerprints. Only those found in multiple
documents are extended to twice the length, and so on while candidates remain. Doubling stops at the
requested window length, because any longer duplicate is covered by duplicates of that length.

Texts are shuffled once, into blocks. At each level, a block routes its distinct candidates to hash
buckets, packed into one row per bucket, and receives one bit per candidate in response. Even a
passage that appears in a third of all documents thus costs only one fingerprint per block.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.llm.batches import (
    expand_group_indices,
    build_list_array,
    counts_to_offsets,
    null_to_empty,
    from_utf8_buffers,
)
from chartlake.llm.words import Words
from chartlake.operators.kernels import ship_kernels

# In a bucket's response, `bits` has one bit per fingerprint. Each block also sends itself a row
# without fingerprints, where `bits` has one bit per word and marks the level's candidate starts.
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "fingerprints": pa.binary(),
        "first_ids": pa.binary(),
        "bits": pa.binary(),
    }
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)

_NO_ID = np.iinfo(np.int64).max
_BLOCKS_PER_BUCKET = 3


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, first_length: int = 4, block_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every sequence of `window` words that also appears under a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the `removed` spans
    (zero-based word indices, end exclusive) and `text` (the remaining words joined by single
    spaces). Windows are matched against the original input, and other columns are ignored.

    Null text has no words, and long texts are never split or truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get identical results. Null ids sort
    last. The final level compares 64-bit hashes within a bucket chosen by an independent hash, so
    the false match rate is about one window in 10^13 regardless of corpus size. `first_length` and
    `block_bytes` affect only performance.
    """
    if min(window, first_length) < 1:
        raise ValueError("A window must hold at least one word.")
    ship_kernels()
    lengths = doubling_lengths(first_length, window)
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 32)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    levels = [
        _Level(length, window, n_blocks // _BLOCKS_PER_BUCKET + 1) for length in lengths
    ]

    # Every level reads the blocks the same way so that Spark reuses a single shuffle.
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    responses = docs.sparkSession.createDataFrame(_MESSAGE_SCHEMA.empty_table())
    for prev_level, level in pairwise([None, *levels]):
        cogrouped = blocks.cogroup(responses.groupBy("block"))
        requests = cogrouped.applyInArrow(
            _wrap_block_step(partial(_emit_candidate_windows, prev_level, level)),
            message_schema,
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _mark_duplicate_windows, message_schema
        )
    final_cogrouped = blocks.cogroup(responses.groupBy("block"))
    return final_cogrouped.applyInArrow(
        _wrap_block_step(partial(_remove_duplicate_spans, levels[-1])), _RESULT_SCHEMA
    )


def doubling_lengths(first: int, last: int) -> list[int]:
    """Return window lengths that double from `first`, with the final length capped at `last`."""
    return [first, *doubling_lengths(2 * first, last)] if first < last else [last]


class _Level:
    def __init__(self, length: int, window: int, n_buckets: int):
        self.length = length
        self.is_last = length == window
        self.n_buckets = n_buckets


class _Block:
    def __init__(self, rows: pa.Table):
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.words = Words(rows["text"].combine_chunks())
        self.word_ids = self.doc_ids.fill_null(_NO_ID).to_numpy()[self.words.owners]


class _CandidateWindows:
    """The distinct windows beginning at `starts`, and the order in which they are emitted."""

    def __init__(self, block: _Block, starts: np.ndarray, level: _Level):
        hashes = block.words.window_hashes(starts, level.length)
        self.hashes, self.of_start = np.unique(hashes, return_inverse=True)
        self.first_ids = _min_id_per_group(
            block.word_ids[starts], self.of_start, len(self.hashes)
        )
        representative_starts = np.empty(len(self.hashes), np.int64)
        representative_starts[self.of_start] = starts
        bucket_hashes = block.words.window_hashes(
            representative_starts, level.length, seed=1
        )
        buckets = (bucket_hashes % np.uint64(level.n_buckets)).astype(
            np.min_scalar_type(level.n_buckets)
        )
        self.sent = np.argsort(buckets, kind="stable")
        self.buckets = buckets[self.sent].astype(np.int64)


def _wrap_block_step(step):
    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        # Bitmaps are indexed by word position, so row order must be the same on every block read.
        return step(
            _Block(rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])),
            responses,
        )

    return process_block


def _emit_candidate_windows(
    prev_level: _Level | None, level: _Level, block: _Block, responses: pa.Table
) -> pa.Table:
    """Emit, per bucket, the block's windows whose subwindows were all shared at `prev_level`."""
    is_candidate = block.words.remaining() >= level.length
    if prev_level:
        is_duplicate = np.zeros(len(is_candidate) + level.length, bool)
        is_duplicate[_find_duplicate_starts(prev_level, block, responses)] = True
        prefix_sums = counts_to_offsets(is_duplicate)
        n_subwindows = level.length - prev_level.length + 1
        is_candidate &= (
            prefix_sums[n_subwindows:] - prefix_sums[:-n_subwindows] == n_subwindows
        )[: len(is_candidate)]

    candidates = _CandidateWindows(block, np.flatnonzero(is_candidate), level)
    fingerprints = candidates.hashes[candidates.sent].astype(
        "<u8" if level.is_last else "<u4"
    )
    first_ids = candidates.first_ids[candidates.sent].astype("<i8")
    bucket_offsets = np.flatnonzero(np.diff(candidates.buckets, prepend=-1, append=-1))
    messages = [
        {
            "bucket": candidates.buckets[start],
            "fingerprints": fingerprints[start:end].tobytes(),
            "first_ids": first_ids[start:end].tobytes() if level.is_last else None,
        }
        for start, end in pairwise(bucket_offsets)
    ]
    messages.append(
        {"bucket": -1 - block.number, "bits": np.packbits(is_candidate).tobytes()}
    )
    return pa.Table.from_pylist(
        [{"block": block.number, **row} for row in messages], _MESSAGE_SCHEMA
    )


def _mark_duplicate_windows(requests: pa.Table) -> pa.Table:
    """Flag windows that also appear in another block (under a smaller id, at the final level)."""
    if requests["fingerprints"].null_count:
        return requests
    is_last = not requests["first_ids"].null_count
    fingerprint_arrays = _unpack_arrays(
        requests["fingerprints"], "<u8" if is_last else "<u4"
    )
    _, window_idx, counts = np.unique(
        np.concatenate(fingerprint_arrays), return_inverse=True, return_counts=True
    )
    if is_last:
        first_ids = np.concatenate(_unpack_arrays(requests["first_ids"], "<i8"))
        is_duplicate = (
            first_ids
            > _min_id_per_group(first_ids, window_idx, len(counts))[window_idx]
        )
    else:
        is_duplicate = counts[window_idx] > 1
    ranges = pairwise(counts_to_offsets([len(array) for array in fingerprint_arrays]))
    bits = [np.packbits(is_duplicate[start:end]).tobytes() for start, end in ranges]
    nulls = pa.nulls(len(bits), pa.binary())
    return pa.table(
        [requests["block"], requests["bucket"], nulls, nulls, bits],
        _MESSAGE_SCHEMA.names,
    )


def _find_duplicate_starts(
    level: _Level, block: _Block, responses: pa.Table
) -> np.ndarray:
    """Return the start indices of windows that also appear in another document.

    At the final level, only documents with a smaller id count.
    """
    candidate_bits, *bucket_bits = map(
        np.unpackbits, _unpack_arrays(responses.sort_by("bucket")["bits"], "u1")
    )
    starts = np.flatnonzero(candidate_bits)
    if not len(starts):
        return starts
    candidates = _CandidateWindows(block, starts, level)
    sizes = np.diff(np.flatnonzero(np.diff(candidates.buckets, prepend=-1, append=-1)))
    is_shared = np.empty(len(candidates.hashes), bool)
    is_shared[candidates.sent] = np.concatenate(
        [bits[:size] for bits, size in zip(bucket_bits, sizes, strict=True)]
    )
    has_larger_id = block.word_ids[starts] > candidates.first_ids[candidates.of_start]
    if not level.is_last:
        is_shared[candidates.of_start[has_larger_id]] = True
    return starts[is_shared[candidates.of_start] | has_larger_id]


def _remove_duplicate_spans(
    level: _Level, block: _Block, responses: pa.Table
) -> pa.Table:
    words = block.words
    starts = _find_duplicate_starts(level, block, responses)
    coverage_deltas = np.zeros(len(words.owners) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + level.length] -= 1
    is_removed = coverage_deltas.cumsum()[:-1] > 0
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(is_removed)[words.offsets]),
            "removed": _find_marked_spans(words, is_removed),
            "text": _join_kept_words(words, np.flatnonzero(~is_removed)),
        }
    )


def _find_marked_spans(words: Words, is_marked: np.ndarray) -> pa.Array:
    """Return the spans of consecutive marked words in each text."""
    padded = np.concatenate([[False], is_marked, [False]])
    continues_span = padded[:-1] & padded[1:]
    continues_span[words.offsets] = False
    starts = np.flatnonzero(padded[1:] & ~continues_span)
    ends = np.flatnonzero(padded[:-1] & ~continues_span)
    text_starts = words.offsets[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return build_list_array(spans, np.searchsorted(starts, words.offsets))


def _join_kept_words(words: Words, kept_idx: np.ndarray) -> pa.Array:
    """Rebuild each text by joining its words at `kept_idx` with single spaces."""
    has_next = np.diff(words.owners[kept_idx], append=-1) == 0
    sizes = words.ends[kept_idx] - words.starts[kept_idx] + has_next
    word_idx, byte_idx = expand_group_indices(sizes)
    data = words.data[words.starts[kept_idx][word_idx] + byte_idx]
    offsets = counts_to_offsets(sizes)
    data[offsets[1:][has_next] - 1] = ord(" ")
    return from_utf8_buffers(data, offsets[np.searchsorted(kept_idx, words.offsets)])


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    min_ids = np.full(n_groups, _NO_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _unpack_arrays(packed: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype) for value in packed.to_pylist()]
