"""Byte-level BPE, with merges applied as a fold using Spark's higher-order functions.

Encoding needs no shuffle. Each task pre-tokenizes its texts into words and dictionary-encodes them.
Only words missing from the task's cache go through the fold, as arrays of byte ids, with the merge
ranks in a map literal. The words' token ids are then reassembled in text order.
"""

import base64
import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    coalesce,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from chartlake.llm.batches import (
    build_list_array,
    null_to_empty,
    iter_slices,
    from_utf8_buffers,
    make_unique_column_name,
    to_utf8_buffers,
)
from chartlake.llm.vocabulary import Vocabulary
from chartlake.operators.kernels import with_memory_release, ship_kernels

# Pre-tokenization pattern for byte-level vocabularies. Each match is a word; merges never span words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3])

# Two adjacent token ids are packed into one integer. The largest id marks a word boundary.
_ID_BITS = 20
_BOUNDARY_ID = (1 << _ID_BITS) - 1
# Spark map lookups are linear scans, so the ranks are bucketed into this many small maps.
_NUM_RANK_MAPS = 8191
# The fold is quadratic in a word's byte length. Longer words use an equivalent heap-based merge.
_MAX_FOLD_LENGTH = 256
# More text per task gives a higher word cache hit rate.
_BYTES_PER_TASK = 1 << 28
_WORDS_REMEMBERED = 2_000_000
_BYTES_AT_ONCE = 1 << 23

_TOKEN_IDS_TYPE = ArrayType(IntegerType())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `docs`, replacing `text` and any existing `token_ids` column with new `token_ids`.

    Texts are encoded in full, without special tokens; a null or empty text yields no ids. Among pairs
    of equal rank, the leftmost merges first. Rows are encoded independently, so duplicates are kept.
    """
    if max(vocabulary.ranks.values()) >= _BOUNDARY_ID:
        raise ValueError(f"Token ids must be below {_BOUNDARY_ID}.")
    ship_kernels()
    merges = vocabulary.merges()
    unmergeable_ids = set(vocabulary.ranks.values()) - set(merges.values())
    passthrough_fields = docs.drop("text", "token_ids").schema.fields
    indices_col, cache_size_col, new_words_col = (
        make_unique_column_name(docs, name)
        for name in ("numbers", "known", "new_words")
    )
    temp_fields = map(
        StructField,
        (indices_col, cache_size_col, new_words_col),
        (_TOKEN_IDS_TYPE, LongType(), ArrayType(_TOKEN_IDS_TYPE)),
    )

    texts = docs.drop("token_ids").withColumn("text", null_to_empty("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    pretokenized = texts.coalesce(num_partitions).mapInArrow(
        with_memory_release(
            partial(
                _dictionary_encode_words,
                vocabulary,
                unmergeable_ids,
                [indices_col, cache_size_col, new_words_col],
            )
        ),
        StructType([*passthrough_fields, *temp_fields]),
    )
    merged_words = _let(
        _build_rank_maps(merges),
        lambda rank_maps: transform(
            new_words_col, lambda word: _merged(word, rank_maps)
        ),
    )
    output_schema = StructType(
        [*passthrough_fields, StructField("token_ids", _TOKEN_IDS_TYPE)]
    )
    return pretokenized.withColumn(new_words_col, merged_words).mapInArrow(
        with_memory_release(_assemble_token_ids), output_schema
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode `token_ids` to bytes, skipping null and unknown ids. A null array yields empty bytes."""
    pieces_json = json.dumps(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces()]
    )
    # These casts preserve bytes, even partial UTF-8 characters, and `concat_ws` copies each only once.
    pieces = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    return concat_ws(
        "", transform(token_ids, lambda token_id: get(pieces, token_id))
    ).cast("binary")


def _build_rank_maps(merges: dict[tuple[int, int], int]) -> Column:
    """Build a literal array of bucketed maps from packed token pair to merge rank."""
    buckets = [{} for _ in range(_NUM_RANK_MAPS)]
    for (left, right), rank in merges.items():
        pair = left << _ID_BITS | right
        buckets[pair % _NUM_RANK_MAPS][pair] = rank
    parsed = from_json(
        lit(json.dumps(buckets, separators=",:")), "array<map<string, bigint>>"
    )
    return parsed.cast("array<map<bigint, bigint>>")


def _merged(word: Column, rank_maps: Column) -> Column:
    """Apply BPE merges in rank order to `word`, an array of byte token ids.

    The accumulator is the word's array of packed pairs, each with its rank in the high bits. The
    minimum is therefore the next pair to merge, unless its rank is the `no_rank` sentinel.
    """
    left_mask = _BOUNDARY_ID << _ID_BITS
    right_mask = _BOUNDARY_ID
    no_rank = lit(_BOUNDARY_ID).cast("bigint")

    def add_ranks(pairs: Column) -> Column:
        def with_rank(pair: Column) -> Column:
            rank = coalesce(rank_maps[pair % _NUM_RANK_MAPS][pair], no_rank)
            return shiftleft(rank, 2 * _ID_BITS).bitwiseOR(pair)

        return transform(pairs, with_rank)

    def merge_at(pairs: Column, position: Column) -> Column:
        prev_pair = pairs[position - 2]
        best_pair = pairs[position - 1]
        next_pair = pairs[position]
        merged_id = shiftright(best_pair, 2 * _ID_BITS).bitwiseAND(right_mask)
        new_pairs = array(
            prev_pair.bitwiseAND(left_mask).bitwiseOR(merged_id),
            next_pair.bitwiseAND(right_mask).bitwiseOR(shiftleft(merged_id, _ID_BITS)),
        )
        head = F.slice(pairs, 1, position - 2)
        tail = F.slice(pairs, position + 2, _MAX_FOLD_LENGTH)
        return flatten(array(head, add_ranks(new_pairs), tail))

    def merge_best_pair(pairs: Column, _: Column) -> Column:
        best_pair = array_min(pairs)
        position = array_position(pairs, best_pair).cast("int")
        can_merge = best_pair < shiftleft(no_rank, 2 * _ID_BITS)
        return when(
            can_merge, _let(position, lambda pos: merge_at(pairs, pos))
        ).otherwise(pairs)

    def pack_with_previous(token_id: Column, index: Column) -> Column:
        left_id = coalesce(get(word, index - 1), lit(_BOUNDARY_ID)).cast("bigint")
        return shiftleft(left_id, _ID_BITS).bitwiseOR(token_id)

    def unpack_token_ids(pairs: Column) -> Column:
        token_pairs = F.slice(pairs, 1, size(pairs) - 1)
        return transform(
            token_pairs, lambda pair: pair.bitwiseAND(right_mask).cast("int")
        )

    initial_pairs = add_ranks(
        transform(array_append(word, _BOUNDARY_ID), pack_with_previous)
    )
    merged_ids = aggregate(
        word, initial_pairs.cast("array<bigint>"), merge_best_pair, unpack_token_ids
    )
    return when(size(word) <= _MAX_FOLD_LENGTH, merged_ids).otherwise(word)


def _let(value: Column, func) -> Column:
    """Return `func(value)`, binding `value` so it appears in the plan and is evaluated only once."""
    return transform(array(value), func)[0]


def _dictionary_encode_words(
    vocabulary: Vocabulary,
    unmergeable_ids: set[int],
    output_cols: list[str],
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    """Replace texts with word indices. Each slice's uncached words are emitted in its first row."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    whole_word_ids = {
        token: rank
        for token, rank in vocabulary.ranks.items()
        if rank in unmergeable_ids
    }
    cached_words = pa.array([], pa.string())
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _BYTES_AT_ONCE):
            cached_words = (
                cached_words
                if len(cached_words) < _WORDS_REMEMBERED
                else cached_words[:0]
            )
            chunks, chunk_offsets = _split_into_chunks(batch["text"][row_slice])
            words = _pretokenize_chunks(chunks.dictionary, find_words)
            word_indices, new_words = _assign_word_indices(words.values, cached_words)
            indices_by_chunk = pa.ListArray.from_arrays(words.offsets, word_indices)
            indices_by_row = _gather_and_concat(
                build_list_array(chunks.indices, chunk_offsets), indices_by_chunk
            )

            initial_ids = _get_initial_token_ids(
                new_words, byte_ids, whole_word_ids, vocabulary
            )
            new_words_by_row = build_list_array(
                initial_ids,
                np.minimum(np.arange(len(indices_by_row) + 1), 1) * len(initial_ids),
            )
            cache_sizes = pa.array(
                np.full(len(indices_by_row), len(cached_words), np.int64)
            )
            passthrough = batch[row_slice].drop_columns("text")
            columns = [
                *passthrough.columns,
                indices_by_row,
                cache_sizes,
                new_words_by_row,
            ]
            yield pa.record_batch(columns, [*passthrough.column_names, *output_cols])
            cached_words = pa.concat_arrays([cached_words, new_words])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` before spaces guaranteed to start a word, so equal chunks are pre-tokenized once."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == 32)
    is_boundary[space_positions[~_MAY_BE_SPACE[data[space_positions + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _pretokenize_chunks(chunks: pa.Array, find_words) -> pa.Array:
    """Split each chunk into words. Most chunks are a single run of letters and need no splitting."""
    is_word = pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    indices_to_split = np.flatnonzero(~is_word)
    split_chunks = map(
        find_words, chunks.take(indices_to_split).to_numpy(zero_copy_only=False)
    )
    return _replace_at_indices(
        build_list_array(chunks, np.arange(len(chunks) + 1)),
        indices_to_split,
        split_chunks,
    )


def _assign_word_indices(
    words: pa.Array, cached_words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's cache index and the distinct new words, indexed after `cached_words`."""
    encoded = words.dictionary_encode()
    dict_positions = (
        pc.index_in(cached_words, encoded.dictionary).fill_null(-1).to_numpy()
    )
    word_indices = np.full(len(encoded.dictionary), -1, np.int32)
    word_indices[dict_positions[dict_positions >= 0]] = np.flatnonzero(
        dict_positions >= 0
    )
    cache_misses = np.flatnonzero(word_indices < 0)
    word_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
    return word_indices[encoded.indices], encoded.dictionary.take(cache_misses)


def _get_initial_token_ids(
    words: pa.Array,
    byte_ids: np.ndarray,
    whole: dict[bytes, int],
    vocabulary: Vocabulary,
) -> pa.Array:
    """Return each word's byte token ids, or its final ids if it is in `whole` or too long to fold."""
    data, offsets = to_utf8_buffers(words)
    words = words.cast(pa.binary())
    is_whole_token = pc.is_in(words, pa.array(list(whole), pa.binary())).to_numpy(
        zero_copy_only=False
    )
    fallback_indices = np.flatnonzero(
        is_whole_token | (np.diff(offsets) > _MAX_FOLD_LENGTH)
    )
    final_ids = [
        [whole[word]] if word in whole else vocabulary.merge(word)
        for word in words.take(fallback_indices).to_pylist()
    ]
    return _replace_at_indices(
        build_list_array(byte_ids[data], offsets), fallback_indices, final_ids
    )


def _replace_at_indices(
    values: pa.Array, indices: np.ndarray, replacements: Iterable
) -> pa.Array:
    take_indices = np.arange(len(values))
    take_indices[indices] = len(values) + np.arange(len(indices))
    return pa.concat_arrays([values, pa.array(replacements, values.type)]).take(
        take_indices
    )


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace word indices with token ids. Rows must be in `_dictionary_encode_words` output order."""
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        rows_with_new_words = np.flatnonzero(batch.columns[-1].value_lengths())
        for start, end in pairwise(np.unique([0, *rows_with_new_words, len(batch)])):
            *passthrough, word_indices, cache_sizes, new_words_by_row = batch[
                start:end
            ].columns
            if len(new_word_ids := new_words_by_row.flatten()):
                cached_ids = pa.concat_arrays(
                    [
                        cached_ids[: cache_sizes[0].as_py()],
                        new_word_ids.cast(cached_ids.type),
                    ]
                )
            column_names = [*batch.column_names[: len(passthrough)], "token_ids"]
            yield pa.record_batch(
                [*passthrough, _gather_and_concat(word_indices, cached_ids)],
                column_names,
            )


def _gather_and_concat(indices: pa.ListArray, table: pa.ListArray) -> pa.Array:
    """For each list in `indices`, look up the corresponding lists in `table` and concatenate them."""
    gathered = table.take(indices.flatten())
    offsets = indices.offsets.to_numpy()
    return build_list_array(
        gathered.values, gathered.offsets.to_numpy()[offsets - offsets[0]]
    )
