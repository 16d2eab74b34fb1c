"""Align the tokens that two tokenizers, A and B, produce for the same text.

A text is split into groups at the byte offsets where both tokenizers have a token boundary. Groups never span words,
so each distinct word in a batch is encoded and aligned once, and a text's alignment is the concatenation of its word
alignments. `token_links` counts the token ids that these groups link across a corpus.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    BatchAnnotator,
    annotate_batches,
    decode,
    iter_slices,
    utf8_bytes,
)
from loanloom.llm.token_bytes import SpacedTextEncoder, ByteMappedTokenizer

# Columns that store an alignment.
ALIGNMENT_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends")

# Bytes of text that share one lookup table of distinct words.
WORD_TABLE_BYTES = 16 * 2**20

# Number of words per tokenizer call, and bytes of words per alignment batch.
_WORDS_PER_ENCODE_CALL = 64
_ALIGNMENT_BATCH_SIZE = 256 * 1024

_SCHEMA = "a_ids binary, a_ends binary, b_ids binary, b_ends binary, groups string, n_a long, n_b long, n_groups long"


def unpack(array: pa.BinaryArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy view of a binary array as `dtype` values, and the row offsets into that view."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = (offsets * values.itemsize).astype(np.int32), values.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between each pair of consecutive offsets into one value."""
    data, part_offsets = unpack(parts, "u1")
    return _pack(data, part_offsets[offsets])


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def _split_words(texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts before each space that is guaranteed not to follow whitespace.

    Return the dictionary-encoded words and each text's offset into them.
    """
    data, text_offsets = unpack(texts, "u1")
    is_boundary = np.append(data == ord(" "), False)
    is_boundary[1:] &= data > ord(" ")
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    # Keep a trailing space attached to the preceding word.
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _pack(data, boundaries).dictionary_encode(), boundaries.searchsorted(
        text_offsets
    )


def _encode_words(words: pa.BinaryArray, encode: SpacedTextEncoder) -> np.ndarray:
    """Encode the words in batches into a flat array of token ids. A word that may end in whitespace ends its batch."""
    may_end_in_space = pc.match_substring_regex(
        words, r"(?s)([\x00-\x20]|\xC2.|[\xE1-\xE3]..)\z"
    )
    batch_offsets = np.union1d(
        np.arange(0, len(words), _WORDS_PER_ENCODE_CALL),
        [*np.flatnonzero(may_end_in_space) + 1, len(words)],
    )
    texts = map(decode, _concat_segments(words, batch_offsets).to_pylist())
    return np.fromiter(chain.from_iterable(map(encode, texts)), "<u4")


class _Aligner:
    """Loads both tokenizers within a task and aligns their output."""

    def __init__(self, *tokenizers: ByteMappedTokenizer):
        self.encoders = [tokenizer.start() for tokenizer in tokenizers]
        self.spellings = [tokenizer.spellings for tokenizer in tokenizers]
        id_strings = pa.array(np.arange(max(map(len, self.spellings)))).cast(
            pa.string()
        )
        self.written = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, delimiter, "")
                for delimiter in ",|;"
            ]
        )

    def describe(self, texts: pa.BinaryArray) -> Iterator[list]:
        """Yield the `_SCHEMA` columns for each slice of texts."""
        for rows in iter_slices(texts, WORD_TABLE_BYTES):
            yield from self._describe_by_words(texts[rows])
            pa.default_memory_pool().release_unused()

    def _describe_by_words(self, texts: pa.BinaryArray) -> Iterator[list]:
        words, text_offsets = _split_words(texts)
        batches = (
            self._align(words.dictionary[rows])
            for rows in iter_slices(words.dictionary, _ALIGNMENT_BATCH_SIZE)
        )
        word_table = pa.concat_batches(list(batches) or [self._align(words.dictionary)])
        for rows in iter_slices(texts):
            offsets = text_offsets[rows.start : rows.stop + 1]
            yield _merge_word_alignments(
                word_table.take(words.indices[offsets[0] : offsets[-1]]),
                offsets - offsets[0],
            )

    def _align(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Return one alignment row per word. Words that fail to round-trip are found by bisection and get nulls."""
        data, word_offsets = unpack(words, "u1")
        ids = [_encode_words(words, encode) for encode in self.encoders]
        decoded = [
            unpack(token_bytes.take(token_ids), "u1")
            for token_bytes, token_ids in zip(self.spellings, ids)
        ]
        if all(np.array_equal(data, decoded_bytes) for decoded_bytes, _ in decoded):
            return self._cut_into_groups(
                word_offsets, ids, [token_offsets for _, token_offsets in decoded]
            )
        if len(words) == 1:
            return self._align(words[:0]).take(pa.nulls(1, pa.int32()))
        halves = pairwise([0, len(words) // 2, len(words)])
        return pa.concat_batches(
            [self._align(words[start:stop]) for start, stop in halves]
        )

    def _cut_into_groups(
        self,
        word_offsets: np.ndarray,
        ids: list[np.ndarray],
        token_offsets: list[np.ndarray],
    ) -> pa.RecordBatch:
        """Group tokens at shared boundaries, given word byte offsets and each side's token ids and byte offsets."""
        is_shared_boundary = np.bincount(np.concatenate(token_offsets)) == 2
        is_group_end = [is_shared_boundary[offsets[1:]] for offsets in token_offsets]
        word_starts = [offsets.searchsorted(word_offsets) for offsets in token_offsets]
        # Serialize each id with its trailing delimiter. A stable sort by group puts A's tokens before B's.
        lookup_indices = [
            ids[side] + is_group_end[side] * ((side + 1) * len(self.written) // 3)
            for side in (0, 1)
        ]
        order = np.argsort(
            np.concatenate([np.cumsum(flags) - flags for flags in is_group_end]),
            kind="stable",
        )
        serialized = _concat_segments(
            self.written.take(np.concatenate(lookup_indices)[order]), sum(word_starts)
        )
        packed = (
            _pack(values[side], word_starts[side])
            for side in (0, 1)
            for values in (ids, is_group_end)
        )
        return pa.record_batch(
            [*packed, serialized, _segment_sums(is_group_end[0], word_starts[0])],
            [*ALIGNMENT_COLUMNS, "groups", "n_groups"],
        )


def _merge_word_alignments(words: pa.RecordBatch, offsets: np.ndarray) -> list:
    """Concatenate word alignments per text. A text gets an empty alignment if any word failed to round-trip."""
    if words["n_groups"].null_count:
        is_valid = _segment_sums(np.asarray(words["n_groups"].is_null()), offsets) == 0
        words = words.filter(np.repeat(is_valid, np.diff(offsets)))
        offsets = np.append(0, np.cumsum(np.diff(offsets) * is_valid))
    a_ids, a_ends, b_ids, b_ends, groups = (
        _concat_segments(words[name], offsets)
        for name in (*ALIGNMENT_COLUMNS, "groups")
    )
    trimmed_groups = pc.ascii_rtrim(groups.view(pa.string()), ";")
    counts = (
        pc.binary_length(a_ends),
        pc.binary_length(b_ends),
        _segment_sums(words["n_groups"].to_numpy(), offsets),
    )
    return [a_ids, a_ends, b_ids, b_ends, trimmed_groups, *counts]


def align_tokens(
    documents: DataFrame,
    tokenizer_a: ByteMappedTokenizer,
    tokenizer_b: ByteMappedTokenizer,
    *,
    text: str = "text"
) -> DataFrame:
    """Encode the space-prefixed text with both tokenizers, without special tokens, and add the alignment columns:

    - `a_ids` and `b_ids`: the token ids, as little-endian unsigned 32-bit integers.
    - `a_ends` and `b_ends`: one byte per token, 1 if it is the last in its group and 0 otherwise.
    - `groups`: the alignment as a string, such as `a1,a2|b1;a3|b2,b3`.
    - `n_a`, `n_b` and `n_groups`: the token and group counts.

    A text gets no tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers.
    """

    def create_annotator() -> BatchAnnotator:
        return _Aligner(tokenizer_a, tokenizer_b).describe

    prefixed_text = utf8_bytes(F.concat(F.lit(" "), F.nullif(text, F.lit(""))))
    return annotate_batches(documents, _SCHEMA, create_annotator, prefixed_text)
