"""Word tokenization and shingle hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from leadlake.llm.arrays import (
    flatten_bytes,
    sliding_window_integers,
    counts_to_offsets,
    ranges,
    run_offsets,
    mix64,
    text_udf,
)

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's words, followed by the end offset of the last text."""
        return counts_to_offsets(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte chunks."""
        data, offsets = flatten_bytes(self.values)
        byte_windows = sliding_window_integers(data, 8)
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                byte_windows[positions]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * HASH_MULTIPLIER)

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
        hashes = self.hashes
        ends = self.offsets[1:][self.counts > 0]
        shingles = hashes
        for _ in range(width - 1):
            shingles = np.roll(shingles, -1) * HASH_MULTIPLIER
            shingles[ends - 1] = 0
            shingles += hashes
        return mix64(shingles)


@dataclass(frozen=True)
class Bags:
    """A sparse matrix of key counts per text, sorted by text and then by key."""

    # The sorted distinct keys, and each input key's index into them.
    keys: np.ndarray
    given: np.ndarray
    # The text index, key rank and count of each matrix entry.
    owners: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray


def build_bags(keys: np.ndarray, text_indices: np.ndarray) -> Bags:
    """Count the occurrences of each key per text."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    entries = np.sort(text_indices << 32 | inverse)
    offsets = run_offsets(entries)
    entries = entries[offsets[:-1]]
    return Bags(
        unique_keys, inverse, entries >> 32, entries & 0xFFFFFFFF, np.diff(offsets)
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into words on ``WHITE_SPACE``. A null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0)
    return Words(word_lists.flatten(), counts.to_numpy().astype(np.int64))


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return text_udf(lambda texts: pa.array(split_words(texts).counts), "bigint")(text)
