"""A document-partitioned positional inverted index with phrase and proximity search.

Each index row is a segment holding the postings for a few megabytes of complete documents. Building
the index requires no shuffle, posting list length is bounded by the segment size, and no match
spans segments. A search starts from the posting list of the phrase's rarest term in the segment and
intersects it with the other lists, each shifted by its term's offset in the phrase.

Searching every segment for every phrase would cost O(phrases * segments), so exact phrases are
prefiltered: each segment receives only the phrase hashes and searches for its own n-grams that
match one. Matches are then joined to the phrases on their normalized text, which removes false
positives caused by hash collisions.

Tokens are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    counts_to_offsets,
    counts_to_run_ids,
    ranges,
    run_offsets,
    slice_by_size,
    text_slices,
    text_udf,
)
from leadlake.llm.frames import row_key, store
from leadlake.llm.words import HASH_MULTIPLIER, Words, split_words

SEGMENT_BYTES = 4 << 20
# Phrases or their hashes are sent to segments in blocks of this size, with one index scan each.
PHRASE_BLOCK_BYTES = 16 << 20
_CANDIDATE_BATCH_SIZE = 1 << 19
_HASH_BYTES = 8
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
# ``monotonically_increasing_id`` assigns a multiple of this to the first row of each task.
_IDS_PER_TASK = 1 << 33

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_NORMALIZATION_TABLE = re.sub(
    f"[{_SEPARATORS}]".encode(), b" ", bytes(range(256)).lower()
)
# ``terms`` is space-delimited. ``counts`` holds each posting list's length and ``positions`` the
# concatenated lists, both as 32-bit integers. Positions are relative to the start of the segment.
_SEGMENT_SCHEMA = """
    documents array<struct<doc_id bigint, row_key bigint, n_words bigint>>,
    terms string, counts binary, positions binary
"""
# ``phrases`` are concatenated in order of token count (``lengths``) and delimited by 64-bit
# ``offsets``. ``codes`` holds each token's index in the space-delimited ``vocabulary``.
_PHRASE_BLOCK_SCHEMA = (
    "phrases binary, offsets binary, lengths binary, codes binary, vocabulary string"
)
# Sorted phrase ``hashes`` and the distinct phrase ``lengths`` in tokens, both 64-bit.
_HASH_FILTER_SCHEMA = "hashes binary, lengths binary"
_MATCH_SCHEMA = "doc_id bigint, row_key bigint, phrase string, start bigint, end bigint"
# Segment rows are large, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def tokenize_for_index(text: Column | str) -> Column:
    """Tokenize ``text`` using the same rules as the index."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index all tokens in ``docs``, write the index to the new directory ``path`` and return it.

    Rows with a null id, duplicate rows and rows without tokens are all included.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], SEGMENT_BYTES):
                yield _build_segment(batch[chunk])

    texts_df = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    texts_df.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored index. The union of two indexes is a valid index of the combined corpora."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``n_words`` per indexed row, without reading postings."""
    return index.select(F.inline("documents"))


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``phrase``, ``start`` and ``end`` for each phrase match.

    A phrase's tokens must appear in order, with at most ``slop`` intervening tokens in total.
    Offsets are in tokens, and each start is returned once, with its nearest (exclusive) end.
    Phrases are deduplicated, and those that are null or have no tokens match nothing.
    """
    distinct_df = store(phrases.select("phrase").dropna().distinct(), "phrases")
    if slop:
        total_bytes = distinct_df.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
        num_blocks = total_bytes // PHRASE_BLOCK_BYTES + 1
        blocks_df = distinct_df.repartition(num_blocks).mapInArrow(
            _pack_phrases, _PHRASE_BLOCK_SCHEMA
        )
        return _scan_index(
            index, blocks_df, num_blocks, _make_vocabulary_selector, slop
        )
    num_blocks = distinct_df.count() * _HASH_BYTES // PHRASE_BLOCK_BYTES + 1
    hash_filters_df = distinct_df.repartition(num_blocks).mapInArrow(
        _pack_sieve, _HASH_FILTER_SCHEMA
    )
    matches_df = _scan_index(
        index, hash_filters_df, num_blocks, _make_hash_selector, slop
    )
    normalized_df = distinct_df.withColumn(
        "words", text_udf(_normalize_phrases, "string")("phrase")
    )
    verified_df = matches_df.withColumnRenamed("phrase", "words").join(
        normalized_df.hint("merge"), "words"
    )
    return verified_df.select(matches_df.columns)


def _scan_index(
    index: DataFrame,
    blocks_df: DataFrame,
    count: int,
    make_selector: Callable,
    slop: int,
) -> DataFrame:
    """Search all segments for each of ``count`` blocks, building a phrase selector per block."""
    # Each block is packed once, and each task fetches only the block it needs from the executors.
    numbered_df = blocks_df.select(
        F.struct("*").alias("block"), F.spark_partition_id().alias("number")
    )
    pairs_df = index.crossJoin(
        numbered_df.repartitionById(count, "number").hint("shuffle_replicate_nl")
    )
    block_on_first_row = F.when(
        F.monotonically_increasing_id() % _IDS_PER_TASK == 0, F.col("block")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selectors = {}
        for batch in batches:
            for pair in batch.to_struct_array():
                block_id = pair["number"].as_py()
                if pair["block"].is_valid:
                    selectors[block_id] = make_selector(pair["block"])
                yield from _search_segment(pair, selectors[block_id], slop)

    return pairs_df.withColumn("block", block_on_first_row).mapInArrow(
        scan_partition, _MATCH_SCHEMA
    )


def _normalize_phrases(phrases: pa.Array) -> pa.Array:
    """Tokenize each phrase and join its tokens with spaces."""
    tokens = _tokenize(phrases)
    return pc.binary_join(to_list_array(tokens.values, tokens.counts), " ")


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    return split_words(to_binary_array(normalized, offsets).view(pa.utf8()))


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(batch["text"])
    encoded = tokens.values.dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    documents = batch.drop_columns("text").append_column(
        "n_words", pa.array(tokens.counts)
    )
    return pa.record_batch(
        {
            "documents": to_list_array(documents.to_struct_array(), [len(documents)]),
            "terms": pc.binary_join(to_list_array(terms, [len(terms)]), " "),
            "counts": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }
    )


@dataclass(frozen=True)
class _Postings:
    """A segment's posting lists, stored as sorted ``term_id << 32 | position`` entries."""

    entries: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segment: pa.StructScalar) -> "_Postings":
        counts = np.frombuffer(segment["counts"].as_buffer(), "<u4").astype(np.int64)
        entries = counts_to_run_ids(counts) << 32 | np.frombuffer(
            segment["positions"].as_buffer(), "<u4"
        )
        return cls(
            np.append(entries, len(counts) << 32), counts, counts_to_offsets(counts)
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self.entries[ranges(self.offsets[terms], self.counts[terms])] & 0xFFFFFFFF
        )

    def sequence(self) -> np.ndarray:
        """Return the term id at each position."""
        entries = self.entries[:-1]
        terms = np.empty(len(entries), np.int64)
        terms[entries & 0xFFFFFFFF] = entries >> 32
        return terms

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``.

        A term with no such occurrence gets a value larger than any valid position.
        """
        return self.entries[
            np.searchsorted(self.entries, terms << 32 | min_positions)
        ] - (terms << 32)


# Takes a segment's terms and postings, and yields candidate phrases with their term id matrix.
_PhraseSelector = Callable[[Words, _Postings], Iterator[tuple[pa.Array, np.ndarray]]]


def _make_span_hasher(token_hashes: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a rolling hash function that hashes each token span in O(1) from its start and end."""
    powers, inverses = (
        np.cumprod(np.full(len(token_hashes) + 1, base))
        for base in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
    np.cumsum(token_hashes * powers[1:], out=prefix_sums[1:])
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverses[starts]
    )


def _pack_sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's phrase hashes into one block; yield nothing if no phrase has tokens."""
    hashes, lengths = [], set()
    for batch in batches:
        tokens = _tokenize(batch["phrase"])
        if tokens.counts.any():
            hashes.append(
                _make_span_hasher(tokens.hashes)(
                    tokens.offsets[:-1], tokens.offsets[1:]
                )
            )
            lengths.update(np.unique(tokens.counts[tokens.counts > 0]))
    if lengths:
        yield pa.record_batch(
            {
                "hashes": [np.sort(np.concatenate(hashes)).astype("<u8").tobytes()],
                "lengths": [np.array(sorted(lengths), "<i8").tobytes()],
            }
        )


def _make_hash_selector(block: pa.StructScalar) -> _PhraseSelector:
    """Return a selector for the n-grams of a segment whose hashes appear in ``block``."""
    hashes = np.frombuffer(block["hashes"].as_py(), "<u8")
    lengths = np.frombuffer(block["lengths"].as_py(), "<i8")
    # A sparse lookup table of hash prefixes lets most n-grams skip the binary search.
    prefix_bits = len(hashes).bit_length() + 4
    has_prefix = np.zeros(1 << prefix_bits, bool)
    has_prefix[hashes >> 64 - prefix_bits] = True

    def select_phrases(
        terms: Words, postings: _Postings
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        if len(sequence := postings.sequence()) < lengths[0]:
            return
        hash_spans = _make_span_hasher(terms.hashes[sequence])
        for length in lengths[lengths <= len(sequence)]:
            ngram_hashes = hash_spans(slice(None, -length), slice(length, None))
            starts = np.flatnonzero(has_prefix[ngram_hashes >> 64 - prefix_bits])
            nearest = hashes.take(
                np.searchsorted(hashes, ngram_hashes[starts]), mode="clip"
            )
            if len(starts := starts[nearest == ngram_hashes[starts]]):
                ngrams = _distinct_runs(sequence, starts, length)
                tokens = to_list_array(
                    terms.values.take(ngrams.ravel()), np.full(len(ngrams), length)
                )
                yield pc.binary_join(tokens, " "), ngrams

    return select_phrases


def _distinct_runs(sequence: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct n-grams of ``length`` terms that begin at ``starts``, one per row."""
    chunks = slice_by_size(np.full(len(starts), length), _CANDIDATE_BATCH_SIZE)
    ngrams = [
        np.unique(sequence[starts[chunk, None] + np.arange(length)], axis=0)
        for chunk in chunks
    ]
    return np.unique(np.concatenate(ngrams), axis=0)


def _pack_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's phrases into one block; yield nothing if no phrase has tokens."""
    phrases = pa.chunked_array(
        [batch["phrase"].cast(pa.utf8()) for batch in batches], pa.utf8()
    )
    if not len(phrases) or not (lengths := _tokenize(phrases).counts).any():
        return
    phrases = phrases.take(np.argsort(lengths)[np.count_nonzero(lengths == 0) :])
    tokens, (data, offsets) = _tokenize(phrases), flatten_bytes(phrases)
    encoded = tokens.values.dictionary_encode()
    vocabulary = to_list_array(encoded.dictionary, [len(encoded.dictionary)])
    yield pa.record_batch(
        {
            "phrases": [data.tobytes()],
            "offsets": [offsets.astype("<i8").tobytes()],
            "lengths": [tokens.counts.astype("<u4").tobytes()],
            "codes": [encoded.indices.to_numpy().astype("<u4").tobytes()],
            "vocabulary": pc.binary_join(vocabulary, " "),
        }
    )


def _make_vocabulary_selector(block: pa.StructScalar) -> _PhraseSelector:
    """Return a selector for the phrases in ``block`` whose tokens all occur in a segment."""
    dtypes = {"phrases": "u1", "offsets": "<i8", "lengths": "<u4", "codes": "<u4"}
    data, offsets, lengths, codes = (
        np.frombuffer(block[k].as_buffer(), dtypes[k]) for k in dtypes
    )
    phrases = to_binary_array(data, offsets).view(pa.utf8())
    token_offsets = counts_to_offsets(lengths)
    by_length = [
        (
            phrases[start:end],
            codes[token_offsets[start] : token_offsets[end]].reshape(end - start, -1),
        )
        for start, end in pairwise(run_offsets(lengths))
    ]
    vocabulary = split_words(pa.repeat(block["vocabulary"], 1)).values

    def select_phrases(
        terms: Words, _: _Postings
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        term_ids = (
            pc.index_in(vocabulary, terms.values)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for phrases, codes in by_length:
            candidates = np.flatnonzero((term_ids[codes] >= 0).all(axis=1))
            yield phrases.take(candidates), term_ids[codes[candidates]]

    return select_phrases


def _search_segment(
    segment: pa.StructScalar, select_phrases: _PhraseSelector, slop: int
) -> Iterator[pa.RecordBatch]:
    postings = _Postings.of(segment)
    documents = segment["documents"].values
    doc_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
    for phrases, terms in select_phrases(
        split_words(pa.repeat(segment["terms"], 1)), postings
    ):
        candidate_counts = postings.counts[terms].min(axis=1) * (slop + 1)
        for chunk in slice_by_size(candidate_counts, _CANDIDATE_BATCH_SIZE):
            phrase_ids, start, end = _find_occurrences(postings, terms[chunk], slop)
            doc_indices = np.searchsorted(doc_offsets, start, "right") - 1
            matches = {
                "doc_id": documents.field("doc_id").take(doc_indices),
                "row_key": documents.field("row_key").take(doc_indices),
                "phrase": phrases[chunk].take(phrase_ids),
                "start": start - doc_offsets[doc_indices],
                "end": end - doc_offsets[doc_indices],
            }
            yield pa.record_batch(matches).filter(end <= doc_offsets[doc_indices + 1])


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of each match, given one phrase per row of ``terms``."""
    rarest_offsets, *other_offsets = np.argsort(postings.counts[terms], axis=1).T
    anchor_terms = terms[np.arange(len(terms)), rarest_offsets]
    phrase_ids = counts_to_run_ids(postings.counts[anchor_terms])
    starts = (postings.positions(anchor_terms) - rarest_offsets[phrase_ids])[
        :, None
    ] - np.arange(slop + 1)
    candidates = (phrase_ids[:, None] << 32 | starts)[starts >= 0]
    for offsets in other_offsets:
        phrase_ids = candidates >> 32
        min_positions = (candidates & 0xFFFFFFFF) + offsets[phrase_ids]
        positions = postings.next_position(
            terms[phrase_ids, offsets[phrase_ids]], min_positions
        )
        candidates = candidates[positions <= min_positions + slop]

    # Each term is now within ``slop`` of its expected position. Verify the order and find the end.
    phrase_ids, start = np.divmod(np.unique(candidates), 1 << 32)
    end = start
    for offset, column in enumerate(terms.T):
        positions = postings.next_position(column[phrase_ids], end)
        within_slop = positions <= start + (offset + slop if offset else 0)
        phrase_ids = phrase_ids[within_slop]
        start = start[within_slop]
        end = positions[within_slop] + 1
    return phrase_ids, start, end
