"""Find repeated passages using a partitioned, word-level generalized suffix tree.

Based on Phoophakdee and Zaki's Trellis (2007) and Mansour et al.'s ERA (2011). Suffixes are
partitioned by their leading words. A hot prefix, one shared by too many suffixes, is extended until
each partition fits in memory, so frequent word sequences get long prefixes and rare ones short.
Each partition is an independent subtree. An internal node at least ``min_words`` deep with leaves
in two documents is a repeat.

Two optimizations keep the cost linear. Suffixes that provably cannot match to that depth are
filtered out first, and the trees are truncated at ``depth`` words. A longer repeat appears as
truncated nodes at consecutive positions, which are merged afterwards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from leadlake.llm.arrays import (
    to_list_array,
    flatten_bytes,
    counts_to_run_ids,
    ranges,
    run_offsets,
    mix64,
    text_slices,
)
from leadlake.llm.frames import store
from leadlake.llm.frequencies import map_with_frequencies
from leadlake.llm.words import Bags, Words, build_bags, split_words
from leadlake.session import get_shuffle_partitions

# Lower and upper bounds for the per-prefix suffix limit. Each task processes a few times the limit.
PREFIX_SUFFIXES = (1_000, 20_000)
_PREFIXES_PER_GROUP = 4
# For very large corpora, the limit is raised so at most this many prefixes per length exceed it.
_MAX_HOT_PREFIXES = 1 << 21
# Suffixes overlap, so their total size can be many times the corpus size. Groups are built in
# waves; each wave's shuffle is capped at this multiple of the corpus and freed before the next.
_WAVE_SIZE_FACTOR = 2
MIN_WAVE_BYTES = 256 << 20
# Maximum number of consecutive suffixes represented by one row of the passages table.
_PASSAGE_SUFFIXES = 256
_SLICE_BYTES = 2 << 20
_PASSAGE_SCHEMA = "doc_id bigint, start bigint, suffixes bigint, text string"
_ROUTED_SUFFIXES_SCHEMA = """
    doc_id bigint, text binary,
    suffixes array<struct<group bigint, start bigint, from bigint, to bigint>>
"""
_REPEAT_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint"
)


@dataclass(frozen=True)
class _HotPrefixes:
    """Hashed prefixes of one length that exceed the suffix limit, with each one's lowest doc id."""

    words: int
    prefixes: pa.Array
    counts: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class _Suffixes:
    """The suffixes of a batch of ``passages``, stored as passage indices and first-word indices."""

    passages: pa.RecordBatch
    words: Words
    owners: np.ndarray
    firsts: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Suffixes"]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                words = split_words(batch["text"][chunk])
                counts = batch["suffixes"][chunk].to_numpy()
                yield cls(
                    batch[chunk],
                    words,
                    counts_to_run_ids(counts),
                    ranges(words.offsets[:-1], counts),
                )

    def column(self, name: str) -> np.ndarray:
        return self.passages[name].to_numpy()[self.owners]

    def starts(self) -> np.ndarray:
        """Return each suffix's word offset within its document."""
        return self.column("start") + self.firsts - self.words.offsets[self.owners]

    def byte_spans(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range of each suffix's first ``depth`` words within its passage."""
        word_offsets = self.words.offsets
        byte_offsets = flatten_bytes(self.words.values)[1] + np.arange(
            word_offsets[-1] + 1
        )
        ends = np.minimum(self.firsts + depth, word_offsets[self.owners + 1])
        passage_starts = byte_offsets[word_offsets[self.owners]]
        return (
            byte_offsets[self.firsts] - passage_starts,
            byte_offsets[ends] - passage_starts - 1,
        )

    def prefixes(self, num_words: int, indices: np.ndarray) -> np.ndarray:
        return self.words.shingle_hashes(num_words)[self.firsts[indices]].view(np.int64)

    def descend(self, levels: Sequence[_HotPrefixes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix, and the indices of suffixes with none."""
        prefixes = np.zeros(len(self.firsts), np.int64)
        hot_indices = np.arange(len(self.firsts))
        for level in levels:
            prefixes[hot_indices] = self.prefixes(level.words, hot_indices)
            hot_indices = hot_indices[
                np.asarray(pc.is_in(prefixes[hot_indices], level.prefixes))
            ]
        return prefixes, hot_indices


@dataclass(frozen=True)
class _PrefixPartitioning:
    """Hash partitioning of prefixes, each shared by at most ``limit`` suffixes, into ``groups``."""

    levels: Sequence[_HotPrefixes]
    limit: int
    groups: int

    def assign(
        self, suffixes: _Suffixes, target_groups: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix indices and group ids of the assignments within ``target_groups``.

        A prefix that is still hot at its maximum length is itself a repeat. Its suffixes are
        salted across several groups, and the earliest one is replicated to all of them.
        """
        last_level = self.levels[-1]
        doc_ids = suffixes.column("doc_id")
        prefixes, hot_indices = suffixes.descend(self.levels)
        nodes = pc.index_in(prefixes[hot_indices], last_level.prefixes).to_numpy()
        num_salts = np.minimum(-(-last_level.counts[nodes] // self.limit), self.groups)
        in_first_doc = np.flatnonzero(
            doc_ids[hot_indices] == last_level.first_ids[nodes]
        )
        earliest = in_first_doc[np.unique(nodes[in_first_doc], return_index=True)[1]]
        salts = np.zeros_like(doc_ids)
        num_replicas = np.ones_like(doc_ids)
        salt_hashes = mix64((doc_ids + suffixes.starts())[hot_indices].view(np.uint64))
        salts[hot_indices] = salt_hashes.view(np.int64) % num_salts
        salts[hot_indices[earliest]], num_replicas[hot_indices[earliest]] = (
            0,
            num_salts[earliest],
        )
        group_ids = ranges(prefixes % self.groups + salts, num_replicas) % self.groups
        is_target = (group_ids >= target_groups.start) & (
            group_ids < target_groups.stop
        )
        return counts_to_run_ids(num_replicas)[is_target], group_ids[is_target]


def find_maximal_repeats(
    docs_df: DataFrame, canonical_df: DataFrame, min_words: int, depth: int
) -> DataFrame:
    """Find passages of at least ``min_words`` that also appear in a document with a smaller id.

    Words ``start`` to ``end`` (exclusive) of ``doc_id`` also appear in ``source_id`` at offset
    ``source_start``. No passage is contained in another, and together they cover every shared
    window. Only the distinct texts identified by ``canonical_df`` are considered.
    """
    if not 0 < min_words <= depth:
        raise ValueError("min_words must be positive and no greater than depth")
    passages_df = store(
        _find_candidate_passages(docs_df, canonical_df, min_words, depth), "passages"
    )
    num_suffixes, passage_bytes = _collect_totals(
        passages_df, F.col("suffixes"), F.octet_length("text")
    )
    num_tasks = get_shuffle_partitions(docs_df.sparkSession)
    suffix_limit = int(
        np.clip(num_suffixes // (num_tasks * _PREFIXES_PER_GROUP), *PREFIX_SUFFIXES)
    )
    suffix_limit = max(suffix_limit, num_suffixes // _MAX_HOT_PREFIXES)
    num_groups = num_suffixes // (suffix_limit * _PREFIXES_PER_GROUP) + 1
    partitioning = _PrefixPartitioning(
        _find_hot_prefixes(passages_df, suffix_limit, min_words),
        suffix_limit,
        num_groups,
    )

    (corpus_bytes,) = _collect_totals(canonical_df, F.col("bytes"))
    num_waves = (
        passage_bytes * depth // max(_WAVE_SIZE_FACTOR * corpus_bytes, MIN_WAVE_BYTES)
        + 1
    )
    repeat_dfs = []
    for wave_bounds in pairwise(
        num_groups * index // num_waves for index in range(num_waves + 1)
    ):
        suffixes_df = _route_suffixes(
            passages_df, partitioning, range(*wave_bounds), depth
        )
        subtrees = suffixes_df.repartitionById(num_tasks, "group").groupBy("group")
        nodes_df = subtrees.applyInArrow(
            lambda table: _find_deepest_shared_nodes(table, min_words), _REPEAT_SCHEMA
        )
        repeat_dfs.append(store(nodes_df, "repeats"))
    return _merge_repeats(reduce(DataFrame.union, repeat_dfs))


def _collect_totals(df: DataFrame, *columns: Column) -> Row:
    return df.agg(*[F.zeroifnull(F.sum(column)) for column in columns]).first()


def _find_candidate_passages(
    docs_df: DataFrame, canonical_df: DataFrame, min_words: int, depth: int
) -> DataFrame:
    """Return runs of suffixes that may share ``min_words`` with another document, with their text.

    A window's minimizer is the smallest hash among the shorter shingles it contains. Identical
    windows have the same minimizer, so there are no false negatives. Adjacent windows usually
    share a minimizer, so few need to be counted.
    """
    shingles_per_window = min_words // 3 + 1

    def get_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(words.counts - min_words + 1, 0)
        return ranges(words.offsets[:-1], counts), counts_to_run_ids(counts)

    def compute_minimizers(words: Words) -> Bags:
        min_hashes = words.shingle_hashes(min_words - shingles_per_window + 1)
        for _ in range(shingles_per_window - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        starts, doc_indices = get_windows(words)
        return build_bags(mix64(min_hashes[starts]), doc_indices)

    def build_passages(
        doc_ids: np.ndarray, words: Words, bags: Bags, doc_frequencies: np.ndarray
    ) -> pa.Table:
        starts, doc_indices = (
            array[doc_frequencies[bags.given] > 1] for array in get_windows(words)
        )
        gaps = starts - np.arange(len(starts))
        run_bounds = run_offsets(gaps + doc_indices + starts // _PASSAGE_SUFFIXES)
        run_starts = starts[run_bounds[:-1]]
        run_docs = doc_indices[run_bounds[:-1]]
        suffix_counts = np.diff(run_bounds)
        lengths = np.minimum(
            suffix_counts + depth - 1, words.offsets[run_docs + 1] - run_starts
        )
        passage_words = to_list_array(
            words.values.take(ranges(run_starts, lengths)), lengths
        )
        return pa.table(
            {
                "doc_id": doc_ids[run_docs],
                "start": run_starts - words.offsets[run_docs],
                "suffixes": suffix_counts,
                "text": pc.binary_join(passage_words, " "),
            }
        )

    return map_with_frequencies(
        docs_df, canonical_df, compute_minimizers, build_passages, _PASSAGE_SCHEMA
    )


def _find_hot_prefixes(
    passages_df: DataFrame, suffix_limit: int, max_words: int
) -> list[_HotPrefixes]:
    """Count one-word prefixes, then repeatedly double the length of those that are still hot."""

    def build_level(
        num_words: int, previous_levels: list[_HotPrefixes]
    ) -> _HotPrefixes:
        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in _Suffixes.read(batches):
                _, hot_indices = suffixes.descend(previous_levels)
                columns = [
                    suffixes.prefixes(num_words, hot_indices),
                    suffixes.column("doc_id")[hot_indices],
                ]
                grouped = pa.table(columns, ["prefix", "id"]).group_by(
                    "prefix", use_threads=False
                )
                yield from grouped.aggregate(
                    [("id", "count"), ("id", "min")]
                ).to_batches()

        partial_counts_df = passages_df.mapInArrow(
            count_prefixes, "prefix bigint, id_count bigint, id_min bigint"
        )
        totals_df = partial_counts_df.groupBy("prefix").agg(
            F.sum("id_count").alias("count"), F.min("id_min")
        )
        prefixes, counts, first_ids = (
            totals_df.where(F.col("count") > suffix_limit).toArrow().columns
        )
        return _HotPrefixes(
            num_words,
            prefixes.combine_chunks(),
            counts.to_numpy(),
            first_ids.to_numpy(),
        )

    levels = [build_level(1, [])]
    while len(levels[-1].prefixes) and levels[-1].words < max_words:
        levels.append(build_level(min(2 * levels[-1].words, max_words), levels))
    return levels


def _route_suffixes(
    passages_df: DataFrame,
    partitioning: _PrefixPartitioning,
    target_groups: range,
    depth: int,
) -> DataFrame:
    """Return the suffixes of each ``group`` in ``target_groups``, truncated to ``depth`` words."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.read(batches):
            doc_ids = suffixes.passages["doc_id"]
            texts = suffixes.passages["text"].cast(pa.binary())
            suffix_indices, group_ids = partitioning.assign(suffixes, target_groups)
            offsets = [
                array[suffix_indices]
                for array in (suffixes.starts(), *suffixes.byte_spans(depth))
            ]
            structs = pa.StructArray.from_arrays(
                [group_ids, *offsets], ["group", "start", "from", "to"]
            )
            suffix_lists = to_list_array(
                structs,
                np.bincount(suffixes.owners[suffix_indices], minlength=len(doc_ids)),
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "text": texts, "suffixes": suffix_lists}
            )

    routed_df = passages_df.mapInArrow(route_batches, _ROUTED_SUFFIXES_SCHEMA).select(
        "doc_id", "text", F.inline("suffixes")
    )
    suffix = F.substr("text", F.col("from") + 1, F.col("to") - F.col("from")).cast(
        "string"
    )
    return routed_df.select(
        F.col("group").cast("int"), "doc_id", "start", suffix.alias("suffix")
    )


def _find_deepest_shared_nodes(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Find each leaf's deepest ancestor that also has a leaf from an earlier document.

    Subtrees are built top-down, one level at a time. Each node's leaves are grouped by their next
    word, and a node whose leaves all belong to one document is not expanded.
    """
    suffixes = suffixes.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = suffixes["doc_id"].to_numpy()
    starts = suffixes["start"].to_numpy()
    words = split_words(suffixes["suffix"])
    symbols = words.values.dictionary_encode().indices.to_numpy()
    offsets = words.offsets
    depths, sources = np.zeros((2, len(doc_ids)), np.int64)
    # Each node is identified by the index of its earliest leaf.
    leaves = np.arange(len(doc_ids))
    nodes = np.zeros(len(doc_ids), np.int64)
    for depth in range(1, words.counts.max() + 1):
        edges = pa.array(
            nodes << 32 | symbols[offsets[leaves] + depth - 1]
        ).dictionary_encode()
        children = edges.indices.to_numpy()
        earliest = np.full(len(edges.dictionary), len(doc_ids))
        np.minimum.at(earliest, children, leaves)
        nodes = earliest[children]
        is_later_doc = doc_ids[leaves] > doc_ids[nodes]
        depths[leaves[is_later_doc]], sources[leaves[is_later_doc]] = (
            depth,
            nodes[is_later_doc],
        )
        should_expand = (np.bincount(children, is_later_doc)[children] > 0) & (
            words.counts[leaves] > depth
        )
        leaves = leaves[should_expand]
        nodes = nodes[should_expand]
    repeats = {
        "doc_id": doc_ids,
        "start": starts,
        "end": starts + depths,
        "source_id": doc_ids[sources],
        "source_start": starts[sources],
    }
    return pa.table(repeats).filter(depths >= min_words)


def _merge_repeats(repeats_df: DataFrame) -> DataFrame:
    """Drop repeats contained in an earlier one, and merge those contiguous in the same source."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    alignment = F.struct(
        "source_id", (F.col("start") - F.col("source_start")).alias("shift")
    )
    is_continuation = (F.lag(alignment).over(doc_window) == alignment) & (
        F.col("start") <= F.col("reach")
    )
    return (
        repeats_df.withColumn("reach", F.zeroifnull(previous_max_end))
        .where(F.col("end") > F.col("reach"))
        .withColumn("opens", ~is_continuation.eqNullSafe(True))
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "passage", "source_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_start").alias("source_start"),
        )
        .select("doc_id", "start", "end", "source_id", "source_start")
    )
