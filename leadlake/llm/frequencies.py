"""Compute the document frequency of each document's shingles over the deduplicated corpus.

Exploding to one row per shingle, aggregating and joining back would shuffle many times the corpus
size. Instead, documents are partitioned into blocks and the hash space into the same number of
buckets. Each block sends each bucket one packet of its distinct hashes in that range and receives
the global counts in the same order. A shingle that occurs in every document costs only one entry
per block, which avoids skew. Blocks and buckets grow in number with the corpus but not in size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sliding_window_integers,
    run_offsets,
)
from leadlake.llm.frames import row_key, store, with_group_totals
from leadlake.llm.words import Bags, Words, split_words
from leadlake.session import get_shuffle_partitions

BLOCK_BYTES = 6 << 20
_ROW_OVERHEAD = 64
# A hash's high bits select its bucket, and only this many low bytes are shuffled. With a million
# hashes per bucket, four in a billion collide, which can only overestimate their counts.
_SENT_BYTES = 6
# Counts are exact up to 16 million and, unlike 32-bit integers, do not overflow at larger values.
_COUNT_DTYPE = np.float32


def find_canonical_docs(docs: DataFrame) -> DataFrame:
    """Map each document to its canonical id, the smallest ``doc_id`` with identical text.

    Returns ``doc_id``, ``row_key``, ``bytes``, ``rows`` and the canonical id as ``original_id``.
    Rows with a null id are dropped. Rows that share an id are counted in ``rows`` and deduplicated
    to the one with the smallest ``row_key``.
    """
    text = F.coalesce("text", F.lit(""))
    summary = F.struct(
        row_key().alias("row_key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("bytes"),
    )
    digests_df = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), summary.alias("summary"))
        .groupBy("doc_id")
        .agg(F.min("summary").alias("summary"), F.count("*").alias("rows"))
        .select("doc_id", "summary.*", "rows")
    )
    canonical_df = with_group_totals(
        digests_df, "digest", F.min("doc_id").alias("original_id")
    )
    return store(canonical_df.drop("digest"), "originals")


def map_with_frequencies(
    docs: DataFrame,
    canonical_df: DataFrame,
    shingle_fn: Callable[[Words], Bags],
    map_fn: Callable[[np.ndarray, Words, Bags, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of the distinct texts identified by ``canonical_df``.

    ``map_fn`` receives the block's document ids, its words, the bags built by ``shingle_fn`` and
    the document frequency of each bag key across all distinct texts. The texts are shuffled once.
    """
    total_bytes = (
        canonical_df.agg(F.sum(F.col("bytes") + _ROW_OVERHEAD)).first()[0] or 0
    )
    num_blocks = total_bytes // BLOCK_BYTES + 1

    def count_block_shingles(key: tuple, block: pa.Table) -> pa.Table:
        bags = shingle_fn(_select_canonical_texts(block)[1])
        bucket_ids = ((bags.keys >> 32) * num_blocks >> 32).astype(np.int32)
        offsets = run_offsets(bucket_ids)
        low_bytes = np.ndarray(
            len(bags.keys), f"V{_SENT_BYTES}", bags.keys, strides=(8,)
        )
        return pa.table(
            {
                "block": pa.repeat(key[0], len(offsets) - 1),
                "bucket": bucket_ids[offsets[:-1]],
                "hashes": to_binary_array(low_bytes, offsets),
                "counts": to_binary_array(
                    np.bincount(bags.ranks).astype(_COUNT_DTYPE), offsets
                ),
            }
        )

    def map_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        doc_ids, words = _select_canonical_texts(block)
        frequencies, _ = flatten_bytes(global_counts.sort_by("bucket")["counts"])
        return map_fn(doc_ids, words, shingle_fn(words), frequencies.view(_COUNT_DTYPE))

    blocks = _assign_blocks(docs, canonical_df, num_blocks).groupBy("block")
    packets = blocks.applyInArrow(
        count_block_shingles, "block int, bucket int, hashes binary, counts binary"
    )
    buckets = packets.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    ).groupBy("bucket")
    global_counts_df = buckets.applyInArrow(
        _merge_bucket_counts, "block int, bucket int, counts binary"
    )
    return blocks.cogroup(global_counts_df.groupBy("block")).applyInArrow(
        map_block, schema
    )


def _assign_blocks(docs: DataFrame, canonical_df: DataFrame, count: int) -> DataFrame:
    """Assign each text to a block, adding a marker row (null text) for each canonical document.

    The markers let each block drop duplicates locally, avoiding the extra shuffle of a join.
    """
    texts_df = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id",
        row_key().alias("row_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    markers_df = canonical_df.where(F.col("doc_id") == F.col("original_id")).select(
        "doc_id", "row_key"
    )
    combined_df = texts_df.unionByName(markers_df, allowMissingColumns=True)
    return combined_df.withColumn("block", F.pmod("row_key", F.lit(count)).cast("int"))


def _select_canonical_texts(block: pa.Table) -> tuple[np.ndarray, Words]:
    """Return the ids and words of texts with a marker row, deduplicated and sorted by row key."""
    keys = block["row_key"].to_numpy()
    is_marker = pc.is_null(block["text"]).to_numpy()
    text_indices = np.flatnonzero(~is_marker)
    _, matched_indices, _ = np.intersect1d(
        keys[text_indices], keys[is_marker], return_indices=True
    )
    rows = block.take(text_indices[matched_indices])
    return rows["doc_id"].to_numpy(), split_words(rows["text"])


def _merge_bucket_counts(packets: pa.Table) -> pa.Table:
    """Replace the per-block counts in one bucket's packets with the totals across all blocks."""
    hash_bytes, _ = flatten_bytes(packets["hashes"])
    counts, offsets = flatten_bytes(packets["counts"])
    hashes = sliding_window_integers(hash_bytes, 8)[::_SENT_BYTES] << 8 * (
        8 - _SENT_BYTES
    )
    _, ranks = np.unique(hashes, return_inverse=True)
    totals = np.bincount(ranks, counts.view(_COUNT_DTYPE)).astype(_COUNT_DTYPE)
    global_counts = to_binary_array(totals[ranks], offsets // totals.itemsize)
    return packets.select(["block", "bucket"]).append_column("counts", global_counts)
