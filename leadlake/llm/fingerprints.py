"""FracMinHash sketches: the shingle hashes of a text that fall in a fixed fraction of hash space.

Based on Broder's modulo sketches (1997) and Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash" (2022). Unlike a fixed-size sketch, this one grows with the text, and
a given shingle is sampled either in every text or in none. This supports containment queries (such
as finding a paragraph in a book), and a collection's sketch is the union of its members' sketches.

A short or repetitive text may have no hash below the threshold. It falls back to its minimum hash,
a single MinHash sample, so that such texts do not all get the same empty sketch.

All functions return column expressions and require no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sliding_window_integers,
    mix64,
    text_udf,
)
from leadlake.llm.words import HASH_MULTIPLIER, build_bags

# About three words. Byte shingles also work for scripts that are written without spaces.
SHINGLE_BYTES = 16
SCALE = 32
_MAX_HASH = (1 << 63) - 1


def sketch(text: Column | str, scale: int = SCALE) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest 1/``scale`` of the hash space.

    Identical texts have identical sketches. Only null or empty text yields an empty sketch: the
    minimum hash is always kept, and text shorter than a shingle is padded to one shingle. Sketch
    size is unbounded, at about one hash per ``scale`` bytes of non-repeated text.
    """
    if scale < 1:
        raise ValueError("the scale must be at least 1")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        non_empty_rows = np.flatnonzero(pc.binary_length(texts))
        data, offsets = flatten_bytes(
            pc.ascii_rpad(texts.take(non_empty_rows), SHINGLE_BYTES, "\0")
        )
        half_hashes = sliding_window_integers(data, 8) * HASH_MULTIPLIER
        hashes = (
            mix64(
                (half_hashes[:-8] ^ half_hashes[:-8] >> 32) * HASH_MULTIPLIER
                + half_hashes[8:]
            )
            >> 1
        )
        # Mask windows that cross a text boundary with a sentinel larger than any valid hash.
        hashes.put(
            offsets[1:, None] - np.arange(1, SHINGLE_BYTES), _MAX_HASH + 1, "clip"
        )
        min_hashes = np.minimum.reduceat(hashes, offsets[:-1])
        starts = np.flatnonzero(hashes <= _MAX_HASH // scale)
        row_indices = non_empty_rows[np.searchsorted(offsets, starts, "right") - 1]
        bags = build_bags(
            np.append(hashes[starts], min_hashes),
            np.append(row_indices, non_empty_rows),
        )
        sampled_hashes = bags.keys[bags.ranks].astype(np.int64)
        return to_list_array(
            sampled_hashes, np.bincount(bags.owners, minlength=len(texts))
        )

    return text_udf(compute_sketches, "array<bigint>")(text)


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Return the union of ``sketches``, each of which must have a scale of at most ``scale``."""
    return downsample_sketch(F.sort_array(F.array_distinct(F.concat(*sketches))), scale)


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without its text, to compare across scales."""
    return F.filter(
        hashes, lambda value, index: (value <= _MAX_HASH // scale) | (index == 0)
    )


def containment(
    query: Column | str, reference: Column | str, scale: int = SCALE
) -> Column:
    """Estimate the fraction of ``query``'s shingles contained in ``reference``, at ``scale``.

    Returns null if ``query`` has no hash within the sampling threshold.
    """
    sampled = F.filter(query, lambda value: value <= _MAX_HASH // scale)
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity. Identical sketches, including two empty ones, score 1."""
    total_size = F.size(left) + F.size(right)
    return F.coalesce(
        F.try_divide(total_size, F.size(F.array_union(left, right))) - 1, F.lit(1.0)
    )


def serialize_sketch(hashes: Column | str) -> Column:
    """Serialize a sketch as comma-separated integers, for stores without an array type."""
    hashes = F.col(hashes) if isinstance(hashes, str) else hashes
    return F.concat_ws(",", hashes.cast("array<string>"))
