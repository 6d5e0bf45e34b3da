"""Weighted MinHash using improved consistent weighted sampling, and weighted similarity helpers.

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two
weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
Each shingle's random numbers are derived from its hash, so no vocabulary lookup table is needed.
"""

import numpy as np

from leadlake.llm.arrays import counts_to_offsets, ranges, mix64, slice_by_size
from leadlake.llm.words import HASH_MULTIPLIER

# Sized so that the arrays for one batch of shingles across all samples fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 128
# A shingle shared by more than this fraction of all pairs is cheaper as a dense matrix column.
_DENSE_FRACTION = 1 / 256
_CELLS_AT_ONCE = 1 << 20


def sample_seeds(count: int, seed: int) -> np.ndarray:
    """Generate seeds for the five uniform draws each of ``count`` samples needs per shingle."""
    return np.random.default_rng(seed).integers(
        1 << 32, size=(5, count, 1), dtype=np.uint32
    )


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return one hash per sample, combining the selected shingle and its quantized weight."""
    sample_indices = np.arange(seeds.shape[1])
    min_log_a = np.full(len(sample_indices), np.inf, np.float32)
    samples = np.zeros(len(sample_indices), np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        uniform = _hash_to_uniform(shingles[batch], seeds)
        # r and c are Gamma(2, 1), each the sum of two exponential variables. Names follow the paper.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[batch]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=1)
        candidates = (
            shingles[batch][min_indices]
            + t[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            * HASH_MULTIPLIER
        )
        samples = np.where(
            log_a[sample_indices, min_indices] < min_log_a, candidates, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_indices, min_indices])
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of consecutive samples. Different bands never share a key."""
    positional_hashes = mix64(samples + mix64(np.arange(len(samples), dtype=np.uint64)))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def weighted_overlap(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shared shingle. Both sets must be sorted and non-empty."""
    right_indices = np.minimum(np.searchsorted(right, left), len(right) - 1)
    return np.minimum(left_weights, right_weights[right_indices])[
        right[right_indices] == left
    ].sum(dtype=float)


def overlap_bounds(
    shingles: np.ndarray, weights: np.ndarray, set_ids: np.ndarray, num_left: int
) -> np.ndarray:
    """Return upper bounds on ``weighted_overlap`` between the first ``num_left`` sets and the rest.

    The sets are concatenated and identified by ``set_ids``. Each shared shingle contributes the
    geometric mean of its two weights, so the sum is a matrix product and is exact when the weights
    are equal.
    """
    num_sets = set_ids[-1] + 1
    is_left = set_ids < num_left
    bounds = np.zeros((num_left, num_sets - num_left))
    unique_shingles, ranks = np.unique(shingles, return_inverse=True)
    left_counts = np.bincount(ranks[is_left], minlength=len(unique_shingles))
    right_counts = np.bincount(ranks[~is_left], minlength=len(unique_shingles))
    is_dense = left_counts * right_counts > _DENSE_FRACTION * bounds.size
    sqrt_weights = np.sqrt(weights)

    dense_indices = np.flatnonzero(is_dense[ranks])
    columns = (np.cumsum(is_dense) - 1)[ranks[dense_indices]]
    num_columns = np.count_nonzero(is_dense)
    block_size = _CELLS_AT_ONCE // num_sets + 1
    for start in range(0, num_columns, block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        matrix = np.zeros((num_sets, min(block_size, num_columns - start)))
        matrix[set_ids[dense_indices[in_block]], columns[in_block] - start] = (
            sqrt_weights[dense_indices[in_block]]
        )
        bounds += matrix[:num_left] @ matrix[num_left:].T

    is_sparse = ~is_dense & (left_counts * right_counts > 0)
    left_indices, right_indices = (
        np.flatnonzero(is_sparse[ranks] & side) for side in (is_left, ~is_left)
    )
    right_indices = right_indices[np.argsort(ranks[right_indices])]
    right_offsets = counts_to_offsets(right_counts * is_sparse)
    for batch in slice_by_size(right_counts[ranks[left_indices]], _CELLS_AT_ONCE):
        shared_ranks = ranks[left_indices[batch]]
        pair_left = np.repeat(left_indices[batch], right_counts[shared_ranks])
        pair_right = right_indices[
            ranges(right_offsets[shared_ranks], right_counts[shared_ranks])
        ]
        np.add.at(
            bounds,
            (set_ids[pair_left], set_ids[pair_right] - num_left),
            sqrt_weights[pair_left] * sqrt_weights[pair_right],
        )
    return bounds * (1 + 8 * np.finfo(np.float32).eps)


def _hash_to_uniform(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash each seed and shingle into the open interval (0, 1) using MurmurHash3's multipliers."""
    state = (shingles.astype(np.uint32) ^ seeds) * np.uint32(0x85EBCA6B)
    state ^= state >> 15
    state += (shingles >> 32).astype(np.uint32)
    state *= np.uint32(0xC2B2AE35)
    state >>= 9
    uniform = state.view(np.int32).astype(np.float32)
    uniform += 0.5
    uniform *= 2.0**-23
    return uniform
