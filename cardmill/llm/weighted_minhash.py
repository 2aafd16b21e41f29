"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity of sparse vectors."""

from __future__ import annotations

import numpy as np

from cardmill.llm.arrays import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    concat_ranges,
    start_offsets,
)

VARIATE_BITS = 16
FEATURES_PER_STEP = 256


class WeightedMinHashSampler:
    """Weighted MinHash: two vectors collide on each sample with probability equal to their weighted Jaccard similarity.

    Each sample needs three random variates per feature, consistent across all vectors. They are read from
    precomputed tables by hashing the feature and sample index, which is cheaper than generating them each time.
    The smallest scales dominate in long vectors, so each scale sums two table entries for much finer resolution.
    """

    def __init__(self, num_samples: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        table_size = 1 << VARIATE_BITS
        self._multipliers = (
            rng.randint(1 << 32, size=(2, 2, num_samples, 1), dtype=np.uint32) | 1
        )
        self._step = np.float32(rng.gamma(2, size=table_size))
        self._exponential = np.float32(
            -np.log((np.arange(table_size) + 0.5) / table_size)
        )
        self._offset = np.float32(rng.uniform(size=table_size))

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Hash each sample's selected feature and quantised weight. Features must be well-mixed 64-bit keys."""
        sample_ids = np.arange(self._multipliers.shape[2])
        min_rank = np.full(len(sample_ids), np.inf, np.float32)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(features), FEATURES_PER_STEP):
            chunk = slice(start, start + FEATURES_PER_STEP)
            low_bits = features[chunk].astype(np.uint32)
            high_bits = (features[chunk] >> 32).astype(np.uint32)
            step_hash, scale_hash = (
                self._multipliers[0] * low_bits + self._multipliers[1] * high_bits
            )
            step_idx = (step_hash >> VARIATE_BITS).astype(np.intp)
            step = self._step.take(step_idx)
            offset = self._offset.take(step_idx)
            scale_idx = scale_hash >> VARIATE_BITS
            scale = self._exponential.take(scale_idx) + self._exponential.take(
                (scale_hash ^ scale_idx).astype(np.uint16)
            )
            level = np.floor(np.log(weights[chunk], dtype=np.float32) / step + offset)
            rank = np.log(scale) - step * (level - offset + 1)
            min_idx = rank.argmin(axis=1)
            hashes = (
                features[chunk][min_idx]
                + level[sample_ids, min_idx].astype(np.int64).view(np.uint64)
                * GOLDEN_RATIO_64
            )
            signature = np.where(
                rank[sample_ids, min_idx] < min_rank, hashes, signature
            )
            min_rank = np.minimum(min_rank, rank[sample_ids, min_idx])
        return mix64(signature + sample_ids.view(np.uint64))

    def bands(
        self, features: np.ndarray, weights: np.ndarray, rows_per_band: int
    ) -> np.ndarray:
        """Return one LSH key per ``rows_per_band`` signature samples. Keys of different bands are independent."""
        return ngram_hashes(self.signature(features, weights), rows_per_band)[
            ::rows_per_band
        ].view(np.int64)


class SparseVectors:
    """Sparse vectors stored contiguously. ``totals`` may include the weight of omitted features unique to a vector."""

    def __init__(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        unique_features, self._features = np.unique(features, return_inverse=True)
        self._weights = weights
        self._sizes = sizes
        self._starts = start_offsets(sizes)
        self._totals = totals
        self._listed = np.add.reduceat(weights, self._starts)
        self._dense = np.zeros(len(unique_features))

    def upper_bounds(self, query_idx: int) -> np.ndarray:
        """Return an upper bound on the query vector's similarity to every vector, using only weight sums."""
        overlap = np.minimum(self._listed, self._listed[query_idx])
        return overlap / (self._totals + self._totals[query_idx] - overlap)

    def similarities(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between the query vector and each candidate."""
        query_slice = slice(
            self._starts[query_idx], self._starts[query_idx] + self._sizes[query_idx]
        )
        candidate_entries = concat_ranges(
            self._starts[candidates], self._sizes[candidates]
        )
        self._dense[self._features[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._dense[self._features[candidate_entries]],
            self._weights[candidate_entries],
        )
        self._dense[self._features[query_slice]] = 0
        overlap = np.add.reduceat(min_weights, start_offsets(self._sizes[candidates]))
        return overlap / (self._totals[candidates] + self._totals[query_idx] - overlap)
