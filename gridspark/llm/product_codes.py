"""Random product codes for locality-sensitive filtering: search millions of filters without enumerating them.

Each filter direction concatenates one codeword from each of a few small codebooks, so its inner product
with a vector is a sum of one term per block (Becker, Ducas, Gama and Laarhoven, 2016).
"""

import math
from dataclasses import dataclass

import numpy as np

SEED = 42
TRIAL_PAIRS = 1000
TOLERANCE = 1e-12
# Narrower blocks cannot hold many distinct codewords, and duplicate codewords would inflate the filter lists.
MIN_BLOCK_WIDTH = 8
MIN_BLOCKS, MAX_WORDS = 3, 1024
LIST_SIZES = (12, 16, 24, 32, 48, 64, 96, 128)
# Target number of random collisions per vector across all its filters, assuming uniformly distributed vectors.
RANDOM_VECTORS_PER_PAIR = 4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """Spherical cap filters with score threshold ``height``; ``codewords`` has shape (blocks, dimension, words)."""

    codewords: np.ndarray
    height: float
    list_size: int

    @classmethod
    def draw(
        cls, dimension: int, blocks: int, words: int, list_size: int
    ) -> "ProductCode":
        """Sample a random code with caps sized so that a vector falls in ``list_size`` of them on average."""
        rng = np.random.default_rng(SEED)
        blocks = _clamp_block_count(blocks, dimension)
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension))).Q
        codewords = [
            basis
            @ normalize_rows(rng.standard_normal((words, basis.shape[1]))).T
            / np.sqrt(blocks)
            for basis in np.array_split(rotation, blocks, axis=1)
        ]
        return cls(
            np.stack(codewords),
            _cap_height(dimension, list_size / words**blocks),
            list_size,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all caps containing each vector, sorted by row, then filter.

        In sparsely covered regions, the threshold is lowered until the vector has ``list_size`` filters. A
        codeword prefix is pruned once even the best remaining codewords cannot reach the threshold.
        """
        scores = unit_vectors @ self.codewords
        max_scores = scores.max(axis=2)
        score_deficit = (
            np.minimum(self.height, self._last_listed_score(scores)) - TOLERANCE
        )
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for block, block_scores in enumerate(scores):
            min_score = score_deficit - max_scores[block + 1 :].sum(axis=0)[rows]
            prefix_idx, word_idx = np.nonzero(block_scores[rows] >= min_score[:, None])
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * block_scores.shape[1] + word_idx
            score_deficit = score_deficit[prefix_idx] - block_scores[rows, word_idx]
        return rows, filter_ids

    def recall(self, cosine: float) -> float:
        """Estimate the fraction of random pairs with this cosine similarity that share at least one filter."""
        samples = np.random.default_rng(SEED + 1).standard_normal(
            (2, TRIAL_PAIRS, self.codewords.shape[1])
        )
        first = normalize_rows(samples[0])
        orthogonal = normalize_rows(
            samples[1] - first * (samples[1] * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        keys = (
            filter_ids * TRIAL_PAIRS + rows
            for rows, filter_ids in map(self.decode, (first, second))
        )
        return (
            len(np.unique(np.intersect1d(*keys, assume_unique=True) % TRIAL_PAIRS))
            / TRIAL_PAIRS
        )

    def _last_listed_score(self, scores: np.ndarray) -> np.ndarray:
        """Return each vector's k-th highest filter score, where k is ``list_size``.

        The i-th best partial sum plus the j-th best block score can be in the top k only if i * j <= k.
        """
        partial_sums = np.zeros((scores.shape[1], 1))
        for terms in np.sort(-scores, axis=2)[:, :, : self.list_size]:
            rank_products = np.outer(
                np.arange(partial_sums.shape[1]) + 1, np.arange(terms.shape[1]) + 1
            )
            sum_idx, term_idx = np.nonzero(rank_products <= self.list_size)
            partial_sums = np.sort(
                partial_sums[:, sum_idx] + terms[:, term_idx], axis=1
            )[:, : self.list_size]
        return -partial_sums[:, -1]


def tuned_shape(
    dimension: int, cosine: float, recall: float, vectors: int
) -> tuple[int, int, int]:
    """Return the (blocks, words, list size) that achieve ``recall`` on random pairs at exactly ``cosine``.

    The filter count scales with ``vectors``, so each vector has only about ``RANDOM_VECTORS_PER_PAIR`` random collisions.
    The list size grows until the estimated recall meets the target. If the largest falls short, the codebooks shrink.
    """

    def meets_recall(blocks: int, words: int, list_size: int) -> bool:
        return (
            words == 1
            or ProductCode.draw(dimension, blocks, words, list_size).recall(cosine)
            >= recall
        )

    for list_size in LIST_SIZES:
        n_filters = vectors * list_size**2 / RANDOM_VECTORS_PER_PAIR
        blocks = _clamp_block_count(
            max(MIN_BLOCKS, math.ceil(math.log(n_filters, MAX_WORDS))), dimension
        )
        words = (
            min(math.ceil(n_filters ** (1 / blocks)), MAX_WORDS) if dimension > 1 else 1
        )
        if meets_recall(blocks, words, list_size):
            return blocks, words, list_size
    while not meets_recall(blocks, words, list_size):
        words = words * 2 // 3
    return blocks, words, list_size


def _clamp_block_count(blocks: int, dimension: int) -> int:
    return max(1, min(blocks, dimension // MIN_BLOCK_WIDTH))


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** max(dimension - 2, 0))
    return float(
        np.cos(np.interp(area_fraction, cumulative_area / cumulative_area[-1], angles))
    )
