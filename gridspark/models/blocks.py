"""Distributed gradient boosting of one model on a large dataset, cached on executors in blocks of 16 bytes per row.

At each tree level, tasks build histograms by node, feature and bin. Splits are chosen from the merged
histograms, whose size is independent of the row count. The algorithm follows ``GBTRegressor``: the first
tree has full weight, later trees fit the squared-error gradient, and features are subsampled per node.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, pmod, xxhash64

from gridspark.models.matrices import is_categorical
from gridspark.models.trees import BINS, BoostSettings, best_splits, paired
from gridspark.operators.features import (
    CALENDAR_VALUES,
    FEATURES,
    TARGET,
    ZONE_HOUR,
    calendar_code,
)

# As in MLlib, only the bin edges are computed from a sample. Every row is binned and counted.
EDGE_SAMPLE_ROWS = 100_000
ROWS_PER_TASK = 6_000_000
BATCHES_PER_BLOCK = 6
# Number of trees between residual cache refreshes. In between, each pass subtracts the newer trees on the fly.
CACHE_INTERVAL = 2
# Number of trees between recomputing residuals from the targets, which keeps lineage short without checkpoint files.
CHECKPOINT_INTERVAL = 40
# Chunk size for histogram accumulation, chosen so that the working arrays fit in the CPU cache.
ROWS_PER_COUNT = 16_384
_CATEGORICAL = is_categorical(FEATURES)
_NUM_FEATURE_PAIRS = math.ceil(len(FEATURES) / 2)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble over binned features, stored as JSON-serialisable values.

    Each tree has ``splits`` (per level and node, a feature and a bitmask of the bins that go right),
    ``leaves`` (the leaf values) and ``gains`` (the reduction in mean squared error per feature).
    """

    fills: dict[str, float]
    edges: list[list[float]]
    trees: list[dict]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column."""
        edges, trees = self.edges, self.trees

        def score(*columns: pa.Array) -> pa.Array:
            bins = _bin_features(columns, edges)
            return pa.array(sum(_values(tree, bins) for tree in trees))

        return rows.withColumn(
            "predicted_price",
            arrow_udf(score, "double")(*_imputed_features(self.fills)),
        )

    def errors(self, rows: DataFrame) -> list[float]:
        """Return the mean squared error on ``rows`` after each boosting round."""
        edges, trees = self.edges, self.trees

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            squared_errors, count = np.zeros(len(trees)), 0
            for batch in batches:
                bins = _bin_features(batch.columns, edges)
                residual = np.array(batch[TARGET], dtype=float)
                count += len(batch)
                for tree_index, tree in enumerate(trees):
                    residual -= _values(tree, bins)
                    squared_errors[tree_index] += residual @ residual
            yield pa.record_batch(
                {
                    "round": np.arange(len(trees)),
                    "squares": squared_errors,
                    "rows": [count] * len(trees),
                }
            )

        partial_sums = rows.select(*_imputed_features(self.fills), TARGET).mapInArrow(
            sum_squared_errors, "round long, squares double, rows long"
        )
        mse_by_round = partial_sums.groupBy("round").agg(
            F.sum("squares") / F.sum("rows")
        )
        return [error for _, error in sorted(mse_by_round.collect())]

    def gains(self) -> dict[str, float]:
        return dict(
            zip(
                FEATURES,
                np.sum([tree["gains"] for tree in self.trees], axis=0).tolist(),
                strict=True,
            )
        )


class Booster:
    """An incremental boosting trainer. Training data stays cached until ``close`` is called."""

    def __init__(
        self,
        rows: DataFrame,
        fill_values: dict[str, float],
        settings: BoostSettings,
        cores: int,
    ):
        self._fills = fill_values
        self._settings = settings
        self._count = rows.count()
        self._edges = _edges(rows, fill_values, self._count)
        self._random = np.random.default_rng(settings.seed)
        self._trees, self._applied = [], 0
        examples = rows.select(*_imputed_features(fill_values), TARGET)
        packed = examples.mapInArrow(
            partial(_pack_batches, self._edges), "bins binary, targets binary"
        )
        repartitioned = packed.repartition(
            max(cores, math.ceil(self._count / ROWS_PER_TASK))
        )
        self._targets = self._residuals = repartitioned.rdd.mapPartitions(
            _build_blocks
        ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._targets.count()

    def boost(self, rounds: int) -> Ensemble:
        """Return an ensemble of the first ``rounds`` trees, reusing any grown by earlier calls."""
        while len(self._trees) < rounds:
            self._trees.append(self._grow())
        return Ensemble(self._fills, self._edges, self._trees[:rounds])

    def close(self) -> None:
        self._residuals.unpersist()
        self._targets.unpersist()

    def _grow(self) -> dict:
        # The gradient of the squared error is twice the residual.
        step_size = 2 * self._settings.rate if self._trees else 1
        totals = self._root_totals()
        splits = []
        gains = np.zeros(len(FEATURES))
        for level in range(1, self._settings.depth + 1):
            features, masks, split_gains, child_stats = zip(*map(self._split, totals))
            np.add.at(gains, list(features), split_gains)
            splits.append(list(zip(features, masks)))
            child_stats = np.ravel(child_stats)
            if level < self._settings.depth:
                totals = self._child_totals(totals, splits, child_stats.imag)
        leaves = step_size * child_stats.real / np.maximum(child_stats.imag, 1)
        mse_reduction = max(step_size * (2 - step_size), 0) * gains / self._count
        return {
            "splits": splits,
            "leaves": leaves.tolist(),
            "gains": mse_reduction.tolist(),
        }

    def _split(self, totals: np.ndarray) -> tuple:
        """Return the feature, mask and gain of a node's best split, and the totals of both children."""
        candidate_features = self._random.permutation(len(FEATURES))[
            : math.ceil(len(FEATURES) * self._settings.feature_share)
        ]
        sums = totals[None, candidate_features].real
        counts = totals[None, candidate_features].imag
        ((best_index, mask, gain, _),), _ = best_splits(
            sums, counts, _CATEGORICAL[candidate_features], self._settings, prior_rows=0
        )
        histogram = totals[candidate_features[best_index]]
        goes_right = mask >> np.arange(BINS) & 1 != 0
        return (
            candidate_features.item(best_index),
            mask,
            gain,
            (histogram[~goes_right].sum(), histogram[goes_right].sum()),
        )

    def _root_totals(self) -> np.ndarray:
        previous_residuals = self._residuals
        num_trees = len(self._trees)
        if num_trees - self._applied == CACHE_INTERVAL:
            source, first_tree = (
                (previous_residuals, self._applied)
                if num_trees % CHECKPOINT_INTERVAL
                else (self._targets, 0)
            )
            updated_residuals = source.map(
                partial(_update_residuals, self._trees[first_tree:])
            )
            self._residuals, self._applied = (
                updated_residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                num_trees,
            )
        totals = self._totals([], [0])
        if previous_residuals not in (self._residuals, self._targets):
            previous_residuals.unpersist()
        return totals

    def _child_totals(
        self, parents: np.ndarray, splits: list, child_sizes: np.ndarray
    ) -> np.ndarray:
        """Build the histogram of each split's smaller child, and derive its sibling's by subtraction from the parent."""
        smaller_children = np.arange(0, len(child_sizes), 2) + (
            child_sizes[1::2] < child_sizes[::2]
        )
        totals = parents.repeat(2, axis=0)
        totals[smaller_children] = self._totals(splits, smaller_children.tolist())
        totals[smaller_children ^ 1] -= totals[smaller_children]
        return totals

    def _totals(self, splits: list, nodes: list[int]) -> np.ndarray:
        build_histograms = partial(_count, self._trees[self._applied :], splits, nodes)
        return self._residuals.mapPartitions(build_histograms).reduce(operator.add)


def _imputed_features(fill_values: dict[str, float]) -> list[Column]:
    """Return the imputed feature columns. Casting to float32 hides rounding differences in the means between runs."""
    imputed = {
        name: coalesce(name, lit(float(fill_value)))
        for name, fill_value in fill_values.items()
    }
    columns = imputed | {name: calendar_code(name) for name in CALENDAR_VALUES}
    return [columns[name].cast("float").alias(name) for name in FEATURES]


def _edges(
    rows: DataFrame, fill_values: dict[str, float], count: int
) -> list[list[float]]:
    """Compute each feature's bin edges as midpoints between values. Rows are sampled by key hash, not position."""
    in_sample = pmod(xxhash64(*ZONE_HOUR), math.ceil(count / EDGE_SAMPLE_ROWS)) == 0
    sample = rows.filter(in_sample).select(*_imputed_features(fill_values)).toArrow()
    edges = []
    for name in FEATURES:
        column = (
            range(len(CALENDAR_VALUES[name]))
            if name in CALENDAR_VALUES
            else sample[name].to_numpy()
        )
        values, counts = np.unique(np.array(column, dtype=float), return_counts=True)
        thresholds = (values[:-1] + values[1:]) / 2
        if len(thresholds) >= BINS:
            quantile_indices = counts.cumsum().searchsorted(
                np.arange(1, BINS) * len(column) / BINS
            )
            thresholds = np.unique(thresholds.take(quantile_indices, mode="clip"))
        edges.append(thresholds.tolist())
    return edges


def _bin_features(columns: Iterable[pa.Array], edges: list) -> np.ndarray:
    """Bin the features and pack them two per array row, so ``paired`` runs once instead of on every pass."""
    bins = [
        np.searchsorted(thresholds, np.asarray(column))
        for thresholds, column in zip(edges, columns)
    ]
    return paired(np.array(bins, dtype=np.uint16))


def _pack_batches(
    edges: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = _bin_features(batch.columns, edges)
        targets = np.array(batch[TARGET], dtype=np.float32)
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "targets": [targets.tobytes()]}
        )


def _build_blocks(packed: Iterator) -> Iterator[tuple]:
    """Merge packed batches into ``(bins, residuals)`` blocks, where ``bins`` has one array row per feature pair."""
    for rows in batched(packed, BATCHES_PER_BLOCK):
        bins = np.hstack(
            [
                np.frombuffer(row.bins, np.uint16).reshape(_NUM_FEATURE_PAIRS, -1)
                for row in rows
            ]
        )
        yield bins, np.hstack([np.frombuffer(row.targets, np.float32) for row in rows])


def _assign_nodes(splits: list, bins: np.ndarray) -> np.ndarray:
    """Route each row through the splits and return the index of its node within the final level."""

    @cache
    def unpack_feature(feature: int) -> np.ndarray:
        pair_bins = bins[feature // 2]
        return (pair_bins & BINS - 1 if feature % 2 else pair_bins // BINS).astype(
            np.uint8
        )

    node_ids = np.zeros(bins.shape[1], dtype=np.uint8)
    for level in splits:
        goes_right = np.zeros(len(node_ids), dtype=bool)
        for node_id, (feature, mask) in enumerate(level):
            goes_right |= (node_ids == node_id) & _in_mask(
                unpack_feature(feature), mask
            )
        node_ids = node_ids + node_ids + goes_right.view(np.uint8)
    return node_ids


def _in_mask(feature_bins: np.ndarray, mask: int) -> np.ndarray:
    """Test which bins are set in the mask. A contiguous upper range uses a much faster threshold comparison."""
    threshold = BINS - mask.bit_count()
    return (
        np.uint32(mask) >> feature_bins.astype(np.uint32) & 1 != 0
        if mask % (1 << threshold)
        else feature_bins >= threshold
    )


def _values(tree: dict, bins: np.ndarray, kind: type = float) -> np.ndarray:
    return np.array(tree["leaves"], kind).take(
        _assign_nodes(tree["splits"], bins), mode="wrap"
    )


def _update_residuals(trees: list[dict], block: tuple) -> tuple:
    bins, residual = block
    for tree in trees:
        residual = residual - _values(tree, bins, np.float32)
    return bins, residual


def _count(
    trees: list[dict], splits: list, nodes: list[int], blocks: Iterator[tuple]
) -> Iterator[np.ndarray]:
    """Build histograms of the residuals after applying ``trees``, by node, feature and bin.

    The real part is the residual sum and the imaginary part is the row count. ``nodes`` lists one child of
    each split in the deepest level. Rows in other nodes are filtered out before any tree is applied.
    """
    joint_histograms = np.zeros(
        (_NUM_FEATURE_PAIRS, len(nodes) * BINS * BINS), dtype=complex
    )
    weights = np.full(ROWS_PER_COUNT, 1j)
    for bins, residual in blocks:
        node_ids = _assign_nodes(splits, bins)
        if splits:
            (row_indices,) = np.logical_or.reduce(
                [node_ids == node_id for node_id in nodes]
            ).nonzero()
            # All indices are valid, and mode="wrap" is faster than the default bounds check.
            bins, residual, node_ids = (
                values.take(row_indices, -1, mode="wrap")
                for values in (bins, residual, node_ids)
            )
        _, residual = _update_residuals(trees, (bins, residual))
        flat_indices = (
            bins + node_ids // 2 * np.uint16(BINS * BINS) if len(nodes) > 1 else bins
        )
        for start in range(0, len(residual), ROWS_PER_COUNT):
            chunk = slice(start, start + ROWS_PER_COUNT)
            chunk_weights = weights[: len(residual) - start]
            chunk_weights.real = residual[chunk]
            for histogram, indices in zip(joint_histograms, flat_indices[:, chunk]):
                np.add.at(histogram, indices.astype(np.intp), chunk_weights)
    joint_histograms = joint_histograms.reshape(
        _NUM_FEATURE_PAIRS, len(nodes), BINS, BINS
    ).swapaxes(0, 1)
    yield np.concatenate(
        [joint_histograms.sum(3), joint_histograms.sum(2)], axis=2
    ).reshape(len(nodes), -1, BINS)
