"""Assign vectors to spherical-cap filters, including when they cluster in one region of the sphere.

Caps only separate uniformly distributed vectors, but real embeddings share a common direction, or one per
topic. Each cluster (the ``crowd`` column) is therefore centred first, and each vector's direction from the
centroid is decoded. Caps that are still oversized are merged into new clusters, which are centred and
decoded again (following Andoni and Razenshteyn, 2015). Directions are unstable near the centroid, so the
vectors there also share one extra filter, the *core*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    isnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gridspark.llm.frames import broadcast_if_small, checkpoint_df, salted_left_join
from gridspark.llm.product_codes import ProductCode, tuned_shape, normalize_rows
from gridspark.llm.words import mix64

PLANS_SCHEMA = "crowd long, centre array<double>, core_radius double, core_limit long, cap_limit long, shape array<long>"
DECODE_BATCH_ROWS = 512
# Codes are tuned for vectors at least this many link distances from the centroid. Closer ones form one dense group.
MIN_RADIUS = 1.5
# Core radius, as a fraction of the radius the code is tuned for.
CORE_FRACTION = 0.75
# A cap is oversized if it exceeds both this vector count and this multiple of its expected size for uniform data.
CROWDED_CAP, CROWDED_FACTOR = 48, 8


@dataclass(frozen=True)
class CapFilters:
    """Fits each cluster's centroid and code on about ``sample_rows`` vectors, then decodes all of its vectors."""

    min_cosine: float = 0.98
    recall: float = 0.99
    levels: int = 3
    sample_rows: int = 512

    def __post_init__(self):
        if self.levels < 1 or self.sample_rows < 64:
            raise ValueError(
                "There must be a level, and a sample of at least 64 rows so that none comes out empty."
            )

    @property
    def link_distance(self) -> float:
        return (2 - 2 * self.min_cosine) ** 0.5 + 1e-9

    def plan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a ``PLANS_SCHEMA`` row for each input row of ``crowd``, ``count`` and sampled ``vectors``."""
        get_shape = cache(tuned_shape)
        for batch in batches:
            rows = zip(
                batch["crowd"].to_pylist(),
                batch["count"].to_pylist(),
                batch["vectors"],
                strict=True,
            )
            plans = [
                {"crowd": cluster_id} | self._plan(get_shape, size, sample.values)
                for cluster_id, size, sample in rows
            ]
            yield pa.RecordBatch.from_pylist(plans)

    def _plan(self, get_shape, size: int, sample: pa.ListArray) -> dict:
        unit_vectors = normalize_rows(to_scaled_matrix(sample))
        centroid = unit_vectors.mean(axis=0)
        dimension = unit_vectors.shape[1]
        radii = np.linalg.norm(unit_vectors - centroid, axis=1)
        is_central = radii < MIN_RADIUS * self.link_distance
        # Quantize sizes and radii so that many clusters can reuse the same cached tuning result.
        radius = (
            np.inf
            if is_central.all()
            else 2 ** (np.floor(8 * np.log2(np.median(radii[~is_central]))) / 8)
        )
        cosine = 1 - (self.link_distance / radius) ** 2 / 2
        rounded_size = 1 << (size - 1).bit_length()
        blocks, words, list_size = (
            (1, 1, 1)
            if is_central.all()
            else get_shape(dimension, cosine, self.recall, rounded_size)
        )
        return {
            "centre": centroid.tolist(),
            "core_radius": CORE_FRACTION * radius,
            # Further levels cannot split a core that is one dense group, so never treat it as oversized.
            "core_limit": (
                size
                if is_central.any() and is_central[radii < CORE_FRACTION * radius].all()
                else CROWDED_CAP
            ),
            "cap_limit": max(
                CROWDED_CAP, CROWDED_FACTOR * size * list_size // words**blocks
            ),
            "shape": [dimension, blocks, words, list_size],
        }

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode vectors joined with their cluster's plan into rows of ``id``, ``cap`` and the cap's size ``limit``."""
        get_code = cache(ProductCode.draw)
        for batch in batches:
            shapes, shape_ids = np.unique(
                batch["shape"].flatten().to_numpy().reshape(-1, 4),
                axis=0,
                return_inverse=True,
            )
            for shape_id, shape in enumerate(shapes.tolist()):
                group = batch.filter(shape_ids == shape_id)
                for start in range(0, len(group), DECODE_BATCH_ROWS):
                    yield self._entries_of(
                        get_code(*shape), group[start : start + DECODE_BATCH_ROWS]
                    )

    def _entries_of(self, code: ProductCode, batch: pa.RecordBatch) -> pa.RecordBatch:
        residuals = normalize_rows(to_scaled_matrix(batch["vector"])) - batch[
            "centre"
        ].flatten().to_numpy().reshape(len(batch), -1)
        radii = np.linalg.norm(residuals, axis=1)
        core_radii = batch["core_radius"].to_numpy()
        # A vector more than one link distance inside the core has all its neighbours there, so it needs no decoding.
        core_rows = np.flatnonzero(radii < core_radii)
        outer_rows = np.flatnonzero(radii >= core_radii - self.link_distance)
        decoded_rows, filters = code.decode(normalize_rows(residuals[outer_rows]))
        rows = np.append(core_rows, outer_rows[decoded_rows])
        filters = np.append(np.full(len(core_rows), -1), filters)
        caps = mix64(
            mix64(batch["crowd"].to_numpy().view(np.uint64))[rows]
            + filters.view(np.uint64)
        ).view(np.int64)
        limits = np.where(
            filters < 0,
            batch["core_limit"].to_numpy()[rows],
            batch["cap_limit"].to_numpy()[rows],
        )
        return pa.record_batch(
            {"id": batch["id"].take(rows), "cap": caps, "limit": limits}
        )


def assign_caps(clusters_df: DataFrame, filters: CapFilters) -> DataFrame:
    """Return ``id`` and ``cap`` rows for a materialized DataFrame of unique ``id``, ``vector`` and initial ``crowd``.

    Vectors in a cluster must have the same length. Two vectors that share an oversized cap also share its new
    cluster, so each level finds a ``recall`` fraction of the at-threshold pairs passed on by the previous one.
    """
    vectors_df = clusters_df.select("id", "vector")
    assigned_dfs = []
    for level in range(1, filters.levels + 1):
        plans_df = checkpoint_df(
            _sample_buckets(clusters_df, filters.sample_rows).mapInArrow(
                filters.plan, PLANS_SCHEMA
            )
        )
        with_plans_df = salted_left_join(clusters_df, plans_df, "crowd")
        entries_df = checkpoint_df(
            with_plans_df.mapInArrow(filters.decode, "id long, cap long, limit long")
        )
        oversized_df = (
            entries_df.groupBy("cap", "limit").count().filter("count > limit")
        )
        if (
            level == filters.levels
            or (oversized_df := checkpoint_df(oversized_df)).isEmpty()
        ):
            break
        flagged_df = entries_df.join(
            broadcast_if_small(oversized_df), "cap", "left"
        ).select("id", "cap", "count")
        assigned_dfs.append(flagged_df.filter(isnull("count")).drop("count"))
        clusters_df = checkpoint_df(
            _merge_oversized_caps(checkpoint_df(flagged_df.dropna())).join(
                vectors_df, "id"
            )
        )
    return reduce(
        lambda left, right: left.union(right),
        assigned_dfs,
        entries_df.select("id", "cap"),
    )


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_buckets(clusters_df: DataFrame, sample_rows: int) -> DataFrame:
    with_counts_df = clusters_df.join(
        broadcast_if_small(checkpoint_df(clusters_df.groupBy("crowd").count())), "crowd"
    )
    sampled_df = with_counts_df.filter(pmod(xxhash64("vector"), "count") < sample_rows)
    return sampled_df.groupBy("crowd", "count").agg(
        sort_array(collect_list("vector")).alias("vectors")
    )


def _merge_oversized_caps(entries_df: DataFrame) -> DataFrame:
    """Return ``id`` and a new ``crowd`` for the entries of oversized caps. Each entry must have its cap's ``count``.

    One topic overfills many caps with the same vectors. Each vector votes for its largest cap, and each cap is merged
    into the one with the most votes among its vectors, so the topic is decoded again once instead of once per cap.
    """
    largest_cap_df = entries_df.groupBy("id").agg(
        F.max(struct("count", "cap")).cap.alias("crowd")
    )
    votes_df = entries_df.join(largest_cap_df, "id").groupBy("cap", "crowd").count()
    cap_to_cluster_df = checkpoint_df(
        votes_df.groupBy("cap").agg(
            F.max(struct("count", "crowd")).crowd.alias("crowd")
        )
    )
    return (
        entries_df.join(broadcast_if_small(cap_to_cluster_df), "cap")
        .select("id", "crowd")
        .distinct()
    )
