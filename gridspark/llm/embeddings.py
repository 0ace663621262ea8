"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is list-decoded to the filters of a random product code whose caps contain it (see
``caps``). Vectors that share a label and a filter are candidate pairs, verified by exact cosine similarity.
A pair that shares several filters counts only in the first, so links are counted without being materialized.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from gridspark.llm.caps import CapFilters, to_scaled_matrix, assign_caps
from gridspark.llm.components import label_components
from gridspark.llm.frames import broadcast_if_small, checkpoint_df
from gridspark.llm.tiles import Comparison, link_within_buckets


def find_near_duplicates(
    vectors_df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    *,
    min_cosine: float = 0.98,
    recall: float = 0.99,
    levels: int = 3,
    sample_rows: int = 512,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Rows are linked if their labels are equal and their cosine similarity is at least ``min_cosine``; without a
    ``label`` column any rows may be linked. There are no false positives, and identical vectors are always
    linked. Each label's code is tuned on about ``sample_rows`` of its vectors to reach ``recall`` for pairs at
    the threshold, and higher recall for closer pairs. Oversized caps are decoded again, for up to ``levels``
    passes in total. Each component is identified by its smallest id, which is the one kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a
    null or non-finite value. Vectors of different lengths are never linked. Duplicate rows are preserved and
    linked to each other, and different vectors with the same id are linked independently. Other columns are
    ignored, and an empty input returns no rows.
    """
    input_df = vectors_df.select(
        col(id_column).cast("long").alias("row_id"),
        (col(label) if label else lit(0)).alias("label"),
        col(vector).alias("vector"),
    )
    valid_df = input_df.filter(_is_valid_vector())
    invalid_df = input_df.filter(~_is_valid_vector())
    distinct_df = valid_df.groupBy("label", "vector").agg(
        F.min("row_id").alias("name"), count("*").alias("copies")
    )
    # The generated ids are only read from the checkpoint, so a task retry cannot change them.
    members_df = checkpoint_df(
        distinct_df.withColumn("id", monotonically_increasing_id())
    )

    clusters_df = members_df.select(
        "id", "vector", xxhash64("label", size("vector")).alias("crowd")
    )
    candidates_df = checkpoint_df(
        members_df.join(
            _find_shared_filters(
                CapFilters(min_cosine, recall, levels, sample_rows), clusters_df
            ),
            "id",
        )
    )
    entries_df = candidates_df.withColumn("filter", explode("filters")).select(
        "id",
        "filter",
        struct("label", size("vector").alias("length"), "filter").alias("bucket"),
    )
    make_comparison = partial(_compare_new_pairs, min_cosine)
    links_df = checkpoint_df(
        link_within_buckets(
            entries_df, candidates_df.drop("label", "name"), make_comparison, tile_rows
        )
    )
    link_counts_df = links_df.groupBy("id").agg(F.sum("partners").alias("partners"))
    components_df = link_counts_df.join(
        label_components(members_df, links_df.select("id", "root")), "id"
    )

    vector_stats_df = members_df.join(components_df, "id", "left").select(
        "label",
        "vector",
        (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
        coalesce("component", "name").alias("component_id"),
    )
    assigned_df = valid_df.join(
        vector_stats_df.filter("n_links > 0"), ["label", "vector"], "left"
    )
    component_id = coalesce("component_id", "row_id")
    return assigned_df.unionByName(invalid_df, allowMissingColumns=True).select(
        col("row_id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    has_id_and_label = col("row_id").isNotNull() & col("label").isNotNull()
    return coalesce(
        has_id_and_label & is_finite & exists("vector", lambda x: x != 0), lit(False)
    )


def _find_shared_filters(filters: CapFilters, clusters_df: DataFrame) -> DataFrame:
    """Return the ``filters`` each ``id`` shares with another vector, omitting ids that share none."""
    entries_df = assign_caps(clusters_df, filters)
    shared_caps_df = checkpoint_df(
        entries_df.groupBy("cap").count().filter("count > 1").select("cap")
    )
    return (
        entries_df.join(broadcast_if_small(shared_caps_df), "cap")
        .groupBy("id")
        .agg(collect_set("cap").alias("filters"))
    )


def _compare_new_pairs(min_cosine: float, members: pa.StructArray) -> Comparison:
    """Build a comparison that links similar members of one filter, excluding pairs that share an earlier filter."""
    matrix = to_scaled_matrix(members.field("vector"))
    norms = np.linalg.norm(matrix, axis=1)
    filter_lists = members.field("filters")
    filters = filter_lists.flatten().to_numpy()
    member_indices = np.repeat(
        np.arange(len(members)), filter_lists.value_lengths().to_numpy()
    )
    is_earlier = filters < members.field("filter").to_numpy()[member_indices]
    member_indices = member_indices[is_earlier]
    earlier_filters, filter_indices = np.unique(
        filters[is_earlier], return_inverse=True
    )

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        is_left_match = np.zeros(len(members), bool)
        is_filter_used = np.zeros(len(earlier_filters), bool)
        is_left_match[left[is_similar.any(axis=1)]] = True
        is_filter_used[filter_indices[is_left_match[member_indices]]] = True
        membership = np.zeros((len(members), is_filter_used.sum()), np.float32)
        entry_mask = is_filter_used[filter_indices]
        membership[
            member_indices[entry_mask],
            np.cumsum(is_filter_used)[filter_indices[entry_mask]] - 1,
        ] = 1
        return is_similar & (membership[left] @ membership[right].T == 0)

    return compare
