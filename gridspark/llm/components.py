"""Connected components, both over an edge DataFrame in Spark and over a single task's edges in NumPy."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from gridspark.llm.frames import checkpoint_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id``, the smallest reachable id, for a two-column edge list.

    The root (smallest id) of each component gets no row. In each iteration a node's smallest neighbour is
    its parent; the edge to the parent is redirected to the grandparent, and every other edge moves to the
    parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows and long paths halve. Both
    joins read plain shuffles, so adaptive query execution can split the skewed root of a giant component.
    """
    current_df = _canonicalize_edges(
        edges_df, *map(col, edges_df.columns), moved=lit(True)
    )
    while not current_df.filter("moved").isEmpty():
        parents_df = checkpoint_df(current_df.groupBy("high").agg(F.min("low")))
        with_parents_df = current_df.join(parents_df.toDF("high", "above_high"), "high")
        with_parents_df = with_parents_df.join(
            parents_df.toDF("low", "above_low"), "low", "left"
        )
        is_parent_edge = col("low") == col("above_high")
        current_df = _canonicalize_edges(
            with_parents_df,
            when(is_parent_edge, col("high")).otherwise(col("above_high")),
            coalesce("above_low", "low"),
            moved=~is_parent_edge | col("above_low").isNotNull(),
        )
    return current_df.select(col("high").alias("id"), col("low").alias("component_id"))


def label_components(members: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, the smallest reachable ``name``, for each member that has an edge.

    ``members`` has one row per ``id``. Names only need to be sortable; sharing a name does not connect two members.
    """
    non_roots_df = connected_components(edges_df)
    components_df = non_roots_df.union(
        non_roots_df.select("component_id")
        .distinct()
        .select("component_id", "component_id")
    )
    labels_df = (
        components_df.join(members, "id")
        .groupBy("component_id")
        .agg(F.min("name").alias("component"))
    )
    return components_df.join(checkpoint_df(labels_df), "component_id").select(
        "id", "component"
    )


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    grouped_edges = df.filter(src != dst).groupBy(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return checkpoint_df(grouped_edges.agg(bool_or(moved).alias("moved")))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a copy of the union-find array ``roots`` and return each node's smallest connected index."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
