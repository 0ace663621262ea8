"""Find matches within buckets of any size, with bounded task sizes and without materialising pairs.

Each bucket is split into tiles, and each pair of its tiles is compared in one group. A group emits one row
per matched member, not per match, so the output for a million near-duplicates scales with the number of tiles.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridspark.llm.batches import bounded_ranges
from gridspark.llm.components import merge_roots
from gridspark.llm.frames import checkpoint_df

BLOCK_ROWS = 64

# Takes two arrays of member indices and returns a boolean matrix marking the pairs that match.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_within_buckets(
    entries: DataFrame,
    members: DataFrame,
    comparison: Callable[[pa.StructArray], Comparison],
    tile_rows: int,
) -> DataFrame:
    """Compare the members that share a bucket.

    ``entries`` has ``bucket`` and ``id``, and ``members`` has one row per ``id`` with its number of ``copies``.
    ``comparison`` receives the members of one or more groups, with the columns of both inputs. The result has
    ``id``, the ``root`` of its connected component in a group, and its ``partners`` count there, including copies.
    """
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    tile_counts = checkpoint_df(
        bucket_sizes.select("bucket", ceil(col("count") / tile_rows).alias("tiles"))
    )
    # Most entries are in singleton buckets, so drop them before joining the wide member columns.
    tiled = (
        entries.join(tile_counts, "bucket")
        .join(members, "id")
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    )
    payload_columns = [
        name
        for name in tiled.columns
        if name not in ("bucket", "tiles", "tile", "other")
    ]
    member = struct(*payload_columns, (col("tile") > col("other")).alias("upper"))
    groups = tiled.groupBy(
        "bucket",
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    ).agg(collect_list(member).alias("members"))
    return groups.select(
        "members", (col("low") == col("high")).alias("one_tile")
    ).mapInArrow(partial(_link_groups, comparison), "id long, root long, partners long")


def _link_groups(
    comparison: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare as many groups at once as fit in a block, since most have only two or three members."""
    for batch in batches:
        results = []
        for same_tile in (True, False):
            groups = batch["members"].filter(np.asarray(batch["one_tile"]) == same_tile)
            sizes = groups.value_lengths().to_numpy()
            for rows in bounded_ranges(sizes, BLOCK_ROWS, BLOCK_ROWS):
                members = groups[rows].flatten()
                group_ids = np.repeat(np.arange(rows.start, rows.stop), sizes[rows])
                results.append(
                    _link_members(members, group_ids, same_tile, comparison(members))
                )
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), names=["id", "root", "partners"]
            )


def _link_members(
    members: pa.StructArray, group_ids: np.ndarray, same_tile: bool, compare: Comparison
) -> np.ndarray:
    ids = members.field("id").to_numpy()
    copies = members.field("copies").to_numpy()
    is_upper = members.field("upper").to_numpy(zero_copy_only=False)
    lower = np.flatnonzero(~is_upper)
    upper = np.flatnonzero(is_upper)
    roots = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    for start in range(0, len(lower), BLOCK_ROWS):
        left = lower[start : start + BLOCK_ROWS]
        right = lower[start:] if same_tile else upper
        matches = compare(left, right) & (group_ids[left, None] == group_ids[right])
        if same_tile:
            matches &= left[:, None] < right
        match_counts[left] += matches @ copies[right]
        match_counts[right] += copies[left] @ matches
        rows, columns = np.nonzero(matches)
        roots = merge_roots(roots, left[rows], right[columns])
    return np.stack([ids, ids[roots], match_counts])[:, match_counts > 0]
