"""SimHash near-duplicate detection using tables of Hamming distances to pivot fingerprints.

By the triangle inequality, if two fingerprints are within ``k`` bits, their distances to any pivot differ
by at most ``k``. A pair is pruned if any of its pivot distances differ by more, and only the remaining
candidates are compared bit by bit.

The pivot distances also provide the blocking keys. Some pivots form families whose members differ from a
base pivot only within one block of bits, so a row's distances to a family, minus its distance to the
base, depend on that block alone. ``k`` differing bits affect at most ``k`` families. Near duplicates thus
match exactly on all the others, and Spark can group by those values with no false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from gridspark.llm.batches import map_texts
from gridspark.llm.components import label_components
from gridspark.llm.frames import (
    broadcast_if_small,
    checkpoint_df,
    salted_left_join,
    temp_column_name,
)
from gridspark.llm.tiles import Comparison, link_within_buckets

BITS = 64
HASH_SEED = 42
# Enough pivots to distinguish nearly all values of a block, which ``choose_agreeing_families`` relies on.
FAMILY_PIVOTS = 14
FREE_PIVOTS = 25
MAX_COLLISIONS_PER_CELL = 2
TILE_ROWS = 4096


@dataclass(frozen=True)
class Pivots:
    """Pivot fingerprints, in order: the base pivot, one family per block, then uniformly random pivots."""

    values: np.ndarray
    families: int
    max_distance: int

    @classmethod
    def draw(cls, max_distance: int, agreeing_families: int) -> "Pivots":
        families = max_distance + agreeing_families
        if max_distance < 0 or agreeing_families < 1 or families > BITS:
            raise ValueError(
                f"{BITS} bits cannot hold {max_distance} + {agreeing_families} blocks."
            )
        rng = np.random.default_rng(HASH_SEED)
        base = rng.integers(1 << BITS, size=1, dtype=np.uint64)
        # Interleave the blocks so that a run of low-entropy bits cannot fill an entire block.
        blocks = [
            sum(1 << bit for bit in range(first_bit, BITS, families))
            for first_bit in range(families)
        ]
        masks = np.repeat(np.array(blocks, np.uint64), FAMILY_PIVOTS)
        family_pivots = base ^ (
            rng.integers(1 << BITS, size=len(masks), dtype=np.uint64) & masks
        )
        free_pivots = rng.integers(1 << BITS, size=FREE_PIVOTS, dtype=np.uint64)
        return cls(
            np.concatenate([base, family_pivots, free_pivots]), families, max_distance
        )

    def cells(self, members: DataFrame) -> DataFrame:
        """Return one (``id``, ``bucket``) row per member for each combination of families that near duplicates may match on."""
        pivots = self.values[:-FREE_PIVOTS].view(np.int64).tolist()
        base_distance, *family_distances = (
            bit_count(col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots
        )
        family_hashes = {
            f"family_{family}": xxhash64(
                lit(family), *(family_distances[i] - base_distance for i in indices)
            )
            for family, indices in enumerate(
                np.arange(len(family_distances)).reshape(self.families, -1)
            )
        }
        blocking_keys = combinations(family_hashes, self.families - self.max_distance)
        buckets = array(*(xxhash64(*key_columns) for key_columns in blocking_keys))
        return members.withColumns(family_hashes).select(
            "id", explode(buckets).alias("bucket")
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
        return np.bitwise_count(self.values[:, None] ^ fingerprints).view(np.int8)

    def comparison(self, members: pa.StructArray) -> Comparison:
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        pivot_distances = self.table(fingerprints)

        def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diffs = (
                pivot_distances.take(left, axis=1)[:, :, None]
                - pivot_distances.take(right, axis=1)[:, None, :]
            )
            is_match = np.abs(diffs, out=diffs).max(axis=0) <= self.max_distance
            rows, columns = np.nonzero(is_match)
            hamming_distances = np.bitwise_count(
                fingerprints[left[rows]] ^ fingerprints[right[columns]]
            )
            is_match[rows, columns] = hamming_distances <= self.max_distance
            return is_match

        return compare


def choose_agreeing_families(num_fingerprints: int, max_distance: int) -> int:
    """Return how many families must match to limit each fingerprint to a few chance collisions per bucket.

    With ``max_distance=3``, two families give each fingerprint 10 buckets with 25-bit keys, three give
    20 with 32-bit keys, and four give 35 with 36-bit keys.
    """
    agreeing_families = 2
    while num_fingerprints > MAX_COLLISIONS_PER_CELL * 2 ** (
        BITS * agreeing_families // (agreeing_families + max_distance)
    ):
        agreeing_families += 1
    return agreeing_families


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more
    than half the shingles, including duplicates. A text shorter than ``shingle_words`` words is a single
    shingle, and a text that is null or contains no words has a fingerprint of zero.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    agreeing_families: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, with no false negatives.

    Fingerprints match at a Hamming distance of ``max_distance`` or less, and each connected component is
    labeled with its smallest id. Null texts and texts with no words are matched like any others, and
    duplicate rows are preserved. A row with a null id adds no edges: it gets the component of an identical
    fingerprint, or null if there is none. Sharing an id does not make two texts match. Other columns are
    ignored, and empty input returns no rows.

    ``agreeing_families`` and ``tile_rows`` only affect performance. By default, ``agreeing_families`` is
    chosen from the corpus size.
    """
    fingerprints_df = _fingerprint_rows(docs, id_column, text, shingle_words)
    clusters_df = _cluster_fingerprints(
        fingerprints_df, max_distance, agreeing_families, tile_rows
    )
    return fingerprints_df.join(clusters_df.drop("name"), "fingerprint", "left").select(
        col("name.id").alias(id_column),
        "fingerprint",
        col("component.id").alias("component_id"),
    )


def find_rows_to_drop(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    agreeing_families: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the rows to drop so that exactly one row remains in each ``near_duplicates`` component.

    Each record has an ``id``, a text ``digest``, the number of such ``rows`` to drop, the ``kept_id`` retained
    in their place, and ``repeats``, which is true if they have the same id and digest as the retained row.
    The smallest id is kept, with ties broken by digest. Null texts and texts with no words form one
    component. Rows with a null id are always dropped. Empty input returns no rows.
    """
    fingerprints_df = _fingerprint_rows(docs, id_column, text, shingle_words)
    clusters_df = _cluster_fingerprints(
        fingerprints_df, max_distance, agreeing_families, tile_rows
    )
    key_counts = (
        salted_left_join(fingerprints_df, clusters_df.drop("name"), "fingerprint")
        .groupBy("name", "component")
        .count()
    )
    is_kept_key = col("name").eqNullSafe(col("component"))
    rows_to_drop = key_counts.select(
        "name.*", col("count") - is_kept_key.cast("long"), "component.id", is_kept_key
    )
    return checkpoint_df(
        rows_to_drop.toDF("id", "digest", "rows", "kept_id", "repeats").filter(
            "rows > 0"
        )
    )


def drop_listed_rows(
    docs: DataFrame,
    rows_to_drop: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove ``rows_to_drop``, keeping all columns. If the list can be broadcast, only exact duplicates are shuffled."""
    join_keys = {
        temp_column_name(): _row_key(id_column, text)[field]
        for field in ("id", "digest")
    }
    keyed_df = docs.filter(isnotnull(id_column)).withColumns(join_keys)

    def select_join_keys(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select("id", "digest").toDF(*join_keys))

    deduplicated_df = keyed_df.join(
        select_join_keys(rows_to_drop), [*join_keys], "anti"
    )
    if not (exact_duplicates := rows_to_drop.filter("repeats")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            keyed_df.join(
                select_join_keys(exact_duplicates), [*join_keys], "semi"
            ).dropDuplicates([*join_keys])
        )
    return deduplicated_df.drop(*join_keys)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", **kwargs
) -> DataFrame:
    """Remove near-duplicate rows. Extra keyword arguments are passed to ``find_rows_to_drop``."""
    return drop_listed_rows(
        docs, find_rows_to_drop(docs, id_column, text, **kwargs), id_column, text
    )


def _row_key(id_column: str, text: str) -> Column:
    """Return a composite (id, text digest) key that distinguishes rows with duplicate ids. It sorts by id first."""
    return struct(
        col(id_column).cast("long").alias("id"),
        xxhash64(text, isnull(text)).alias("digest"),
    )


def _fingerprint_rows(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    fingerprints_df = docs.select(
        _row_key(id_column, text), simhash_fingerprint(text, shingle_words)
    )
    return checkpoint_df(fingerprints_df.toDF("name", "fingerprint"))


def _cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    agreeing_families: int | None,
    tile_rows: int,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``name``) and that of its ``component``."""
    grouped = fingerprints_df.filter(isnotnull("name.id")).groupBy("fingerprint")
    distinct_df = grouped.agg(F.min("name").alias("name"), count("*").alias("copies"))
    vertices = checkpoint_df(distinct_df.withColumn("id", col("fingerprint")))
    pivots = Pivots.draw(
        max_distance,
        agreeing_families or choose_agreeing_families(vertices.count(), max_distance),
    )
    edges = link_within_buckets(
        pivots.cells(vertices), vertices.drop("name"), pivots.comparison, tile_rows
    )
    clusters_df = vertices.join(
        label_components(vertices, edges.select("id", "root")), "id", "left"
    )
    # Checkpointing makes this side of a later join a plain shuffle, so Spark can split a skewed fingerprint.
    return checkpoint_df(
        clusters_df.select(
            "fingerprint", "name", coalesce("component", "name").alias("component")
        )
    )
