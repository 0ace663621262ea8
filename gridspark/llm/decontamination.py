"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are split into token windows, both verbatim and as templates, and joined on the
window hash. Windows that place an item at the same offset in a document form an alignment.
A template alignment only counts if its slot substitutions are consistent: where the item repeats a
value, the document repeats one too, and distinct names stay distinct. This distinguishes a
re-parameterised question from text that is only superficially similar.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    max_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from gridspark.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    run_start_mask,
    iter_text_slices,
)
from gridspark.llm.frames import broadcast_if_small, checkpoint_df
from gridspark.llm.templates import LITERAL, NAME, NUMBER, Canonicaliser, Tokens

log = logging.getLogger(__name__)

# ``anchor`` is the hash of a window's first few tokens, and ``tokens`` is the token count of the whole text.
WINDOWS_SCHEMA = """id long, templated boolean, key long, anchor long, position long, length long, tokens long,
    slots array<struct<kind: int, value: long, parts: array<long>>>"""
# With fewer literal tokens, even a whole-item template would match too much ordinary text.
MIN_ITEM_LITERALS = 2
PREFILTER_BITS_PER_WINDOW = 4096
MAX_PREFILTER_BITS = 1 << 28


@dataclass(frozen=True)
class Sieve:
    """Bitmap prefilter (32 MB at most) of item window and anchor hashes. Drops nearly all document windows before the join."""

    shift: int
    words: np.ndarray

    @classmethod
    def of(cls, windows_df: DataFrame, num_windows: int) -> "Sieve":
        address_bits = (
            min(max(num_windows, 1) * PREFILTER_BITS_PER_WINDOW, MAX_PREFILTER_BITS) - 1
        ).bit_length()
        keys_df = windows_df.select(explode(array("key", "anchor")).alias("key"))
        bits_df = keys_df.select(
            shiftrightunsigned("key", 64 - address_bits).alias("bit")
        )
        words_df = bits_df.groupBy(expr("bit div 64")).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
        words = np.zeros((1 << address_bits) // 64, np.uint64)
        words[indices] = values.view(np.uint64)
        return cls(64 - address_bits, words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = keys >> self.shift
        return self.words[(bits >> 6).view(np.int64)] >> (bits & 63) & 1 == 1


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    *,
    window: int = 8,
    min_literals: int = 4,
    min_coverage: float = 0.5,
    min_passage: int = 13,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Return one row per matching document and benchmark item, with both integer ids.

    A document matches an item if consistent windows cover ``min_coverage`` of the item's tokens, or if one
    alignment has ``min_passage`` of them verbatim. ``coverage`` is the higher of the verbatim and template
    coverage, and ``reparameterised`` is true if the template scores higher and has different slot values.

    A window has ``window`` tokens and is extended until it contains ``min_literals`` non-slot tokens, up to the
    whole item. ``items_without_template`` lists the items that still have too few. An alignment is consistent
    if no names conflict and at least ``min_consistency`` of its distinct substitutions are conflict-free.

    Null texts, null ids and empty inputs produce no matches. Texts are not truncated, duplicate rows
    count once, and other columns are ignored.
    """
    item_windows_df = checkpoint_df(
        _build_benchmark_windows(benchmark_df, item_id, item_text, window, min_literals)
    )
    if num_untemplated := _find_untemplated_items(
        benchmark_df, item_id, item_windows_df
    ).count():
        log.warning(
            "%d benchmark items have no template; items_without_template lists them.",
            num_untemplated,
        )
    length_counts = dict(item_windows_df.groupBy("length").count().collect())
    generate_candidates = partial(
        _generate_candidate_windows,
        Sieve.of(item_windows_df, sum(length_counts.values())),
        min_literals,
        sorted(length_counts),
    )
    doc_windows_df = _select_id_and_text(docs_df, id_column, text).mapInArrow(
        generate_candidates, WINDOWS_SCHEMA
    )

    slot_pairs = zip_with(
        "item.slots",
        "doc.slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    hits_df = doc_windows_df.alias("doc").join(
        item_windows_df.alias("item"), ["templated", "key"]
    )
    alignments_df = hits_df.groupBy(
        col("doc.id").alias("doc"),
        col("item.id").alias("item"),
        "templated",
        "item.tokens",
        (col("doc.position") - col("item.position")).alias("offset"),
    ).agg(
        _collect_distinct(
            expr("sequence(item.position, item.position + item.length - 1)")
        ).alias("covered"),
        _collect_distinct(slot_pairs).alias("slots"),
    )
    conflicts = _conflicting_slots(col("slots"))
    meets_consistency = size("slots") - size(conflicts) >= min_consistency * size(
        "slots"
    )
    consistent_df = alignments_df.filter(
        meets_consistency & ~array_contains(conflicts.old.kind, NAME)
    )
    scores_df = consistent_df.groupBy("doc", "item", "templated", "tokens").agg(
        (size(_collect_distinct(col("covered"))) / col("tokens")).alias("coverage"),
        F.max(size("covered")).alias("passage"),
        bool_or(exists("slots", lambda slot: ~_values_match(slot.old, slot.new))).alias(
            "reparameterised"
        ),
    )
    has_verbatim_passage = ~col("templated") & (col("passage") >= min_passage)
    return (
        scores_df.filter((col("coverage") >= min_coverage) | has_verbatim_passage)
        .groupBy(col("doc").alias(id_column), col("item").alias("item_id"))
        .agg(
            F.max("coverage").alias("coverage"),
            max_by("reparameterised", struct("coverage", ~col("templated"))).alias(
                "reparameterised"
            ),
        )
    )


def items_without_template(
    benchmark_df: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    *,
    window: int = 8,
    min_literals: int = 4,
) -> DataFrame:
    """Return each ``item_id`` whose variants cannot be detected, with ``quotable`` true if verbatim copies still can."""
    return _find_untemplated_items(
        benchmark_df,
        item_id,
        _build_benchmark_windows(
            benchmark_df, item_id, item_text, window, min_literals
        ),
    )


def flag_contamination(
    docs_df: DataFrame, matches_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return each document's id, a ``contaminated`` flag and a summary of its ``find_benchmark_matches`` rows.

    The summary has the sorted ``item_ids``, the maximum ``coverage`` and whether any match was
    ``reparameterised``. Uncontaminated rows get an empty array, 0 and false.
    """
    summary_df = matches_df.groupBy(id_column).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs_df.select(id_column)
        .join(summary_df, id_column, "left")
        .select(
            id_column,
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("coverage").alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_matched_documents(
    docs_df: DataFrame, matches_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents with no match. If few documents match, their ids are broadcast and no text is shuffled."""
    return docs_df.join(
        broadcast_if_small(checkpoint_df(matches_df.select(id_column).distinct())),
        id_column,
        "anti",
    )


def _values_match(left: Column, right: Column) -> Column:
    """Check if slot values match. Names match if one has all words of the other, so "Suppose Sue" and "Sue Lee" match "Sue"."""
    num_shared = size(array_intersect(left.parts, right.parts))
    return (left.value == right.value) | (left.kind == NAME) & (
        num_shared == least(size(left.parts), size(right.parts))
    )


def _values_conflict(left: Column, right: Column) -> Column:
    """Check if slot values definitely differ. Names or units that share a part are ambiguous and do not conflict."""
    return (left.value != right.value) & (
        (left.kind == NUMBER) | ~arrays_overlap(left.parts, right.parts)
    )


def _conflicting_slots(slots: Column) -> Column:
    """Return the substitutions that contradict one sorting before them. Numbers or units may become equal; names may not."""

    def contradicts(slot: Column, other: Column) -> Column:
        one_to_many = _values_match(slot.old, other.old) & _values_conflict(
            slot.new, other.new
        )
        many_to_one = (
            (slot.old.kind == NAME)
            & _values_conflict(slot.old, other.old)
            & _values_match(slot.new, other.new)
        )
        return (
            (slot.old.kind == other.old.kind)
            & (other < slot)
            & (one_to_many | many_to_one)
        )

    return F.filter(
        slots, lambda slot: exists(slots, lambda other: contradicts(slot, other))
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame,
    item_id: str,
    item_text: str,
    window: int,
    min_literals: int,
) -> DataFrame:
    return _select_id_and_text(benchmark_df, item_id, item_text).mapInArrow(
        partial(_generate_item_windows, window, min_literals), WINDOWS_SCHEMA
    )


def _find_untemplated_items(
    benchmark_df: DataFrame, item_id: str, windows_df: DataFrame
) -> DataFrame:
    template_flags_df = windows_df.groupBy(col("id").alias("item_id")).agg(
        bool_or("templated").alias("templated")
    )
    items_df = (
        benchmark_df.select(col(item_id).cast("long").alias("item_id"))
        .distinct()
        .join(template_flags_df, "item_id", "left")
    )
    return items_df.filter("templated IS NOT TRUE").select(
        "item_id", isnotnull("templated").alias("quotable")
    )


def _select_id_and_text(df: DataFrame, id_column: str, text: str) -> DataFrame:
    return df.select(
        col(id_column).cast("long").alias("id"), sanitize_text(text).alias("text")
    ).dropna()


def _collect_distinct(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. In this module, their number is bounded by one item's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, bool, Tokens]]:
    canonicaliser = Canonicaliser()
    for batch in batches:
        ids = batch["id"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            slice_ids = ids[: len(texts)]
            ids = ids[len(texts) :]
            verbatim, template = canonicaliser.read(texts)
            yield slice_ids, False, verbatim
            yield slice_ids, True, template


def _generate_item_windows(
    window: int, min_literals: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield the shortest window with enough tokens and literals at each position. An item's last window extends to its end."""
    for ids, templated, tokens in _tokenise_batches(batches):
        row_offsets = tokens.edges(len(ids))
        starts = np.arange(len(tokens.row))
        literal_counts = lengths_to_offsets(tokens.kind == LITERAL)
        ends = np.maximum(
            starts + window,
            np.searchsorted(literal_counts, literal_counts[:-1] + min_literals),
        )
        item_ends = row_offsets[tokens.row + 1]
        meets_minimums = (item_ends - starts >= min_literals) & (
            literal_counts[item_ends] - literal_counts[:-1] >= MIN_ITEM_LITERALS
        )
        starts = starts[
            (ends <= item_ends) | meets_minimums & (starts == row_offsets[tokens.row])
        ]
        is_last = np.roll(run_start_mask(tokens.row[starts]), -1)
        ends = np.where(is_last, item_ends[starts], ends[starts])
        yield _build_window_batch(ids, templated, tokens, min_literals, starts, ends)


def _generate_candidate_windows(
    sieve: Sieve, anchor: int, lengths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield windows that pass the prefilter. Only the few positions whose anchor hash passes are tried at every length."""
    for ids, templated, tokens in _tokenise_batches(batches):
        hash_windows = tokens.hasher()
        num_anchors = max(len(tokens.row) - anchor + 1, 0)
        positions = np.flatnonzero(
            sieve.passes(
                hash_windows(slice(num_anchors), slice(anchor, anchor + num_anchors))
            )
        )
        remaining_tokens = tokens.edges(len(ids))[tokens.row[positions] + 1] - positions
        spans = []
        for length in lengths:
            starts = positions[remaining_tokens >= length]
            if len(
                starts := starts[sieve.passes(hash_windows(starts, starts + length))]
            ):
                spans.append([starts, starts + length])
        if spans:
            yield _build_window_batch(
                ids, templated, tokens, anchor, *np.concatenate(spans, axis=1)
            )


def _build_window_batch(
    ids: np.ndarray,
    templated: bool,
    tokens: Tokens,
    anchor: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    rows = tokens.row[starts]
    row_offsets = tokens.edges(len(ids))
    hash_windows = tokens.hasher()
    columns = {
        "id": ids[rows],
        "templated": np.full(len(rows), templated),
        "key": hash_windows(starts, ends).view(np.int64),
        "anchor": hash_windows(starts, starts + anchor).view(np.int64),
        "position": starts - row_offsets[rows],
        "length": ends - starts,
        "tokens": np.diff(row_offsets)[rows],
        "slots": tokens.slots(starts, ends),
    }
    return pa.record_batch(columns)
