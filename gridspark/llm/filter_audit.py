"""Audit the overlap between quality filters and how filter order affects per-filter removal counts.

All filters are evaluated once per document. The audit only needs the document count for each
combination of failures, so every permutation is computed from a few aggregates per ``part``.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from gridspark.llm.batches import sanitize_text
from gridspark.llm.frames import checkpoint_df, salted_left_join
from gridspark.llm.term_matrix import SHARD_BYTES, TermMatrix

# A: too short, B: too repetitive, C: too much uppercase, D: contains symbols, E: exact duplicate.
FILTERS = ("A", "B", "C", "D", "E")
# Output grows factorially: seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7


def evaluate_filters(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
    *,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbols: str = "[#$%&*|]",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's id, ``part`` and a failure flag for each of ``FILTERS``, evaluated on the full text.

    A and B use the document-term matrix: the row sum is the word count and the number of nonzeros is the
    distinct word count. C checks the fraction of code points in A-Z, and D matches the ``symbols`` regex.
    E flags a text whose SHA-256 digest also appears under a smaller id anywhere in the table.

    Null texts and parts are treated as ``""``. Repeated rows with the same id are all returned and do not
    count as duplicates of each other. Rows with a null id are excluded from duplicate detection. Other
    columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    prepared_df = docs.select(
        col(id_column).alias("id"),
        coalesce(col(part_column).cast("string"), lit("")).alias("part"),
        sanitize_text(text_column).alias("text"),
    ).withColumns(
        {
            "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
            > max_capital_percent * length(text).cast("long"),
            "D": text.rlike(symbols),
            "digest": unhex(sha2(text, 256)),
        }
    )
    word_count = col("words")
    distinct_count = col("distinct_words")
    word_counts_df = TermMatrix.of(prepared_df, shard_bytes=shard_bytes).row_totals()
    is_short = word_count < min_words
    is_repetitive = 100 * distinct_count < min_distinct_percent * word_count
    flags_df = checkpoint_df(
        word_counts_df.select("row.*", is_short.alias("A"), is_repetitive.alias("B"))
    )

    id_ranges_df = flags_df.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    joined_df = salted_left_join(
        flags_df, id_ranges_df.filter("original < last").drop("last"), "digest"
    )
    is_duplicate = coalesce(col("original") < col("id"), lit(False))
    return joined_df.withColumn("E", is_duplicate).select(
        col("id").alias(id_column), "part", *FILTERS
    )


def with_label_flags(
    df: DataFrame,
    labels: DataFrame,
    marks: dict[str, Column],
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a flag per ``marks`` entry: true if any of the row's labels meets its condition, false otherwise."""
    flags_df = labels.groupBy(id_column).agg(
        *(bool_or(condition).alias(name) for name, condition in marks.items())
    )
    return salted_left_join(checkpoint_df(df.drop(*marks)), flags_df, id_column).fillna(
        False, list(marks)
    )


def audit_filter_orders(
    flags_df: DataFrame, filters: Sequence[str] = FILTERS, marks: Sequence[str] = ()
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``flags_df`` has one row per document, with its ``part`` and a boolean column for each name in
    ``filters`` and ``marks``. Nulls count as false, and empty input returns no rows. The metrics are:

    - ``kept``: documents remaining after the step.
    - ``removed``: documents removed by the step.
    - ``redundant``: documents that fail the step's filter but were removed earlier.
    - ``unique_fails``: documents that fail only the step's filter.
    - ``<mark>_lost``: removed documents that have the given flag set.
    - ``shapley``: the filter's removals summed over all permutations, which equals its Shapley value
      times the number of permutations.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"Audit from 1 to {MAX_FILTERS} filters.")
    failure_mask = reduce(
        Column.bitwiseOR,
        (when(col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)),
    )
    counts = array(count("*"), *map(count_if, marks))
    mask_counts_df = flags_df.groupBy("part", failure_mask.alias("pattern")).agg(
        counts.alias("counts")
    )
    # The collected list is bounded: each part has at most one entry per subset of filters.
    parts_df = mask_counts_df.groupBy("part").agg(
        collect_list(struct("pattern", "counts")).alias("patterns")
    )
    steps_df = parts_df.select("*", inline(_permutation_steps(filters)))

    def weighted_sum(weight_fn, count_index: int = 0) -> Column:
        terms = transform(
            "patterns",
            lambda entry: weight_fn(entry.pattern).cast("long")
            * entry.counts[count_index],
        )
        return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)

    def fails_any(mask: Column, filters_column: str) -> Column:
        return mask.bitwiseAND(col(filters_column)) != 0

    def is_removed(mask: Column) -> Column:
        return fails_any(mask, "current") & ~fails_any(mask, "earlier")

    def shapley_weight(mask: Column) -> Column:
        """Count the permutations in which the current filter removes a document, split evenly among those it fails."""
        return when(
            fails_any(mask, "current"), factorial(len(filters)) / bit_count(mask)
        ).otherwise(0)

    return steps_df.select(
        "part",
        "filter_order",
        "step",
        weighted_sum(
            lambda mask: ~fails_any(mask, "current") & ~fails_any(mask, "earlier")
        ).alias("kept"),
        weighted_sum(is_removed).alias("removed"),
        weighted_sum(
            lambda mask: fails_any(mask, "current") & fails_any(mask, "earlier")
        ).alias("redundant"),
        weighted_sum(lambda mask: mask == col("current")).alias("unique_fails"),
        *(
            weighted_sum(is_removed, 1 + i).alias(f"{mark}_lost")
            for i, mark in enumerate(marks)
        ),
        weighted_sum(shapley_weight).alias("shapley"),
    )


def _permutation_steps(filters: Sequence[str]) -> Column:
    """Build an array of all steps of all permutations, with bitmasks for the ``current`` and ``earlier`` filters."""
    separator = ">" if any(len(name) > 1 for name in filters) else ""
    steps = [
        {
            "filter_order": separator.join(filters[i] for i in order),
            "step": step + 1,
            "current": 1 << order[step],
            "earlier": sum(1 << i for i in order[:step]),
        }
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    schema = (
        "array<struct<filter_order: string, step: int, current: int, earlier: int>>"
    )
    return from_json(lit(json.dumps(steps)), schema)
