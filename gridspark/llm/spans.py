"""Locating and replacing spans of text with built-in expressions, inside each row.

Positions are code points, counted from zero, with the end exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    concat,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from gridspark.llm.frames import let

CONTEXT_CHARS = 40
SCAN_BLOCK_SIZE = 128
# Keeps a decoder from taking a piece's own first character for a byte order mark.
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def scan(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as ``found``, and the ``gaps`` around them; null if none."""

    def with_gaps(found: Column) -> Column:
        return when(
            size(found) > 0,
            struct(found.alias("found"), split(text, pattern).alias("gaps")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def locate_matches(scanned: Column) -> Column:
    """A scan's matches with their ``value``, ``start``, ``end``, and the text ``before`` and ``after``.

    Positions come from the lengths of the matches and gaps, so the text is read twice however many
    matches it has. The context ends at the neighbouring matches.
    """
    found, gaps = scanned.found, scanned.gaps
    strides = transform(found, lambda value, at: length(gaps[at]) + length(value))
    return transform(
        prefix_scan(strides, lambda total, stride: total + stride),
        lambda end, at: struct(
            found[at].alias("value"),
            (end - length(found[at])).alias("start"),
            end.alias("end"),
            right(gaps[at], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[at + 1], lit(CONTEXT_CHARS)).alias("after"),
        ),
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of non-negative integers.

    Appending to an array copies it, which is quadratic; this merges whole blocks and then the rest.
    """

    def fold(array: Column, first: Column, last: Column) -> Column:
        return aggregate(
            sequence(first, last), lit(0), lambda total, at: merge(total, array[at])
        )

    def prefixes(array: Column, blocks: Column) -> Column:
        def up_to(at: Column) -> Column:
            return merge(
                fold(blocks, lit(0), (at / SCAN_BLOCK_SIZE).cast("int")),
                fold(array, at - at % SCAN_BLOCK_SIZE, at),
            )

        return transform(array, lambda _, at: up_to(at))

    def in_blocks(array: Column) -> Column:
        ends = sequence(lit(0), size(array), lit(SCAN_BLOCK_SIZE))
        blocks = transform(
            ends,
            lambda end: when(
                end > 0, fold(array, end - SCAN_BLOCK_SIZE, end - 1)
            ).otherwise(0),
        )
        return let(blocks, lambda totals: prefixes(array, totals))

    return let(values, in_blocks)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with spans replaced. Spans that overlap become one, named by the first and longest."""
    ordered = sort_array(
        transform(
            spans,
            lambda span: struct(
                span.start, (-span.end).alias("reach"), span.alias("span")
            ),
        )
    ).span

    def rebuilt(wide: Column, found: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BYTE_ORDER_MARK), piece), "UTF-32")

        def up_to(span: Column, at: Column) -> Column:
            done = zeroifnull(get(covered, at - 1))
            return when(
                span.start >= done, concat(between(done, span.start), replacement(span))
            )

        rest = between(array_max(covered), (length(wide) / 4).cast("int"))
        return concat(array_join(transform(found, up_to), ""), rest)

    def with_cover(wide: Column, found: Column) -> Column:
        return let(
            prefix_scan(found.end, greatest),
            lambda covered: rebuilt(wide, found, covered),
        )

    # With four bytes to a code point, cutting out a piece does not have to count from the start.
    changed = let(
        encode(text, "UTF-32"),
        lambda wide: let(ordered, lambda found: with_cover(wide, found)),
    )
    return when(size(spans) > 0, changed).otherwise(text)
