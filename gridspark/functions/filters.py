"""Filters that compare untransformed columns with literals to allow predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from gridspark.functions.periods import DAY, Period


def during(ts: str, *periods: Period) -> Column:
    """Check whether a timestamp column falls within any of the periods."""
    return _in_any_range(ts, [(period.start, period.end) for period in periods])


def day_starts_during(day: str, *periods: Period) -> Column:
    """Check whether the UTC day in a date column starts within any of the periods."""
    day_ranges = [period.bucket_starts(DAY) for period in periods]
    return _in_any_range(
        day, [(r.start and r.start.date(), r.end and r.end.date()) for r in day_ranges]
    )


def overlaps(start_col: str, end_col: str, *periods: Period) -> Column:
    """Check whether the half-open interval between two timestamp columns overlaps any of the periods."""
    return any_of(
        (col(end_col) > period.start if period.start else lit(True))
        & (col(start_col) < period.end if period.end else lit(True))
        for period in periods
    )


def any_of(conditions) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _in_any_range(col_name: str, ranges: list[tuple]) -> Column:
    return any_of(
        (col(col_name) >= low if low else lit(True))
        & (col(col_name) < high if high else lit(True))
        for low, high in ranges
    )
