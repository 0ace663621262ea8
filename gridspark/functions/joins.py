"""Joins between large tables and zone or site lookup tables, where the join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Lookup rows are narrow, so this many total a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str | list[str], how: str
) -> DataFrame:
    """Run an inner, left or semi join on ``join_key`` without sending all rows of a hot key to one task.

    The lookup table is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise a sort-merge join is
    used, in which adaptive query execution splits skewed partitions and replicates only the matching lookup partitions.
    """
    can_broadcast = lookup_df.select().offset(MAX_BROADCAST_ROWS).isEmpty()
    return df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df.hint("merge"),
        join_key,
        how,
    )
