"""Upserts of incoming rows into stored tables. Each is a single join on the table's full key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, struct, when

from gridspark.functions.filters import any_of
from gridspark.sources.tables import PRICE_PREDICTIONS, Table

INSERTED = "insert"
CHANGED = "update"
RESENT = "resend"


def upsert_records(stored: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Upsert deduplicated feed records into the stored rows; ``outcome`` holds each key's change type.

    An update overwrites a measure, even with null, unless the stored value comes from a newer record.
    The upsert is therefore idempotent and independent of how responses are ordered or batched. An
    imported key has all its measures overwritten and keeps its ``created_at``; for a key inserted by
    a feed, ``created_at`` is the time of the earliest fetch that contained it.
    """
    old, new = col("old"), col("new")
    origin_columns = {"origin": "origin"}
    for name in table.measures:
        origin_columns |= dict.fromkeys(
            (name, table.origin_of(name)), table.origin_of(name)
        )

    def merge_column(name: str) -> Column:
        new_origin = new[origin_columns[name]]
        old_origin = old[origin_columns[name]]
        is_same_or_newer = coalesce(new_origin >= old_origin, new_origin.isNotNull())
        return when(
            new.isNotNull() & (old.origin.isNull() | is_same_or_newer), new[name]
        ).otherwise(old[name])

    added_by_feed = old.isNull() | old.added_by_feed.eqNullSafe(True)
    created_at = least(old.created_at, when(added_by_feed, new.first_fetched_at))
    is_changed = any_of(
        ~old[name].eqNullSafe(merge_column(name)) for name in table.measures
    )
    outcome = (
        when(old.isNull(), INSERTED)
        .when(is_changed, CHANGED)
        .when(new.isNotNull(), RESENT)
    )
    return join_old_and_new(stored, updates, table.key, "full").select(
        *table.key,
        *[merge_column(name).alias(name) for name in origin_columns],
        created_at.alias("created_at"),
        added_by_feed.alias("added_by_feed"),
        outcome.alias("outcome"),
    )


def get_pending_changes(
    stored: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Return the updates that would insert or change a row, with ``old`` and ``new`` values as structs."""
    change_type = when(isnull("old"), INSERTED).when(_measures_differ(table), CHANGED)
    joined = join_old_and_new(stored, updates, table.key, "right")
    return joined.withColumn("change_type", change_type).filter(
        isnotnull("change_type")
    )


def merge_receipts(stored: DataFrame, receipts: DataFrame) -> DataFrame:
    """Upsert predictions. A model version that predicts an hour again keeps its original ``predicted_at``."""
    old, new = col("old"), col("new")
    return join_old_and_new(stored, receipts, PRICE_PREDICTIONS.key, "full").select(
        *PRICE_PREDICTIONS.key,
        when(new.isNull(), old.predicted_price)
        .otherwise(new.predicted_price)
        .alias("predicted_price"),
        coalesce(old.predicted_at, new.predicted_at).alias("predicted_at"),
    )


def join_old_and_new(
    old: DataFrame, new: DataFrame, join_keys: tuple[str, ...], how: str
) -> DataFrame:
    """Join on ``join_keys``, packing each side's other columns into a struct that is null if unmatched."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *join_keys,
            struct(*[c for c in df.columns if c not in join_keys]).alias(name),
        )

    return pack_values(old, "old").join(pack_values(new, "new"), list(join_keys), how)


def _measures_differ(table: Table) -> Column:
    old, new = col("old"), col("new")
    return any_of(~old[name].eqNullSafe(new[name]) for name in table.measures)
