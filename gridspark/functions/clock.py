"""Column expressions for UTC timestamps and the market's local calendar.

They operate on epoch seconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    least,
    lit,
    pmod,
    regexp_extract,
    rpad,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from gridspark.functions.periods import MARKET_ZONE

HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * 1_000_000
DAY_SECONDS = 86400


def epoch_hour(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for ordering range window frames over hourly series."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def hour_start(ts: Column | str) -> Column:
    return timestamp_seconds(epoch_hour(ts) * HOUR_SECONDS)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + hours * HOUR_MICROS)


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return year(utc_day(ts))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def format_iso_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    second_of_day = pmod(unix_seconds(ts), DAY_SECONDS)
    time_parts = (
        floor(second_of_day / HOUR_SECONDS),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string("%sT%02d:%02d:%02dZ", utc_day(ts).cast("string"), *time_parts)


def local_day(ts: Column | str) -> Column:
    return utc_day(from_utc_timestamp(ts, MARKET_ZONE.key))


def local_hour(ts: Column | str) -> Column:
    """Return the local hour of day, 0 to 23. Hour 2 occurs twice when DST ends."""
    return pmod(epoch_hour(from_utc_timestamp(ts, MARKET_ZONE.key)), 24).cast("int")


def local_midnight(day: Column | str) -> Column:
    """Return the timestamp at which a local day starts."""
    return to_utc_timestamp(utc_midnight(day), MARKET_ZONE.key)


def local_day_hours(day: Column | str) -> Column:
    """Return the number of hours in a local day: 23, 24 or 25."""
    next_midnight = local_midnight(date_add(day, 1))
    return (epoch_hour(next_midnight) - epoch_hour(local_midnight(day))).cast("int")


def forecastable_hours(day: Column | str) -> Column:
    """Return the number of hours in a complete forecast for a local day.

    The last hour of a 25-hour day cannot be forecast because its 24-hour lag falls within the same day.
    """
    return least(local_day_hours(day), lit(24))


def parse_feed_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM[:SS]`` as UTC, returning null for invalid input.

    The feeds always publish UTC, so a trailing ``Z`` or offset is treated as a labelling error and ignored.
    """
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?)(?:Z|[+-]\d\d:\d\d)?\z"
    with_seconds = rpad(regexp_extract(text, pattern, 1), 19, ":00")
    return concat(with_seconds, lit("Z")).try_cast("timestamp")
