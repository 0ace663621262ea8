"""Run times, delivery days and half-open periods, computed on the driver before a query plan is built.

Bounds are passed to Spark as literals, which enables partition and Parquet row group pruning.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

MARKET_ZONE = ZoneInfo("Europe/Copenhagen")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the timestamp at which a UTC day starts."""
    return datetime.combine(day, time(), UTC)


def local_to_utc(day: date, local_time: time = time()) -> datetime:
    """Convert a date and time in the market's time zone to UTC."""
    return datetime.combine(day, local_time, MARKET_ZONE).astimezone(UTC)


def local_date(ts: datetime) -> date:
    return ts.astimezone(MARKET_ZONE).date()


def delivery_day(run_time: datetime) -> date:
    """Return the run's delivery day, which is the next local day."""
    return local_date(run_time) + DAY


def floor_to(ts: datetime, step: timedelta) -> datetime:
    return EPOCH + (ts - EPOCH) // step * step


def ceil_to(ts: datetime, step: timedelta) -> datetime:
    return EPOCH - (EPOCH - ts) // step * step


def utc_month_start(ts: datetime) -> date:
    """Return the first day of the timestamp's UTC month."""
    return ts.astimezone(UTC).date().replace(day=1)


def add_months(month: date, months: int) -> date:
    """Return the first day of the month ``months`` months after the given date's month."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from ``first`` through ``last``."""
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first, offset) for offset in range(num_months)]


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of_months(cls, first: date | None, last: date | None) -> "Period":
        """Return the period covering the UTC months from ``first`` through ``last``."""
        return cls(
            first and midnight(add_months(first, 0)),
            last and midnight(add_months(last, 1)),
        )

    @classmethod
    def of_dates(cls, first: date | None, last: date | None) -> "Period":
        """Return the UTC days from ``first`` through ``last``. On a date column, this matches exactly those dates."""
        return cls(first and midnight(first), last and midnight(last + DAY))

    @classmethod
    def of_local_days(cls, first: date | None, last: date | None) -> "Period":
        """Return the period covering the market's local days from ``first`` through ``last``."""
        return cls(first and local_to_utc(first), last and local_to_utc(last + DAY))

    @classmethod
    def trailing_days(cls, as_of: datetime, days: int) -> "Period":
        """Return the period starting ``days`` days before ``as_of``. It has no end, so it includes future dates."""
        return cls(as_of.astimezone(UTC) - days * DAY)

    @classmethod
    def trailing_months(cls, as_of: datetime, months: int) -> "Period":
        """Return the open-ended period starting ``months`` months before ``as_of``, clamped to that month's last day."""
        as_of = as_of.astimezone(UTC)
        month_end = add_months(as_of.date(), 1 - months) - DAY
        return cls(
            as_of.replace(
                month_end.year, month_end.month, min(as_of.day, month_end.day)
            )
        )

    @property
    def label(self) -> str:
        """The period formatted for use in a directory name."""
        bounds = (
            f"{bound:%Y%m%dT%H%M}" if bound else "any"
            for bound in (self.start, self.end)
        )
        return "-".join(bounds)

    def months(self) -> list[date]:
        """Return the first day of each UTC month that the period overlaps. The period must be bounded."""
        return month_range(
            utc_month_start(self.start),
            utc_month_start(self.end - timedelta.resolution),
        )

    def overlaps(self, other: "Period") -> bool:
        bound_pairs = [(self.end, other.start), (other.end, self.start)]
        return not any(end and start and end <= start for end, start in bound_pairs)

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Period":
        return Period(self.start and self.start - before, self.end and self.end + after)

    def bucket_starts(self, step: timedelta) -> "Period":
        """Return the period covering all UTC hour or day buckets that start within this one."""
        return Period(
            self.start and ceil_to(self.start, step),
            self.end and ceil_to(self.end, step),
        )


ALL_TIME = Period()


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge adjacent or overlapping bounded periods to keep filter predicates short."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda period: period.start):
        if merged and period.start <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return merged
