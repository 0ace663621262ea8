"""Price arithmetic and comparisons that do not depend on floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, rint, stddev_pop, try_divide, when

KWH_PER_MWH = 1000
VAT_FACTOR = 1.25
UNCHANGED_THRESHOLD_PCT = 0.5


def consumer_price(spot_price_col: str = "spot_price_dkk_mwh") -> Column:
    """Convert a spot price in DKK/MWh to DKK/kWh including VAT, preserving sign and nulls."""
    return col(spot_price_col) / KWH_PER_MWH * VAT_FACTOR


def round_for_comparison(value: Column | str) -> Column:
    """Round to 9 decimal places.

    Sums of doubles differ in their least significant bits between runs. All thresholds and rankings use
    rounded values, so ties and exact zeros are deterministic regardless of partitioning.
    """
    return rint((col(value) if isinstance(value, str) else value) * 1e9) / 1e9


def abs_error(forecast_col: str, actual_col: str = "actual") -> Column:
    return F.abs(col(forecast_col) - col(actual_col))


def percent_change(current_col: str, previous_col: str) -> Column:
    """Return the percent change relative to the absolute previous value, so an increase is always positive."""
    denominator = when(round_for_comparison(previous_col) != 0, F.abs(previous_col))
    return (col(current_col) - col(previous_col)) / denominator * 100


def change_direction(percent_col: str) -> Column:
    return (
        when(
            round_for_comparison(F.abs(percent_col)) < UNCHANGED_THRESHOLD_PCT,
            "unchanged",
        )
        .when(col(percent_col) > 0, "up")
        .when(col(percent_col) < 0, "down")
    )


def has_multiple_values(value_col: str) -> Column:
    """Return an aggregate that checks whether the group has at least two distinct values."""
    return round_for_comparison(F.max(value_col) - F.min(value_col)) > 0


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for Pearson's r over rows without nulls; it is null if either column is constant."""
    stddev_product = when(
        has_multiple_values(x) & has_multiple_values(y), stddev_pop(x) * stddev_pop(y)
    )
    return try_divide(covar_pop(x, y), stddev_product)
