"""Household consumption by municipality and heating category, computed from the two daily rollups."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    trunc,
    try_divide,
    try_element_at,
)

from gridspark.functions.numbers import round_for_comparison
from gridspark.functions.periods import Period, midnight, utc_month_start
from gridspark.operators.series import with_rank

KWH_PER_GWH = 1_000_000
MAP_KEY_WIDTH = 4
HEATING_HISTORY_START = date(2021, 1, 1)
# English labels for the feed's heating categories.
HEATING_LABELS = {
    "Elvarme eller varmepumpe": "Electric heating / heat pump",
    "Andet": "Other heating",
}


def completed_months(as_of: datetime, since: date | None = None) -> Period:
    """Return the period up to the current month, whose partial data would look like a drop in consumption."""
    return Period(since and midnight(since), midnight(utc_month_start(as_of)))


def municipality_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("municipality_code").agg(_total_gwh())


def per_resident(totals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the municipality name, consumption per resident and the zero-padded join key for map polygons."""
    code = col("municipality_code").cast("string")
    return totals.join(municipalities, "municipality_code", "left").select(
        "municipality_code",
        _municipality_name(),
        lpad(code, greatest(length(code), lit(MAP_KEY_WIDTH)), "0").alias("map_key"),
        "gwh",
        try_divide(col("gwh") * KWH_PER_GWH, "population").alias("kwh_per_resident"),
    )


def top_municipalities(
    totals: DataFrame, municipalities: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top municipalities by consumption. A per-partition top-N avoids a full sort."""
    consumption_desc = -round_for_comparison("gwh")
    top_df = (
        totals.filter(isnotnull("gwh"))
        .join(municipalities, "municipality_code", "left")
        .select("municipality_code", _municipality_name(), "gwh")
        .orderBy(consumption_desc, "municipality_code")
        .limit(limit)
    )
    return with_rank(top_df, consumption_desc)


def municipality_monthly(daily: DataFrame) -> DataFrame:
    return daily.groupBy("municipality_code", _month_start()).agg(_total_gwh())


def monthly_by_heating(daily: DataFrame) -> DataFrame:
    label_map = create_map(
        *[lit(text) for pair in HEATING_LABELS.items() for text in pair]
    )
    label = try_element_at(label_map, col("heating_category")).alias("heating_label")
    monthly = daily.groupBy(_month_start(), "heating_category").agg(_total_gwh())
    return monthly.select("month_start", "heating_category", label, "gwh")


def _total_gwh() -> Column:
    return (F.sum("consumption_kwh") / KWH_PER_GWH).alias("gwh")


def _month_start() -> Column:
    return trunc("day", "month").alias("month_start")


def _municipality_name() -> Column:
    return coalesce("municipality", col("municipality_code").cast("string")).alias(
        "municipality"
    )
