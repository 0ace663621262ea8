from datetime import date

import pytest

from gridspark.functions.periods import DAY, HOUR, local_to_utc
from gridspark.jobs import briefings as jobs
from gridspark.operators import messages
from gridspark.sources.tables import PRICE_AREAS, PRODUCTION_FORECASTS, SPOT_PRICES
from tests.support import append_file, collect_single_row, collect_rows, utc

SUNDAY = date(2025, 11, 16)
SHORT_DAY = date(2025, 3, 30)
LONG_DAY = date(2025, 10, 26)
LOADED_AT = utc("2025-11-15")
ZONE = ("Z", "west", "sea", "east")


def at_local_hour(hour, day=SUNDAY):
    """Return the UTC timestamp ``hour`` hours after local midnight on ``day``."""
    return local_to_utc(day) + hour * HOUR


def constant_hourly_values(value, overrides=None, hours=24):
    return dict.fromkeys(range(hours), value) | (overrides or {})


def make_price_rows(prices, day=SUNDAY, zone="Z"):
    """Build spot price rows from consumer prices keyed by hour."""
    return [
        (at_local_hour(hour, day), zone, price and price * 800.0, LOADED_AT)
        for hour, price in prices.items()
    ]


def test_predictions_and_warnings_are_excluded_from_public_outbox(
    spark, warehouse_with
):
    zone = "<Z&>"
    predictions = [
        (at_local_hour(hour), zone, "2025-11", price, LOADED_AT)
        for hour, price in constant_hourly_values(1, {3: 0.2}, 30).items()
    ]
    warehouse = warehouse_with(
        price_areas=[(zone, *ZONE[1:])],
        spot_prices=make_price_rows(constant_hourly_values(1), SUNDAY - DAY, zone),
        price_predictions=predictions,
    )
    jobs.queue_evening_messages(warehouse, None, SUNDAY)
    morning_message = collect_single_row(
        jobs.queue_morning_messages(warehouse, None, SUNDAY + DAY)
    )["message"]
    assert "prediction for &lt;Z&amp;&gt;" in morning_message
    assert "not official prices" in morning_message

    def read_output(name, *columns):
        reader = spark.read.option("recursiveFileLookup", True)
        return collect_rows(
            reader.parquet(f"{warehouse.root}/{name}"), "local_day", *columns
        )

    assert read_output(jobs.PUBLIC_OUTBOX, "kind") == [
        (SUNDAY - DAY, messages.EVENING_KIND)
    ]
    assert read_output(jobs.PRIVATE_OUTBOX, "kind") == [
        (SUNDAY, messages.MORNING_KIND),
        (SUNDAY, messages.NO_DATA_KIND),
    ]
    assert read_output(f"{jobs.INCOMPLETE_FORECASTS}.parquet", "hours") == [
        (SUNDAY + DAY, 6)
    ]


def test_rerun_overwrites_only_its_days_and_clears_no_data_alert(spark, warehouse_with):
    warehouse = warehouse_with(
        price_areas=[ZONE],
        spot_prices=make_price_rows(constant_hourly_values(1), SUNDAY - DAY),
    )

    def read_days(name):
        stored_df = spark.read.parquet(f"{warehouse.root}/{name}.parquet")
        return [day for (day,) in collect_rows(stored_df, "local_day")]

    jobs.build_evening_briefings(warehouse, at_local_hour(-2))
    assert (read_days(jobs.EVENING_BRIEFINGS), read_days(jobs.NO_DATA_ALERTS)) == (
        [SUNDAY - DAY],
        [SUNDAY],
    )
    append_file(
        warehouse.snapshot, SPOT_PRICES, make_price_rows(constant_hourly_values(2))
    )
    jobs.build_evening_briefings(warehouse, at_local_hour(-1), first_day=SUNDAY)
    assert (read_days(jobs.EVENING_BRIEFINGS), read_days(jobs.NO_DATA_ALERTS)) == (
        [SUNDAY - DAY, SUNDAY],
        [],
    )
