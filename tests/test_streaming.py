from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from gridspark.jobs.rollups import build_rollups
from gridspark.operators.rollups import PRICES_DAILY
from gridspark.plans import streams, streams_sql
from gridspark.sources import tables
from tests.support import (
    append_file,
    collect_rows,
    utc,
)

LOADED_AT = utc("2025-11-15")
RESPONSES = tables.FEED_RESPONSES
PRICES = tables.SPOT_PRICES
RECEIPTS = tables.PRICE_PREDICTIONS
CO2 = tables.CO2_EMISSIONS
CONSUMPTION = tables.PRIVATE_CONSUMPTION
STREAMS = [
    (
        streams.stream_ingest_consumption,
        streams_sql.LOADED_CONSUMPTION_DAILY,
        [RESPONSES],
    ),
    (streams.stream_ingest_prices, streams_sql.LOADED_PRICES_HOURLY, [RESPONSES]),
    (streams.stream_co2_daily, streams_sql.ON_TIME_CO2_DAILY, [CO2]),
    (
        streams.stream_consumption_heating,
        streams_sql.ON_TIME_CONSUMPTION_BY_HEATING,
        [CONSUMPTION],
    ),
    (
        streams.stream_forecast_errors,
        streams_sql.DAILY_FORECAST_ERRORS,
        [PRICES, RECEIPTS],
    ),
    (streams.stream_price_alerts, streams_sql.ACTIVE_ALERTS, [PRICES]),
]


def test_late_arriving_rows_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*prices):
        append_file(
            tmp_path,
            PRICES,
            [(utc(time), "Z", price, LOADED_AT) for time, price in prices],
        )
        active_alerts_df = streams.stream_price_alerts(
            spark, str(tmp_path), warehouse_dir=tmp_path / "warehouse"
        )
        return collect_rows(active_alerts_df, "local_day", "alert")

    alerts = ingest_and_get_alerts(
        ("2024-12-20T12:00", 100), ("2025-01-10T12:00", 900), ("2025-01-11T12:00", -4)
    )
    assert alerts == [
        (date(2025, 1, 10), "expensive_day"),
        (date(2025, 1, 11), "negative_prices"),
    ]
    # Add a late price in the first hour of the baseline window, then another quarter-hour price in the negative hour.
    assert ingest_and_get_alerts(("2024-12-10T23:00", 2000)) == alerts[1:]
    assert ingest_and_get_alerts(("2025-01-11T12:15", 6)) == []
