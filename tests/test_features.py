from datetime import date

import pytest

from gridspark.functions.periods import DAY, HOUR, Period
from gridspark.jobs.forecast import read_feature_inputs
from gridspark.operators import features
from gridspark.sources.tables import GAS_PRICES, SPOT_PRICES, Snapshot
from tests.support import assert_same_table, create_df, collect_rows, utc, write_tables

LOADED_AT = utc("2025-11-15")


@pytest.fixture(scope="module")
def gap_free_dir(tmp_path_factory):
    """Write 12 full days of prices, ending just before the DST fall-back day, and weather for two extra days."""
    hours = [utc("2025-10-13T22:00") + offset * HOUR for offset in range(14 * 24)]
    return write_tables(
        tmp_path_factory.mktemp("gap_free"),
        price_areas=[("Z", "west", "sea", "east")],
        spot_prices=[
            (ts, "Z", offset * 37 % 901, LOADED_AT)
            for offset, ts in enumerate(hours[: 12 * 24])
        ],
        weather_forecasts=[(ts, "sea", ts.hour, 1, 2, LOADED_AT) for ts in hours],
        gas_prices=[(date(2025, 10, day), day, LOADED_AT) for day in (20, 21, 24, 25)],
    )


def test_gas_price_is_forward_filled_over_weekends_and_lags_at_least_two_days(spark):
    friday = date(2025, 11, 7)
    monday = date(2025, 11, 10)
    gas_df = create_df(
        spark, GAS_PRICES, [(friday, 30, LOADED_AT), (monday, None, LOADED_AT)]
    )
    # 23:30 UTC is already the next local day, so the first row falls on Saturday.
    prices = [
        (utc("2025-11-07T23:30") + offset * DAY, "Z", 1, LOADED_AT)
        for offset in (0, 1, 2, 3, 4, 900)
    ]
    joined_df = features.with_gas_price(create_df(spark, SPOT_PRICES, prices), gas_df)
    closes = [
        row[1:] for row in collect_rows(joined_df, "ts", "gas_date", "gas_eur_mwh")
    ]
    assert closes == [(None, None), *[(friday, 30)] * 3, *[(monday, None)] * 2]


def test_training_and_serving_features_match_on_gap_free_series(spark, gap_free_dir):
    inputs = read_feature_inputs(Snapshot(spark, gap_free_dir))
    training = features.training_features(*inputs).toArrow()
    serving = features.prediction_features(
        *inputs, Period(end=utc("2025-10-25T22:00"))
    ).toArrow()
    assert len(training) == 5 * 24
    assert_same_table(serving, training.drop_columns(features.TARGET))
    assert_same_table(
        features.training_features(*inputs, lags_by_time=True).toArrow(), training
    )
