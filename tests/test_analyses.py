"""Tests for dashboard and evaluation metrics against hand-computed values."""

from datetime import date

import pytest

from gridspark.functions.periods import HOUR
from gridspark.operators import consumption, evaluation, market, renewables
from gridspark.operators.rollups import PRICES_DAILY, PRICES_HOURLY
from gridspark.operators.series import price_series
from gridspark.sources.tables import MUNICIPALITIES, PRICE_PREDICTIONS, SPOT_PRICES
from tests.support import create_df, collect_single_row, collect_rows, utc

START = utc("2025-11-01")


def make_spot_prices(spark, prices: dict[float, float | None]):
    """Build a spot price DataFrame from DKK/MWh prices keyed by hours since ``START``."""
    return create_df(
        spark,
        SPOT_PRICES,
        [(START + offset * HOUR, "Z", mwh, START) for offset, mwh in prices.items()],
    )


def make_daily_prices(spark, prices: dict[int, float | None]):
    """Build the daily price rollup from consumer prices keyed by day of the month."""
    return PRICES_DAILY.of(
        make_spot_prices(
            spark, {(day - 1) * 24: kwh and kwh * 800 for day, kwh in prices.items()}
        )
    )


def make_scored_predictions(spark, pairs):
    rows = [
        ("Z", START + offset * HOUR, *map(float, pair), None)
        for offset, pair in enumerate(pairs)
    ]
    schema = "price_area string, ts timestamp, actual double, predicted_price double, naive double"
    return spark.createDataFrame(rows, schema)


def test_negative_hours_require_negative_mean_price(spark):
    prices = {
        0: -4,
        0.25: 2,
        0.5: 2,
        0.75: 2,
        1: 0.3,
        1.25: -0.1,
        1.5: -0.2,
        2: -0.01,
        2.25: None,
        3: None,
    }
    negative_df = market.negative_hours(
        PRICES_HOURLY.of(make_spot_prices(spark, prices))
    )
    assert collect_rows(negative_df, "hour") == [(START + 2 * HOUR,)]


def test_daily_rollup_averages_raw_rows_and_heatmap_averages_hourly_means(spark):
    prices_df = make_spot_prices(
        spark, {0: 800, 0.25: 800, 0.5: 800, 1: 4000, 24: 2400}
    )
    assert collect_rows(PRICES_DAILY.of(prices_df), "day", "avg_price")[0] == (
        START.date(),
        2,
    )
    heatmap_df = market.price_heatmap(PRICES_HOURLY.of(prices_df))
    assert collect_rows(heatmap_df, "hour_of_day", "avg_price") == [(1, 2), (2, 5)]


def test_daily_price_change_compares_with_previous_calendar_day(spark):
    changes_df = market.daily_price_change(
        make_daily_prices(spark, {1: 1, 3: 1, 4: 1.005, 5: 1.001, 6: -2, 7: 0, 8: 1})
    )
    assert [
        row[1:] for row in collect_rows(changes_df, "day", "direction", "verdict")
    ] == [
        (None, "neutral"),
        (None, "neutral"),
        ("up", "bad"),
        ("unchanged", "neutral"),
        ("down", "good"),
        ("up", "bad"),
        (None, "neutral"),
    ]


def test_day_over_day_uses_latest_day_even_if_price_is_null(spark):
    tile_df = market.latest_day_over_day(
        make_daily_prices(spark, {1: 5, 2: 1, 3: None}), "avg_price", "price"
    )
    assert collect_rows(tile_df) == [("Z", date(2025, 11, 3), None, 1, None)]


def test_duration_curve_gives_ties_distinct_ranks_and_sorts_nulls_first(spark):
    curve_df = market.duration_curve(
        PRICES_HOURLY.of(make_spot_prices(spark, {0: 800, 1: None, 2: 800, 3: -800}))
    )
    assert collect_rows(curve_df.drop("price_area")) == [
        (1, None, 25),
        (2, 1, 50),
        (3, 1, 75),
        (4, -1, 100),
    ]


@pytest.mark.parametrize(
    "days, correlation, slope, fit_at_max",
    [
        ([(100.0, 3.0), (200.0, 2.0), (300.0, 1.0), (None, 9.0)], -1, -0.01, 1),
        ([(100.0, 0.1 + 0.2), (200.0, 0.3)], None, 0, 0.3),
        ([(0.1 + 0.2, 1.0), (0.3, 2.0)], None, None, None),
    ],
    ids=["a line", "constant price", "constant wind"],
)
def test_wind_price_fit(spark, days, correlation, slope, fit_at_max):
    wind_price_df = spark.createDataFrame(
        days, "wind_mw double, avg_price double"
    ).selectExpr("*", "'Z' price_area")
    fit = collect_single_row(
        renewables.wind_price_fit(wind_price_df).select(
            "correlation", "slope", "fit_at_max"
        )
    )
    assert list(fit.values()) == pytest.approx([correlation, slope, fit_at_max])


def test_municipality_code_is_name_fallback_and_tiebreaker(spark):
    municipalities_df = create_df(
        spark, MUNICIPALITIES, [(7, "Ærø", 500), (12345, None, 0)]
    )
    consumption_rows = [(7, 2.0), (999, 0.3), (12345, 0.1 + 0.2), (8, None)]
    totals_df = spark.createDataFrame(
        consumption_rows, "municipality_code bigint, gwh double"
    )
    assert collect_rows(
        consumption.per_resident(totals_df, municipalities_df).drop("gwh")
    ) == [
        (7, "Ærø", "0007", 4000),
        (8, "8", "0008", None),
        (999, "999", "0999", None),
        (12345, "12345", "12345", None),
    ]
    top_df = consumption.top_municipalities(totals_df, municipalities_df, limit=2)
    assert collect_rows(top_df, "place", "municipality") == [(1, "Ærø"), (2, "999")]


def test_latest_prediction_is_chosen_by_run_time_and_newest_version_by_date(spark):
    runs = [
        ("2025-08-01", 1, 0),
        ("2025-07", 2, 1),
        ("2025-07-17", None, 1),
        ("2025-13", 4, 0),
    ]
    rows = [
        (START, "Z", version, price, START + offset * HOUR)
        for version, price, offset in runs
    ]
    predictions_df = create_df(spark, PRICE_PREDICTIONS, rows)
    latest_df = evaluation.get_latest_predictions(predictions_df)
    assert collect_rows(latest_df, "model_version", "predicted_price") == [
        ("2025-07-17", None)
    ]
    scorecard_df = evaluation.version_scorecard(
        predictions_df,
        price_series(PRICES_HOURLY.of(make_spot_prices(spark, {0: 2400}))),
    )
    assert collect_rows(
        scorecard_df, "model_version", "version_date", "bias", "is_newest"
    ) == [
        ("2025-07", date(2025, 7, 1), -1, False),
        ("2025-07-17", date(2025, 7, 17), None, False),
        ("2025-08-01", date(2025, 8, 1), -2, True),
        ("2025-13", None, 1, False),
    ]


def test_error_quantiles_interpolate(spark):
    quantiles = collect_single_row(
        evaluation.error_quantiles(
            make_scored_predictions(spark, [(0, 0), (0, 1), (2, 1), (0, -11)])
        )
    )
    assert list(quantiles.values())[1:] == pytest.approx([4, 1, 3.5, 8, 10.7, 11])


def test_hours_tied_for_max_price_are_all_spikes(spark):
    segments_df = evaluation.spike_errors(
        make_scored_predictions(spark, [(1, 2), (5, 2), (5, 4)])
    )
    assert collect_rows(segments_df.drop("price_area")) == [
        ("normal", 5, 1, 1, None),
        ("spike", 5, 2, 2, None),
    ]


def test_hours_are_ranked_by_rounded_error(spark):
    errors = [0.0015, 0.0025, 0.9, 0.8, 0.7]
    ranked_df = evaluation.error_by_hour(
        make_scored_predictions(spark, [(0, error) for error in errors])
    )
    assert collect_rows(
        ranked_df, "hour_of_day", "mae", "place", "is_worst", "is_best"
    ) == [
        (1, 0.002, 4, True, True),
        (2, 0.002, 5, False, True),
        (3, 0.9, 1, True, False),
        (4, 0.8, 2, True, True),
        (5, 0.7, 3, True, True),
    ]
