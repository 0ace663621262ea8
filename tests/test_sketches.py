"""Tests that approximate quantiles are within their stated rank error of the exact quantiles."""

import numpy as np
import pytest

from gridspark.operators.evaluation import QUANTILES
from gridspark.plans import dashboard, evaluation
from gridspark.plans.evaluation_sql import SCORED_HOURS
from gridspark.plans.inputs_sql import HOURLY_PRICES
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile, tolerance):
    assert np.sum(values < estimate - 1e-9) <= (quantile + tolerance) * len(values) + 1
    assert np.sum(values <= estimate + 1e-9) >= (quantile - tolerance) * len(values) - 1


def test_duration_curve_points(spark, folder):
    sql = f"SELECT price_area, year(ts) AS year, price FROM ({HOURLY_PRICES}) WHERE price IS NOT NULL"
    exact = run_sql(folder, sql).to_pandas().groupby(["price_area", "year"])
    curves = (
        dashboard.duration_curve_approx(spark, folder)
        .toPandas()
        .groupby(["price_area", "year"])
    )
    assert set(curves.groups) == set(exact.groups)
    for key, curve in curves:
        prices = exact.get_group(key).price
        curve = curve.sort_values("pct")
        assert list(curve.pct) == list(range(1, 100))
        assert set(curve.hours) == {len(prices)}
        assert curve.price.is_monotonic_decreasing
        for point in curve.itertuples():
            assert_near_rank(prices, point.price, 1 - point.pct / 100, 0.005)


def test_pooled_error_quantiles(spark, folder):
    sql = f"""SELECT unnest([strftime(ts, '%Y-%m'), 'all']) AS period, abs(predicted_price - actual) AS miss
              FROM ({SCORED_HOURS})"""
    exact = run_sql(folder, sql).to_pandas().groupby("period").miss
    rows = evaluation.error_quantiles_approx(spark, folder).collect()
    assert sorted(row.period for row in rows) == sorted(exact.groups)
    for row in rows:
        errors = exact.get_group(row.period)
        assert (row.hours, row.max_error) == (len(errors), pytest.approx(errors.max()))
        for name, quantile in QUANTILES.items():
            assert_near_rank(errors, row[name], quantile, 0.002)
