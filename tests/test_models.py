"""Fitted models have no reference SQL, so they are tested against brute-force results and on held-out months."""

import numpy as np
import pandas as pd
import pytest
from gridspark.jobs.forecast import build_labelled_rows
from gridspark.models import pooled
from gridspark.operators.features import TARGET
from gridspark.plans import features_sql
from gridspark.sources.tables import PRICE_PREDICTIONS
from gridspark.sources.warehouse import Warehouse
from tests.support import run_sql, stop


def as_pandas(df):
    return df.toArrow().to_pandas()


def mae(pdf, forecast_col):
    return (pdf[forecast_col] - pdf.actual).abs().mean()


def load_labelled_rows(data_dir):
    return (
        run_sql(data_dir, features_sql.TRAINING_FEATURES)
        .to_pandas()
        .dropna(subset=TARGET)
    )


def reference_folds(pdf):
    """Yield a (train, test) split for each zone and test month where both sets are non-empty."""
    month = pdf.ts.dt.year * 12 + pdf.ts.dt.month
    for (zone, test_month), test in pdf.groupby(["price_area", month]):
        train = pdf[(pdf.price_area == zone) & (month < test_month)]
        if 1 <= month.max() - test_month <= 24 and len(train):
            yield train, test


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("rows"), odd_dir)
    return warehouse.publish("rows", build_labelled_rows(warehouse))


@pytest.mark.parametrize(
    "errors, runs_out",
    [
        ([9, 10, 11], False),
        ([9, 8, 7, 6, 6.5], False),
        ([9, 8, 8.5, 8.6, 7], False),
        ([9, 8, 8.5, 8.1, 8], True),
        ([9, 8, 7.99, 7.98, 7.97], True),
        ([0, 0, 0, 0], True),
    ],
)
def test_early_stopping_triggers_only_after_configured_rounds_without_improvement(
    errors, runs_out
):
    assert pooled.EarlyStopping(rounds=3, min_gain=0.01).runs_out(errors) == runs_out
