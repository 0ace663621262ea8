"""Tests for large-scale pooled model training, with thresholds lowered so small synthetic datasets trigger it."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)
from gridspark.models import blocks, pooled
from gridspark.operators.features import CALENDAR_VALUES, NUMERIC_FEATURES, TARGET
from tests.support import collect_rows, stop


def hours(spark, num_rows, cardinality):
    """Generate hourly rows for three zones, with ``cardinality`` values per numeric feature and some null winds."""

    def hash_bucket(name, num_buckets):
        return pmod(xxhash64("id", lit(name)), num_buckets)

    numeric_cols = {
        name: hash_bucket(name, cardinality) / cardinality for name in NUMERIC_FEATURES
    }
    calendar_cols = {
        name: hash_bucket(name, len(choices)) + choices.start
        for name, choices in CALENDAR_VALUES.items()
    }
    key_cols = {
        "ts": timestamp_seconds(expr("id div 3") * 3600),
        "price_area": expr("string(id % 3)"),
    }
    is_peak = col("hour_of_day").isin(0, 7, 8, 17, 23).cast("int")
    price = (
        3 * col("wind_sea_ms") * col("temp_c")
        + col("gas_eur_mwh")
        + is_peak
        + hash_bucket("noise", 1024) / 1024
    )
    df = (
        spark.range(num_rows, numPartitions=2)
        .withColumns(key_cols | numeric_cols | calendar_cols)
        .withColumn(TARGET, price)
    )
    return df.withColumn("wind_sea_ms", when(col("id") % 17 > 0, col("wind_sea_ms")))


def collect_predictions(model, df):
    return collect_rows(model.predict(df), "id", "predicted_price")


def force_distributed_training(monkeypatch):
    monkeypatch.setattr(pooled, "MOST_MLLIB_ROWS", 0)
    monkeypatch.setattr(pooled, "_boost", stop)


def test_histogram_pass_applies_latest_tree_only_to_rows_in_requested_nodes(
    monkeypatch,
):
    rng = np.random.default_rng(6)
    original_values = blocks._values
    scored_row_counts = []
    features = rng.integers(0, 32, (12, 1000))
    targets = rng.integers(0, 99, 1000).astype(np.float32)
    block = blocks._bin_features(features, [np.arange(31) + 0.5] * 12), targets
    upper_bins_mask = 0xFFFF0000
    odd_bins_mask = 0xAAAAAAAA
    latest_tree = {"splits": [[(5, odd_bins_mask)]], "leaves": [1, 4]}
    splits = [[(0, upper_bins_mask)], [(9, odd_bins_mask), (3, upper_bins_mask)]]
    monkeypatch.setattr(blocks, "ROWS_PER_COUNT", 64, raising=False)
    monkeypatch.setattr(
        blocks,
        "_values",
        lambda *args: scored_row_counts.append(args[1].shape[1])
        or original_values(*args),
    )
    (histograms,) = blocks._count([latest_tree], splits, [1, 2], [block])

    residual = targets - np.where(features[5] % 2, 4, 1)
    node_masks = (features[0] < 16) & (features[9] % 2 == 1), (features[0] >= 16) & (
        features[3] < 16
    )
    for histogram, mask in zip(histograms, node_masks, strict=True):
        np.testing.assert_equal(
            histogram,
            (residual[mask] + 1j) @ (features[:, mask, None] == np.arange(32)),
        )
    assert sum(scored_row_counts) == np.sum(node_masks)
