"""A gradient-boosted model pooled over all zones, trained with MLlib or, for large inputs, the block booster.

It supports market-wide analysis, such as feature importance, and serves as a baseline for the
per-zone models.
"""

import hashlib
import json
import logging
import math
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    var_pop,
    xxhash64,
    zeroifnull,
)

from gridspark.functions.clock import utc_month
from gridspark.models import blocks
from gridspark.models.trees import BINS, BoostSettings
from gridspark.operators.features import (
    CALENDAR_VALUES,
    FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    calendar_code,
)
from gridspark.session import enable_checkpoints, run_concurrently
from gridspark.sources.files import HadoopFiles

log = logging.getLogger(__name__)

# ``rounds`` is only an upper bound; the final count is selected on a validation month.
POOLED_SETTINGS = BoostSettings(rounds=500)
# Each level of each tree takes a full pass over the data, so partitions are much smaller than for a scan.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class EarlyStopping:
    """Stop boosting once the last ``rounds`` rounds improve the best error by a fraction of at most ``min_gain``."""

    rounds: int = 20
    min_gain: float = 0.015

    def runs_out(self, errors: Sequence[float]) -> bool:
        """Return whether the stopping criterion is met at the end of the validation curve."""
        return len(errors) > self.rounds and min(errors) >= min(
            errors[: -self.rounds]
        ) * (1 - self.min_gain)


DEFAULT_EARLY_STOPPING = EarlyStopping()
# MLlib cannot resume training, so the initial fit runs for this many early-stopping windows.
INITIAL_PATIENCE_WINDOWS = 6
# Above this row count the validation error rarely plateaus that early, so the initial fit runs twice the rounds.
BLOCK_FIT_ROW_THRESHOLD = 1_000_000
# MLlib holds several objects per row and reallocates some every round. Larger inputs use the block booster.
MOST_MLLIB_ROWS = 2_000_000


@dataclass(frozen=True)
class PooledModel:
    """A fitted tree ensemble and its training metadata.

    ``fills`` holds the imputation values for null features, ``validation_errors`` the mean squared error
    after each evaluated round, and ``gains`` the reduction in training error attributed to each feature.
    """

    ensemble: GBTRegressionModel | blocks.Ensemble
    fills: dict[str, float]
    validation_errors: list[float]
    gains: dict[str, float]

    @property
    def rounds(self) -> int:
        return (
            len(self.ensemble.trees)
            if isinstance(self.ensemble, blocks.Ensemble)
            else self.ensemble.getNumTrees
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column."""
        if isinstance(self.ensemble, blocks.Ensemble):
            return self.ensemble.predict(rows)
        scored = self.ensemble.transform(_assemble_features(rows, self.fills))
        return scored.select(*rows.columns, col("prediction").alias("predicted_price"))


def fit_pooled_model(
    rows: DataFrame,
    settings: BoostSettings = POOLED_SETTINGS,
    early_stopping: EarlyStopping = DEFAULT_EARLY_STOPPING,
) -> PooledModel:
    """Fit on all rows, selecting the number of rounds by validation on the last month.

    A validation model is trained on the earlier months, concurrently with the full model, and evaluated for
    every round in one pass. If its error is still falling at the end, both are trained to twice the rounds.
    A single month of data cannot be validated and uses the zone models' round count. The result does not
    depend on row order or partitioning.
    """
    spark, month = rows.sparkSession, utc_month("ts")
    first_month, last_month, row_count = rows.select(
        F.min(month), F.max(month), count("*")
    ).first()
    if row_count > MOST_MLLIB_ROWS:
        return _fit_in_blocks(rows, first_month, last_month, settings, early_stopping)
    enable_checkpoints(spark)
    rows = _repartition_deterministically(
        rows, math.ceil(row_count / ROWS_PER_TASK) or 1
    )
    fill_values, errors = _feature_means(rows), []
    examples = _to_training_examples(rows, fill_values)

    def compute_validation_curve(rounds: int) -> list[float]:
        train_df = rows.filter(month < last_month)
        train_means = _feature_means(train_df)
        ensemble = _boost(
            _to_training_examples(train_df, train_means), settings, rounds
        )
        return list(
            ensemble.evaluateEachIteration(
                _to_training_examples(rows.filter(month == last_month), train_means),
                "squared",
            )
        )

    if first_month == last_month:
        ensemble = _boost(
            examples, settings, min(settings.rounds, BoostSettings().rounds)
        )
    else:
        curve = []
        while rounds := _next_round_count(errors, settings, early_stopping):
            if len(curve) < rounds:
                fit_rounds = (
                    min(2 * rounds, settings.rounds)
                    if row_count > BLOCK_FIT_ROW_THRESHOLD and not curve
                    else rounds
                )
                fit_jobs = partial(compute_validation_curve, fit_rounds), partial(
                    _boost, examples, settings, fit_rounds
                )
                curve, ensemble = run_concurrently(spark, fit_jobs)
            # A shorter fit's trees are a prefix of a longer fit's, so extra rounds do not change the result.
            errors = curve[:rounds]
        ensemble = _truncate_ensemble(spark, ensemble, int(np.argmin(errors)) + 1)
        log.info(
            "Round %d of %d predicted %s best",
            ensemble.getNumTrees,
            len(errors),
            f"{last_month:%Y-%m}",
        )
    return PooledModel(
        ensemble, fill_values, errors, _compute_feature_gains(ensemble, examples)
    )


def load_or_fit_model(
    model_dir: str,
    rows: DataFrame,
    settings: BoostSettings = POOLED_SETTINGS,
    early_stopping: EarlyStopping = DEFAULT_EARLY_STOPPING,
) -> PooledModel | None:
    """Load the cached model for these rows and settings, or fit and save it. Return ``None`` for empty input.

    The cache key is a hash of the training data and settings, so revised or late-arriving rows trigger a refit.
    """
    # Cast to single precision to ignore floating-point noise in the hourly means between runs.
    row_hash = xxhash64(
        "ts",
        *(
            struct(isnull(name), col(name).cast("float"))
            for name in (*FEATURES, TARGET)
        ),
    )
    row_count, checksum = rows.select(
        count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    if not row_count:
        return None
    version = hashlib.sha256(
        repr((row_count, checksum, settings, early_stopping)).encode()
    ).hexdigest()[:16]
    files = HadoopFiles(rows.sparkSession)
    model_dir = f"{model_dir}/{version}"
    if metadata_json := files.read_text(f"{model_dir}/model.json"):
        metadata = json.loads(metadata_json)
        return PooledModel(
            **metadata
            | {"ensemble": _load_trees(files, f"{model_dir}/{metadata['ensemble']}")}
        )
    model = fit_pooled_model(rows, settings, early_stopping)
    # Write the metadata last as a commit marker, so an interrupted save just causes a refit.
    ensemble_name = _save_trees(files, model_dir, model.ensemble)
    files.write_text(
        f"{model_dir}/model.json", json.dumps(vars(model) | {"ensemble": ensemble_name})
    )
    return model


def _save_trees(
    files: HadoopFiles, model_dir: str, ensemble: GBTRegressionModel | blocks.Ensemble
) -> str:
    """Save the ensemble under a unique name in ``model_dir`` and return that name."""
    name = f"trees-{uuid.uuid4().hex}"
    if isinstance(ensemble, blocks.Ensemble):
        name += ".json"
        files.write_text(f"{model_dir}/{name}", json.dumps(vars(ensemble)))
    else:
        ensemble.save(f"{model_dir}/{name}")
    return name


def _load_trees(files: HadoopFiles, path: str) -> GBTRegressionModel | blocks.Ensemble:
    if path.endswith(".json"):
        return blocks.Ensemble(**json.loads(files.read_text(path)))
    return GBTRegressionModel.load(path)


def _next_round_count(
    errors: Sequence[float], settings: BoostSettings, early_stopping: EarlyStopping
) -> int:
    """Return the total rounds to train next given the validation errors so far, or 0 to stop."""
    if len(errors) >= settings.rounds or early_stopping.runs_out(errors):
        return 0
    return min(
        2 * len(errors) or INITIAL_PATIENCE_WINDOWS * early_stopping.rounds,
        settings.rounds,
    )


def _fit_in_blocks(
    rows: DataFrame,
    first_month: date,
    last_month: date,
    settings: BoostSettings,
    early_stopping: EarlyStopping,
) -> PooledModel:
    """Train the validation and full models on half the cores each, resuming when more rounds are needed."""
    spark, month = rows.sparkSession, utc_month("ts")
    cores = math.ceil(spark.sparkContext.defaultParallelism / 2)
    errors = []
    final_rounds = min(settings.rounds, BoostSettings().rounds)
    with closing(
        blocks.Booster(rows, _feature_means(rows), settings, cores)
    ) as full_booster:
        if first_month != last_month:
            train_df = rows.filter(month < last_month)
            with closing(
                blocks.Booster(train_df, _feature_means(train_df), settings, cores)
            ) as validation_booster:
                while rounds := _next_round_count(errors, settings, early_stopping):
                    validation_ensemble, _ = run_concurrently(
                        spark,
                        [
                            partial(booster.boost, rounds)
                            for booster in (validation_booster, full_booster)
                        ],
                    )
                    errors = validation_ensemble.errors(
                        rows.filter(month == last_month)
                    )
            final_rounds = int(np.argmin(errors)) + 1
            log.info(
                "Round %d of %d predicted %s best",
                final_rounds,
                len(errors),
                f"{last_month:%Y-%m}",
            )
        ensemble = full_booster.boost(final_rounds)
    return PooledModel(ensemble, ensemble.fills, errors, ensemble.gains())


def _repartition_deterministically(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition, sort and checkpoint the rows so their layout depends only on their content.

    MLlib samples rows by position to choose split thresholds, so a different layout would give different trees.
    """
    partition_keys = ["ts", "price_area"]
    projected_df = rows.select(*partition_keys, *FEATURES, TARGET)
    return (
        projected_df.repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*projected_df.columns)
        .checkpoint()
    )


def _feature_means(rows: DataFrame) -> dict[str, float]:
    """Return the mean of each numeric feature, or 0 if the feature is entirely null."""
    return (
        rows.select(*(zeroifnull(avg(name)).alias(name) for name in NUMERIC_FEATURES))
        .first()
        .asDict()
    )


def _assemble_features(rows: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Add the ``features`` vector, imputing nulls and marking calendar codes as fixed-cardinality categoricals."""
    input_cols = [
        coalesce(name, lit(float(fill_value))).alias(f"{name}_in")
        for name, fill_value in fill_values.items()
    ]
    for name, values in CALENDAR_VALUES.items():
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values)}}
        input_cols.append(
            calendar_code(name)
            .cast("double")
            .alias(f"{name}_in", metadata=nominal_metadata)
        )
    assembler = VectorAssembler(
        inputCols=[f"{name}_in" for name in FEATURES], outputCol="features"
    )
    return assembler.transform(rows.select("*", *input_cols))


def _to_training_examples(rows: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    return _assemble_features(rows, fill_values).select(
        "features", col(TARGET).alias("label")
    )


def _boost(
    examples: DataFrame, settings: BoostSettings, rounds: int
) -> GBTRegressionModel:
    return GBTRegressor(
        maxIter=rounds,
        maxDepth=settings.depth,
        maxBins=BINS,
        stepSize=settings.rate,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(settings.feature_share),
        seed=settings.seed,
    ).fit(examples)


def _truncate_ensemble(
    spark: SparkSession, ensemble: GBTRegressionModel, rounds: int
) -> GBTRegressionModel:
    """Keep the first ``rounds`` trees. MLlib exposes the constructor taking trees and weights only on the JVM."""
    model_class = (
        spark.sparkContext._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    )
    java_model = ensemble._java_obj
    return GBTRegressionModel(
        model_class(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
        )
    )


def _compute_feature_gains(
    ensemble: GBTRegressionModel, examples: DataFrame
) -> dict[str, float]:
    """Attribute each tree's measured reduction in training error to the features it splits on.

    MLlib's built-in importances ignore that only the first tree has full weight.
    """
    errors = [
        examples.select(var_pop("label")).first()[0],
        *ensemble.evaluateEachIteration(examples, "squared"),
    ]
    tree_importances = np.array(
        [tree.featureImportances.toArray() for tree in ensemble.trees]
    )
    return dict(
        zip(
            FEATURES,
            (np.maximum(-np.diff(errors), 0) @ tree_importances).tolist(),
            strict=True,
        )
    )
