"""Gradient-boosted regression trees, fitted with MLlib on the full training set aggregated into weighted cells."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.functions.numbers import all_finite
from sunloom.learning.binning import (
    MAX_BINS,
    WEIGHT_COLUMN,
    BinEdges,
    bin_column_names,
    aggregate_label_stats,
    quantile_edges,
    with_bins,
)
from sunloom.learning.examples import FEATURES, LABEL
from sunloom.session import run_concurrently, shuffle_partitions
from sunloom.storage.files import Folder, replace_folder
from sunloom.storage.workspace import checkpoint, checkpoint_and_measure

_ROWS_PER_TASK = 25_000
# Each level of each tree launches new tasks, so scheduling overhead would dominate with much smaller partitions.
_CELLS_PER_TASK = 250_000
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters and feature columns for gradient boosting with squared loss."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model. If the training set was empty, ``trees`` is None and all predictions are null.

    The trees take bin indices as input when ``edges`` is set, and raw feature values otherwise.
    """

    features: tuple[str, ...]
    trees: GBTRegressionModel | None
    edges: BinEdges | None = None

    def score(self, rows: DataFrame, output_col: str = "predicted_mw") -> DataFrame:
        """Add a prediction column, which is null for rows with any null feature."""
        if self.trees is None:
            return rows.withColumn(output_col, lit(None).cast("double"))
        binned, input_cols = self._inputs(rows)
        return with_prediction(self.trees, binned, output_col, input_cols).drop(
            *bin_column_names(self.features)
        )

    def staged_errors(self, rows: DataFrame) -> list[float]:
        """Return the mean squared error after each boosting iteration; empty if there are no rows or no trees."""
        if self.trees is None:
            return []
        binned, input_cols = self._inputs(rows)
        cells, metrics = checkpoint_and_measure(
            aggregate_label_stats(binned, input_cols),
            within=F.sum("scatter") / F.sum(WEIGHT_COLUMN),
        )
        if metrics["within"] is None:
            return []
        cell_mses = self.trees.evaluateEachIteration(
            cells.select(LABEL, WEIGHT_COLUMN, _assemble_features(input_cols)),
            "squared",
        )
        return [mse + metrics["within"] for mse in cell_mses]

    def gain_shares(self) -> dict[str, float | None]:
        """Return normalized gain-based feature importances; every value is None if there are no splits."""
        importances = (
            self.trees.featureImportances.toArray().tolist() if self.trees else []
        )
        return (
            dict(zip(self.features, importances))
            if any(importances)
            else dict.fromkeys(self.features)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a directory, overwriting any existing model."""

        def write_model(path: str) -> None:
            if self.trees is not None:
                self.trees.save(f"{path}/trees")
            Folder(spark, path).add_text(
                _METADATA_FILE,
                json.dumps({"features": self.features, "edges": self.edges}),
            )

        replace_folder(spark, model_dir, write_model)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Check whether the directory contains a fully written model."""
        return Folder(spark, model_dir).has(_METADATA_FILE)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BoostedModel":
        """Load a saved model from a directory."""
        folder = Folder(spark, model_dir)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        trees = (
            GBTRegressionModel.load(f"{model_dir}/trees")
            if folder.has("trees")
            else None
        )
        return cls(tuple(metadata["features"]), trees, metadata.get("edges"))

    def _inputs(self, rows: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Return the DataFrame, binned if ``edges`` is set, and the names of the model's input columns."""
        if self.edges is None:
            return rows, self.features
        return with_bins(rows, self.features, self.edges), bin_column_names(
            self.features
        )


def fit_boosting(
    rows: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    edges: BinEdges | None = None,
) -> BoostedModel:
    """Fit a single model on rows with non-null features and label.

    The input is scanned twice regardless of the number of trees, or once if ``edges`` is provided.
    """
    (model,) = fit_boosting_at_depths(rows, [settings.max_depth], settings, edges)
    return model


def fit_boosting_at_depths(
    rows: DataFrame,
    depths: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
    edges: BinEdges | None = None,
) -> list[BoostedModel]:
    """Fit one model per depth concurrently, aggregating the cells only once. See ``fit_boosting``."""
    spark = rows.sparkSession
    bin_cols = bin_column_names(settings.features)
    edges = quantile_edges(rows, settings.features) if edges is None else edges
    if not edges:
        return [BoostedModel(settings.features, None) for _ in depths]
    cells = aggregate_label_stats(
        with_bins(rows, settings.features, edges), bin_cols
    ).drop("scatter")
    cells, metrics = checkpoint_and_measure(cells, n_cells=count("*"))
    repartitioned = cells.repartition(
        _num_partitions(spark, metrics["n_cells"], _CELLS_PER_TASK), *bin_cols
    ).sortWithinPartitions(*bin_cols)
    training_data = checkpoint(
        repartitioned.select(LABEL, WEIGHT_COLUMN, _assemble_features(bin_cols))
    )

    def fit(depth: int) -> BoostedModel:
        estimator = GBTRegressor(
            labelCol=LABEL,
            weightCol=WEIGHT_COLUMN,
            maxIter=settings.n_trees,
            maxDepth=depth,
            # MLlib's trees fit the gradient of the squared error, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            # MLlib samples only maxBins squared rows to find split points, and the sample must cover every bin.
            maxBins=max(MAX_BINS, math.isqrt(metrics["n_cells"]) + 1),
            seed=DEFAULT_SEED,
        )
        return BoostedModel(settings.features, estimator.fit(training_data), edges)

    return run_concurrently(spark, *(partial(fit, depth) for depth in depths))


def prepare_training_data(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each row's label and ``features`` vector, checkpointed for iterative training.

    Partitioning and sort order depend only on row values, so seeded sampling is independent of input order.
    """
    selected = rows.select(*features, LABEL)
    n_partitions = _num_partitions(rows.sparkSession, selected.count(), _ROWS_PER_TASK)
    # Night-time rows are identical and make up half the data, so also partition by hour to avoid skew.
    repartitioned = rows.repartition(
        n_partitions, *selected.columns, "hour_ts"
    ).sortWithinPartitions(*selected.columns)
    return checkpoint(repartitioned.select(LABEL, _assemble_features(features)))


def with_prediction(
    model: Model, rows: DataFrame, output_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add predictions from an MLlib regressor fit on ``prepare_training_data``; null unless all features are finite."""
    scored = model.transform(rows.select("*", _assemble_features(features)))
    return scored.withColumn(
        output_col, when(all_finite(features), col("prediction"))
    ).drop("features", "prediction")


def _num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    return min(1 + math.ceil(n_rows / rows_per_task), shuffle_partitions(spark))


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(
        array(*(coalesce(feature, lit(0.0)) for feature in features))
    ).alias("features")
