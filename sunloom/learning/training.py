"""Jobs that train and evaluate boosted trees on a random 80/20 split of the hourly data."""

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, lit, percentile_approx

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.functions.stats import error_metrics
from sunloom.functions.times import hour_label
from sunloom.learning.binning import MAX_BINS
from sunloom.learning.boosting import BoostedModel, BoostingSettings, fit_boosting
from sunloom.learning.examples import (
    FEATURES,
    LABEL,
    load_complete_history,
    is_held_out,
)
from sunloom.learning.grid_boosting import fit_predict_per_grid
from sunloom.measures import GRID_KEYS, GRID_HOUR_KEYS, MEASURES
from sunloom.operators.missing import drop_incomplete
from sunloom.session import run_concurrently, create_small_dataframe
from sunloom.sources.datasets import CORRECTED, DATASETS
from sunloom.storage.workspace import output_folder, save_table

log = logging.getLogger(__name__)

LINE_KEYS = ["file_id", "line_no"]
MIN_GRID_ROWS = 200


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Load the complete hourly rows and flag a reproducible random 20% as ``is_test``."""
    is_test = is_held_out(GRID_HOUR_KEYS, seed).alias("is_test")
    return load_complete_history(spark, data_dir).select(
        *GRID_HOUR_KEYS, *FEATURES, LABEL, is_test
    )


def train_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    grid_id: int | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Run the end-to-end training job: read the corrected datasets, split, fit one model, predict and evaluate.

    The datasets are read the same way as in ``load_dataset_csv``, so ``data_dir`` may be a published folder.
    """
    output_dir = output_folder(spark, "training", output_dir)
    published_df = DATASETS.take_in(
        spark, data_dir, output_dir, {"grid_id": grid_id}, quoted=quoted
    ).accepted
    return train_and_test(
        published_df.filter(col("edition") == CORRECTED), LINE_KEYS, output_dir, seed
    )


def train_and_test(
    hourly_df: DataFrame, keys: Sequence[str], output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the complete rows 80/20 by ``keys``, fit one model on the training set, and score both sets.

    Writes ``model``, ``predictions``, the test set predictions ``held_out`` and their ``metrics`` under
    ``output_dir``. Returns the actual and predicted output of every complete row.
    """
    spark = hourly_df.sparkSession
    split_df = drop_incomplete(hourly_df, MEASURES).withColumn(
        "is_test", is_held_out(keys, seed)
    )
    model = fit_boosting(split_df.filter("NOT is_test"))
    scored_df = model.score(split_df).select(
        *keys, "is_test", col(LABEL).alias("actual_mw"), "predicted_mw"
    )
    predictions_df = save_table(scored_df, f"{output_dir}/predictions")
    *_, metrics = run_concurrently(
        spark,
        lambda: model.save(spark, f"{output_dir}/model"),
        lambda: save_table(
            predictions_df.filter("is_test").drop("is_test"), f"{output_dir}/held_out"
        ),
        lambda: save_table(
            _held_out_metrics(predictions_df, []), f"{output_dir}/metrics"
        ).first(),
    )
    log.info("held-out scores: %s", metrics.asDict())
    return predictions_df


def fit_boosting_per_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a separate model for each grid with enough rows, since capacity differs by grid.

    Writes ``predictions`` and per-grid held-out ``metrics`` under ``output_dir``. Returns the predictions.
    """
    output_dir = output_folder(spark, "grid-models", output_dir)
    split_df = train_test_split(spark, data_dir, seed)
    scored_df = fit_predict_per_grid(split_df, MIN_GRID_ROWS).withColumnRenamed(
        LABEL, "actual_mw"
    )
    predictions_df = save_table(
        scored_df.select(*GRID_HOUR_KEYS, "is_test", "actual_mw", "predicted_mw"),
        f"{output_dir}/predictions",
    )
    save_table(_held_out_metrics(predictions_df, GRID_KEYS), f"{output_dir}/metrics")
    return predictions_df


def _held_out_metrics(predictions_df: DataFrame, keys: list[str]) -> DataFrame:
    test_groups = predictions_df.filter("is_test").groupBy(*keys)
    return test_groups.agg(
        count("*").alias("n_test"), *error_metrics("actual_mw", "predicted_mw")
    )


def model_error_by_hour(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute held-out error metrics by UTC hour of day for a model trained on all grids.

    Night hours are easy to predict and lower the overall error. A ``bias`` (predicted minus actual)
    with opposite signs in the morning and evening indicates a lag between irradiance and output.
    """
    split_df = train_test_split(spark, data_dir, seed)
    scored_df = fit_boosting(split_df.filter("NOT is_test")).score(
        split_df.filter("is_test")
    )
    return scored_df.groupBy(hour_label("hour_ts").alias("hour_of_day")).agg(
        count("*").alias("n_test"),
        avg(col("predicted_mw") - col(LABEL)).alias("bias"),
        *error_metrics(LABEL, "predicted_mw"),
    )


def irradiance_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the feature importance of global, direct and diffuse irradiance in the boosted model.

    ``gain_share`` is the feature's fraction of the total split gain. The features are correlated, so
    a high share does not mean a feature is required. An ablation checks this by reporting the held-out
    RMSE of the full model alongside models refitted without the feature and with only that feature.
    """
    split_df = _with_tail_features(train_test_split(spark, data_dir, seed))
    ablations = {
        feature: tuple(other for other in FEATURES if other != feature)
        for feature in FEATURES
    }
    subsets = [FEATURES, *ablations.values(), *((feature,) for feature in FEATURES)]

    def fit_and_evaluate(
        features: tuple[str, ...],
    ) -> tuple[BoostedModel, float | None]:
        model = fit_boosting(
            split_df.filter("NOT is_test"),
            BoostingSettings(features=(*features, *map(_tail_column_name, features))),
        )
        staged_mses = model.staged_errors(split_df.filter("is_test"))
        return model, math.sqrt(staged_mses[-1]) if staged_mses else None

    models, errors = zip(
        *run_concurrently(
            spark, *(partial(fit_and_evaluate, features) for features in subsets)
        )
    )
    rmse = dict(zip(subsets, errors))
    column_shares = models[0].gain_shares()
    feature_shares = {
        name: (
            None
            if column_shares[name] is None
            else column_shares[name] + column_shares[_tail_column_name(name)]
        )
        for name in FEATURES
    }
    importance = [
        (
            name,
            feature_shares[name],
            rmse[FEATURES],
            rmse[ablations[name]],
            rmse[(name,)],
        )
        for name in FEATURES
    ]
    schema = "feature string, gain_share double, rmse double, rmse_without double, rmse_alone double"
    return create_small_dataframe(spark, importance, schema)


def _with_tail_features(df: DataFrame) -> DataFrame:
    """Add a copy of each feature clipped from below at its top bin edge, giving the upper tail its own split points.

    Outliers otherwise share the top bin with normal readings, and the gain from separating them goes to other features.
    """
    edges = (
        df.filter("NOT is_test")
        .agg(*(percentile_approx(name, 1 - 1 / MAX_BINS) for name in FEATURES))
        .first()
    )
    return df.withColumns(
        {
            _tail_column_name(name): greatest(name, lit(edge))
            for name, edge in zip(FEATURES, edges)
        }
    )


def _tail_column_name(feature: str) -> str:
    return f"{feature}_tail"
