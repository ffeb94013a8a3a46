"""Model evaluation jobs that split by day or week, as a random split leaks information between adjacent hours."""

import math
import operator
from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce
from itertools import accumulate, product

from pyspark.ml import Estimator
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.functions.stats import error_metrics, mean_absolute, root_mean_square
from sunloom.functions.times import to_epoch_day, day_start, week_start
from sunloom.learning import linear
from sunloom.learning.binning import MAX_BINS, count_values, quantile_edges_from_counts
from sunloom.learning.boosting import (
    BoostingSettings,
    prepare_training_data,
    fit_boosting,
    fit_boosting_at_depths,
    with_prediction,
)
from sunloom.learning.examples import FEATURES, LABEL, load_complete_history
from sunloom.measures import GRID_KEYS
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.periods import Period
from sunloom.operators.reshape import aggregate_to_long
from sunloom.operators.shift import expand_lags
from sunloom.session import run_concurrently, create_small_dataframe
from sunloom.sources.tables import HOURLY_HISTORY
from sunloom.storage.workspace import checkpoint

TEST_DAY_INTERVAL = 5
N_FOLDS = 3
CANDIDATE_DEPTHS = (3, 5)
TRIED_TREES = (25, 50, 100)
MIN_BACKTEST_ROWS = 1_000

_COMPARISON_SCHEMA = "model_name string, n_train bigint, n_test bigint, mae double, rmse double, r2 double"
_TUNING_SCHEMA = "max_depth int, n_trees int, n_rows bigint, cv_rmse double, linear_cv_rmse double, is_best boolean"
_BACKTEST_SCHEMA = "week_start date, n_train bigint, n_test bigint, mae double, rmse double, linear_rmse double"


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-grid error metrics for the 24-hour persistence forecast, the baseline for day-ahead models."""
    labeled_df = drop_incomplete(HOURLY_HISTORY.read(spark, data_dir), [LABEL])
    lagged_df = expand_lags(labeled_df, GRID_KEYS, LABEL, [-24]).filter(
        "shifted IS NOT NULL"
    )
    return lagged_df.groupBy(*GRID_KEYS).agg(
        count("*").alias("n_pairs"), *error_metrics(LABEL, "shifted")
    )


def default_tree_estimators() -> dict[str, Estimator]:
    """Return the default MLlib regressors for ``compare_regressors``."""
    return {
        "tree": DecisionTreeRegressor(maxDepth=6, maxBins=MAX_BINS, seed=DEFAULT_SEED),
        "forest": RandomForestRegressor(
            numTrees=20, maxDepth=6, featureSubsetStrategy="2", seed=DEFAULT_SEED
        ),
    }


def compare_regressors(
    spark: SparkSession,
    data_dir: str,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compare regression models, holding out every fifth day as the test set.

    Least squares, ridge, lasso and boosting are always included. Pass any MLlib regressors as
    ``estimators`` to replace the default decision tree and random forest.
    """
    history_df = load_complete_history(spark, data_dir)
    is_test = to_epoch_day("hour_ts") % TEST_DAY_INTERVAL == 0
    split_moments = linear.collect_moments(history_df, is_test)
    if len(split_moments) < 2:
        return create_small_dataframe(spark, [], _COMPARISON_SCHEMA)

    train_moments = split_moments[False]
    train_df = prepare_training_data(history_df.filter(~is_test))
    estimators = default_tree_estimators() if estimators is None else estimators
    fit_tasks = [
        partial(estimator.fit, train_df, {estimator.labelCol: LABEL})
        for estimator in estimators.values()
    ]
    boosted_model, *models = run_concurrently(
        spark, partial(fit_boosting, history_df.filter(~is_test)), *fit_tasks
    )
    linear_models = {
        "linear": train_moments.ridge(),
        "ridge": train_moments.ridge(penalty=1.0),
        "lasso": train_moments.lasso(alpha=1.0),
    }

    scored_df = boosted_model.score(history_df.filter(is_test), "boosting").withColumns(
        {
            name: linear.linear_prediction(lit(coefficients.tolist()))
            for name, coefficients in linear_models.items()
        }
    )
    for name, model in zip(estimators, models):
        scored_df = with_prediction(model, scored_df, name)
    count_cols = [
        lit(train_moments.n_rows).cast("long").alias("n_train"),
        count("*").alias("n_test"),
    ]
    metrics = {
        name: [*count_cols, *error_metrics(LABEL, name)]
        for name in (*linear_models, *estimators, "boosting")
    }
    return aggregate_to_long(scored_df, [], metrics, label="model_name")


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the depth and number of boosted trees with three-fold cross-validation grouped by day.

    Staged predictions cover the smaller tree counts, so each depth and fold is fitted only once.
    """
    history_df = load_complete_history(spark, data_dir).withColumn(
        "fold", pmod(to_epoch_day("hour_ts"), N_FOLDS)
    )
    fold_moments = linear.collect_moments(history_df, col("fold"))
    if len(fold_moments) < N_FOLDS:
        return create_small_dataframe(spark, [], _TUNING_SCHEMA)

    n_rows = sum(moments.n_rows for moments in fold_moments.values())
    linear_rmse = math.sqrt(_linear_cv_sse(list(fold_moments.values())) / n_rows)
    counts_df = checkpoint(count_values(history_df, FEATURES, ["fold"]))

    def compute_staged_sse(fold: int) -> dict[int, list[float]]:
        is_test = col("fold") == fold
        edges = quantile_edges_from_counts(counts_df.filter(~is_test))
        models = fit_boosting_at_depths(
            history_df.filter(~is_test),
            CANDIDATE_DEPTHS,
            BoostingSettings(max(TRIED_TREES)),
            edges,
        )
        staged_mses = run_concurrently(
            spark,
            *(
                partial(model.staged_errors, history_df.filter(is_test))
                for model in models
            ),
        )
        return {
            depth: [mse * fold_moments[fold].n_rows for mse in mses]
            for depth, mses in zip(CANDIDATE_DEPTHS, staged_mses)
        }

    sse_by_fold = run_concurrently(
        spark, *(partial(compute_staged_sse, fold) for fold in fold_moments)
    )
    # Candidates are ordered by increasing complexity, so ties go to the simplest model.
    rmse = {
        (depth, n_trees): math.sqrt(
            sum(fold_sse[depth][n_trees - 1] for fold_sse in sse_by_fold) / n_rows
        )
        for n_trees, depth in product(TRIED_TREES, CANDIDATE_DEPTHS)
    }
    best_params = min(rmse, key=rmse.get)
    results = [
        (*params, n_rows, cv_rmse, linear_rmse, params == best_params)
        for params, cv_rmse in rmse.items()
    ]
    return create_small_dataframe(spark, results, _TUNING_SCHEMA)


def _linear_cv_sse(fold_moments: list[linear.Moments]) -> float:
    """Return the cross-validated sum of squared errors of a least-squares model."""
    sse = 0.0
    for test_moments in fold_moments:
        train_moments = reduce(
            operator.add,
            (moments for moments in fold_moments if moments is not test_moments),
        )
        sse += test_moments.n_rows * test_moments.mean_squared_error(
            train_moments.ridge()
        )
    return sse


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted and linear models on each week, training on an expanding window of earlier weeks."""
    history_df = load_complete_history(spark, data_dir)
    residual = col(LABEL) - col("predicted_mw")
    counts_df = checkpoint(
        count_values(
            history_df.withColumn("week", week_start("hour_ts")), FEATURES, ["week"]
        )
    )

    def evaluate_week(start_date: date, n_train: int, linear_rmse: float) -> tuple:
        edges = quantile_edges_from_counts(counts_df.filter(col("week") < start_date))
        model = fit_boosting(
            history_df.filter(col("hour_ts") < day_start(lit(start_date))), edges=edges
        )
        scored_df = model.score(
            Period(start_date, start_date + timedelta(days=6)).restrict(
                history_df, "hour_ts"
            )
        )
        metrics = scored_df.agg(
            count("*"), mean_absolute(residual), root_mean_square(residual)
        ).first()
        return start_date, n_train, *metrics, linear_rmse

    baselines = _weekly_baselines(
        linear.collect_moments(history_df, week_start("hour_ts"))
    )
    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_week, *baseline) for baseline in baselines)
        ),
        _BACKTEST_SCHEMA,
    )


def _weekly_baselines(weekly_moments: Mapping[date, linear.Moments]) -> list[tuple]:
    """Return (week start, training row count, linear test RMSE) for each week with enough earlier rows."""
    start_dates = sorted(weekly_moments)
    return [
        (
            start_date,
            train_moments.n_rows,
            math.sqrt(
                weekly_moments[start_date].mean_squared_error(train_moments.ridge())
            ),
        )
        for start_date, train_moments in zip(
            start_dates[1:], accumulate(map(weekly_moments.get, start_dates))
        )
        if train_moments.n_rows >= MIN_BACKTEST_ROWS
    ]
