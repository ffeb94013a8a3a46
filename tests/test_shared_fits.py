"""Tests for computation reuse and task counts when fitting boosted models, using synthetic hourly data."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from sunloom.learning import binning, evaluation
from sunloom.learning.boosting import BoostingSettings, fit_boosting
from sunloom.learning.examples import FEATURES, LABEL
from sunloom.measures import MEASURES
from sunloom.sources.tables import HOURLY_HISTORY
from tests.support import to_pandas, rms, tuples

WEEK_HOURS = 168


def hours(spark, n_rows: int):
    """Generate three weeks of hourly data starting on a Monday, with every measure scaled up each week."""
    hour_expr = f"id % {3 * WEEK_HOURS}"
    measure_exprs = (
        f"double(pmod(hash(id, '{name}'), 900) * (1 + {hour_expr} DIV {WEEK_HOURS})) AS {name}"
        for name in MEASURES
    )
    return spark.range(0, n_rows, 1, 2).selectExpr(
        f"id DIV {3 * WEEK_HOURS} AS grid_id",
        f"timestamp_seconds((96 + {hour_expr}) * 3600) AS hour_ts",
        *measure_exprs,
    )


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    hours(spark, 3_024).write.parquet(str(data_dir / HOURLY_HISTORY.file_name))
    return str(data_dir)


@pytest.fixture
def examples(monkeypatch):
    """Record the training DataFrame passed to each GBTRegressor.fit call and limit the model to two trees."""
    training_dfs, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, training_df):
        training_dfs.append(training_df)
        return original_fit(estimator.setMaxIter(2), training_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    return training_dfs


@pytest.fixture
def countings(monkeypatch):
    """Record the input DataFrame of each pass that counts feature values."""
    input_dfs = []
    original_count_values = binning.count_values

    def spy_count_values(df, *columns):
        input_dfs.append(df)
        return original_count_values(df, *columns)

    for module in (binning, evaluation):
        monkeypatch.setattr(module, "count_values", spy_count_values)
    return input_dfs


def test_large_training_set_is_not_over_partitioned(spark, examples):
    fit_boosting(hours(spark, 100_000), BoostingSettings(n_trees=2))
    (training_df,) = examples
    assert training_df.count() > 90_000 and training_df.rdd.getNumPartitions() == 2


def test_backtest_counts_values_once_and_derives_bins_from_prior_weeks(
    spark, history_dir, examples, countings
):
    weekly_rmse = tuples(
        evaluation.rolling_backtest(spark, history_dir), "week_start", "rmse"
    )
    assert len(weekly_rmse) == len(examples) == 2 and len(countings) == 1

    history_df = HOURLY_HISTORY.read(spark, history_dir)
    week_expr = f"(unix_seconds(hour_ts) DIV 3600 - 96) DIV {WEEK_HOURS}"
    predictions = to_pandas(
        fit_boosting(history_df.where(f"{week_expr} < 2")).score(
            history_df.where(f"{week_expr} = 2")
        )
    )
    assert weekly_rmse[1][1] == pytest.approx(
        rms(predictions.predicted_mw - predictions[LABEL]), rel=1e-9
    )


def test_tuning_aggregates_training_data_once_per_fold_for_all_depths(
    spark, history_dir, examples, countings, monkeypatch
):
    monkeypatch.setattr(evaluation, "TRIED_TREES", (1, 2))
    results = to_pandas(evaluation.tune_boosting(spark, history_dir)).set_index(
        ["max_depth", "n_trees"]
    )
    assert (len(examples), len(set(map(id, examples))), len(countings)) == (6, 3, 1)

    history_df = HOURLY_HISTORY.read(spark, history_dir)
    errors = []
    for fold in range(3):
        is_test = f"unix_seconds(hour_ts) DIV 86400 % 3 = {fold}"
        predictions = to_pandas(
            fit_boosting(
                history_df.where(f"NOT ({is_test})"), BoostingSettings(2, 5)
            ).score(history_df.where(is_test))
        )
        errors.extend(predictions.predicted_mw - predictions[LABEL])
    assert results.cv_rmse[5, 2] == pytest.approx(rms(np.array(errors)), rel=1e-9)
