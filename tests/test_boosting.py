"""Tests for the boosting algorithm against a brute-force reference, and for the held-out accuracy of its jobs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from sunloom.learning import evaluation, training
from sunloom.learning.boosting import BoostedModel, BoostingSettings, fit_boosting
from sunloom.learning.examples import (
    FEATURES,
    LABEL,
    load_complete_history,
    is_held_out,
)
from sunloom.learning.forecast import forecast_day_ahead, verify_day_ahead
from sunloom.learning.grid_boosting import fit_predict_per_grid
from sunloom.measures import GRID_HOUR_KEYS, double_columns_ddl
from sunloom.session import create_small_dataframe
from sunloom.sources import tables
from tests.support import to_pandas, predict_least_squares, rms, sample_dir, tuples


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def history(spark, sample):
    history_pdf = to_pandas(load_complete_history(spark, sample))
    return history_pdf.assign(day=(history_pdf.hour_ts - pd.Timestamp(0)).dt.days)


def linear_errors(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    return predict_least_squares(train, test) - test[LABEL]


def exhaustive_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a regression tree that evaluates every split on unbinned rows."""
    split_masks = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    fitted = np.full(len(targets), targets.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: targets[mask].var() * mask.sum()
            + targets[~mask].var() * (~mask).sum(),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = exhaustive_tree(features[mask], targets[mask], depth - 1)
    return fitted


def test_per_grid_model_matches_exhaustive_boosting(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (500, 3)) * 100.0
    labels = features[:, 0] * np.sin(features[:, 1]) + rng.normal(features[:, 2], 50)
    expected = np.full(len(labels), labels.mean())
    for _ in range(20):
        expected += 0.1 * exhaustive_tree(features, labels - expected, 3)

    df = create_small_dataframe(
        spark,
        np.column_stack([features, labels, expected]),
        double_columns_ddl([*FEATURES, LABEL, "expected"]),
    )
    single_grid_df = df.selectExpr(
        "*", "1 AS grid_id", "now() AS hour_ts", "false AS is_test"
    )
    scored = to_pandas(
        fit_predict_per_grid(single_grid_df, 1, BoostingSettings(n_trees=20))
    )
    np.testing.assert_allclose(scored.predicted_mw, scored.expected, atol=1e-3)


@pytest.mark.parametrize("n_rows", [0, 100])
def test_reloaded_model_scores_identically_and_returns_null_for_missing_feature(
    spark, sample, tmp_path, n_rows
):
    features_df = create_small_dataframe(
        spark,
        [(500, 300, 200), (0, 0, 0), (500, None, 200)],
        double_columns_ddl(FEATURES),
    )
    model = fit_boosting(
        load_complete_history(spark, sample).limit(n_rows), BoostingSettings(n_trees=2)
    )
    model.save(spark, str(tmp_path / "model"))
    scored = tuples(
        BoostedModel.load(spark, str(tmp_path / "model")).score(features_df)
    )
    assert scored == tuples(model.score(features_df))
    assert [row[-1] is None for row in scored] == [not n_rows, not n_rows, True]


@pytest.fixture(params=[0.001, 1, 10])
def rescaled(request, spark, sample, history, tmp_path):
    """Return a data directory and its complete hourly records, with the features rescaled."""
    scaled_columns = {feature: col(feature) * request.param for feature in FEATURES}
    scaled_df = tables.HOURLY_HISTORY.read_raw(spark, sample).withColumns(
        scaled_columns
    )
    scaled_df.write.parquet(str(tmp_path / tables.HOURLY_HISTORY.file_name))
    return str(tmp_path), history.assign(
        **{feature: history[feature] * request.param for feature in FEATURES}
    )


def test_per_grid_models_are_comparable_to_linear_baseline(spark, rescaled, tmp_path):
    sample, history = rescaled
    scored = history.merge(
        to_pandas(training.fit_boosting_per_grid(spark, sample, str(tmp_path))),
        on=GRID_HOUR_KEYS,
    )
    assert len(scored) == len(
        history.groupby("grid_id").filter(lambda grid: len(grid) >= 200)
    )
    held_out_errors = []
    for _, grid in scored.groupby("grid_id"):
        train = grid[~grid.is_test]
        test = grid[grid.is_test]
        assert rms(train.predicted_mw - train[LABEL]) <= rms(
            linear_errors(train, train)
        )
        held_out_errors.append(linear_errors(train, test))
    assert rms((scored.predicted_mw - scored[LABEL])[scored.is_test]) <= 1.2 * rms(
        pd.concat(held_out_errors)
    )
    assert len(pd.read_parquet(tmp_path / "metrics")) == len(held_out_errors)


def test_no_leakage_from_held_out_labels_or_other_grids(spark, sample, tmp_path):
    is_tampered = is_held_out(GRID_HOUR_KEYS) | (col("grid_id") != 1)
    label = when(is_tampered, col(LABEL) * 7 + 1).otherwise(col(LABEL))
    tampered_df = tables.HOURLY_HISTORY.read(spark, sample).withColumn(LABEL, label)
    tampered_df.repartition(5).write.parquet(
        str(tmp_path / tables.HOURLY_HISTORY.file_name)
    )
    before, after = (
        tuples(
            training.fit_boosting_per_grid(spark, data_dir).where("grid_id = 1"),
            "hour_ts",
            "predicted_mw",
        )
        for data_dir in (sample, str(tmp_path))
    )
    assert before and before == after


def test_models_are_independent_of_arrow_batch_size(spark, sample, configure):
    expected = tuples(training.fit_boosting_per_grid(spark, sample))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    assert tuples(training.fit_boosting_per_grid(spark, sample)) == expected


def test_compare_regressors_reports_metrics_per_model(spark, rescaled):
    sample, history = rescaled
    train = history[history.day % 5 != 0]
    test = history[history.day % 5 == 0]
    scores = to_pandas(evaluation.compare_regressors(spark, sample)).set_index(
        "model_name"
    )
    errors = linear_errors(train, test)
    assert list(scores.index) == [
        "linear",
        "ridge",
        "lasso",
        "tree",
        "forest",
        "boosting",
    ]
    assert list(scores.loc["linear"])[:4] == pytest.approx(
        [len(train), len(test), errors.abs().mean(), rms(errors)]
    )
    assert list(scores.rmse[["ridge", "lasso"]]) == pytest.approx(
        [rms(errors)] * 2, rel=0.02
    )
    assert (scores.rmse <= 1.15 * rms(errors)).all()
    np.testing.assert_allclose(scores.r2, 1 - scores.rmse**2 / test[LABEL].var(ddof=0))


def test_tuning_selects_lowest_cross_validation_rmse(spark, sample, history):
    results = to_pandas(evaluation.tune_boosting(spark, sample))
    folds = [history.day % 3 == fold for fold in range(3)]
    baseline = rms(
        pd.concat(linear_errors(history[~fold], history[fold]) for fold in folds)
    )
    assert set(zip(results.max_depth, results.n_trees)) == {
        (d, n) for d in (3, 5) for n in (25, 50, 100)
    }
    assert set(results.n_rows) == {len(history)}
    np.testing.assert_allclose(results.linear_cv_rmse, baseline)
    assert (
        results.cv_rmse.max() <= 1.2 * baseline
        and results.cv_rmse.min() <= 1.05 * baseline
    )
    assert list(results.cv_rmse[results.is_best]) == [results.cv_rmse.min()]


def test_backtest_trains_only_on_earlier_weeks(spark, sample, history):
    weekly_results = tuples(evaluation.rolling_backtest(spark, sample))
    week_starts = history.hour_ts.dt.to_period("W").dt.start_time.dt.date
    assert [row[0] for row in weekly_results] == [
        week for week in sorted(set(week_starts)) if (week_starts < week).sum() >= 1_000
    ]
    for week, n_train, n_test, mae, rmse, linear_rmse in weekly_results:
        train = history[week_starts < week]
        test = history[week_starts == week]
        assert (n_train, n_test, linear_rmse) == (
            len(train),
            len(test),
            pytest.approx(rms(linear_errors(train, test))),
        )
        assert mae <= rmse <= 1.2 * linear_rmse

    week, *_, rmse, _ = weekly_results[2]
    train, test = (
        spark.createDataFrame(history[mask])
        for mask in (week_starts < week, week_starts == week)
    )
    scored = to_pandas(fit_boosting(train).score(test, "predicted"))
    assert rmse == pytest.approx(rms(scored.predicted - scored[LABEL]))


@pytest.fixture(scope="module")
def forecast_run(spark, sample, tmp_path_factory):
    """Return a verification run's output directory and result, plus the forecasts of a second run in that directory."""
    output_dir = tmp_path_factory.mktemp("forecast")
    return (
        output_dir,
        to_pandas(verify_day_ahead(spark, sample, str(output_dir))),
        forecast_day_ahead(spark, sample, str(output_dir)),
    )


def test_saved_model_rmse_on_history_is_comparable_to_linear_baseline(
    spark, sample, history, forecast_run
):
    scored = to_pandas(
        BoostedModel.load(spark, str(forecast_run[0] / "model")).score(
            load_complete_history(spark, sample)
        )
    )
    assert rms(scored.predicted_mw - scored[LABEL]) <= 1.05 * rms(
        linear_errors(history, history)
    )


def test_feature_importance_identifies_the_only_predictive_feature(
    spark, sample, tmp_path
):
    diffuse_only_df = load_complete_history(spark, sample).withColumn(
        LABEL, col("dhi") * 10
    )
    diffuse_only_df.write.parquet(str(tmp_path / tables.HOURLY_HISTORY.file_name))
    importance = to_pandas(
        training.irradiance_feature_importance(spark, str(tmp_path))
    ).set_index("feature")
    assert (
        importance.gain_share.sum() == pytest.approx(1)
        and importance.gain_share["dhi"] > 0.99
    )
    assert importance.rmse_without.idxmax() == importance.rmse_alone.idxmin() == "dhi"


def test_hourly_errors_cover_held_out_rows_and_are_small_at_night(spark, sample):
    hourly_errors = to_pandas(training.model_error_by_hour(spark, sample)).set_index(
        "hour_of_day"
    )
    assert (
        hourly_errors.n_test.sum()
        == training.train_test_split(spark, sample).where("is_test").count()
    )
    assert (hourly_errors.bias.abs() <= hourly_errors.mae + 1e-9).all() and (
        hourly_errors.mae <= hourly_errors.rmse + 1e-9
    ).all()
    assert hourly_errors.mae["00"] < hourly_errors.mae["12"] / 10
