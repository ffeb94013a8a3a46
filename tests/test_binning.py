"""Tests comparing boosting on weighted bins with MLlib on unbinned rows. The readings are synthetic."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, timestamp_seconds

from sunloom.learning.binning import MAX_BINS, quantile_edges
from sunloom.learning.boosting import (
    BoostedModel,
    BoostingSettings,
    prepare_training_data,
    fit_boosting,
)
from sunloom.learning.examples import FEATURES, LABEL
from sunloom.measures import double_columns_ddl
from sunloom.session import create_small_dataframe
from tests.support import to_pandas, rms


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    ghi = rng.normal(200, 300, 3_000).clip(-2).round(1)
    dni = rng.integers(0, 4, 3_000) * 100.0
    values = np.column_stack(
        [
            np.arange(3_000),
            ghi,
            dni,
            np.full(3_000, 7.0),
            rng.normal(9 * ghi + 5 * dni, 99),
        ]
    )
    readings_df = create_small_dataframe(
        spark, values, double_columns_ddl(["id", *FEATURES, LABEL])
    )
    return readings_df.withColumn("hour_ts", timestamp_seconds("id"))


def test_binned_model_matches_unbinned_model_loaded_without_bin_edges(
    spark, rows, tmp_path
):
    estimator = GBTRegressor(
        labelCol=LABEL, maxIter=4, maxDepth=3, stepSize=0.05, maxBins=MAX_BINS
    )
    estimator.fit(prepare_training_data(rows)).save(str(tmp_path / "trees"))
    (tmp_path / "model.json").write_text('{"features": ["ghi", "dni", "dhi"]}')
    unbinned_model = BoostedModel.load(spark, str(tmp_path))
    binned_model = fit_boosting(rows, BoostingSettings(n_trees=4))
    test_df = rows.unionByName(rows.withColumn("ghi", col("ghi") + 0.05))
    scored = to_pandas(binned_model.score(unbinned_model.score(test_df, "expected")))
    np.testing.assert_allclose(scored.predicted_mw, scored.expected, rtol=1e-9)
    assert binned_model.gain_shares() == pytest.approx(unbinned_model.gain_shares())
    assert binned_model.staged_errors(test_df)[-1] == pytest.approx(
        rms(scored.expected - scored[LABEL]) ** 2
    )


def test_estimator_trains_on_bins_weighted_by_row_count(spark, monkeypatch):
    fit_inputs, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, training_df):
        fit_inputs.append(to_pandas(training_df.drop("features")))
        return original_fit(estimator, training_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    distinct_df = spark.range(20_000).selectExpr(
        "sqrt(id) AS ghi", f"id / 7 AS {LABEL}", "now() AS hour_ts"
    )
    fit_boosting(distinct_df, BoostingSettings(n_trees=1, features=("ghi",)))
    (bins,) = fit_inputs
    assert len(bins) == MAX_BINS and bins.n_rows.sum() == 20_000


def test_bin_edges_match_quantiles_for_high_cardinality_feature(spark):
    (edges,) = quantile_edges(
        spark.range(256_000).selectExpr("id / 1000 AS ghi"), ["ghi"]
    )
    np.testing.assert_allclose(edges, np.arange(1, MAX_BINS), atol=0.005)
