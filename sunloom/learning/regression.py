"""Jobs built on linear models of solar output."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnull, lit, try_divide

from sunloom.functions.stats import root_mean_square
from sunloom.functions.times import utc_day
from sunloom.learning import linear
from sunloom.learning.examples import FEATURES, LABEL, load_complete_history
from sunloom.measures import UPPER_BOUNDS, GRID_KEYS, GRID_HOUR_KEYS, double_columns_ddl
from sunloom.operators.bounds import apply_bounds, clip_negative, clip_to_range
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.skew import join_lookup
from sunloom.session import create_small_dataframe
from sunloom.sources.tables import HOURLY_HISTORY

RIDGE_PENALTY = 1.0
MIN_GRID_ROWS = 48
LASSO_ALPHAS = (1, 100, 10_000, 1_000_000)

MIN_DAY_HOURS = 12
MIN_EXPECTED_MWH = 1.0
LOW_YIELD_THRESHOLD = 0.8


def _with_grid_model(df: DataFrame) -> DataFrame:
    """Add per-grid ridge ``coefficients`` and ``fitted`` values, dropping grids with too few rows."""
    models_df = linear.fit_ridge(df, GRID_KEYS, RIDGE_PENALTY, MIN_GRID_ROWS)
    return join_lookup(df, models_df, GRID_KEYS).withColumn(
        "fitted", linear.linear_prediction(col("coefficients"))
    )


def fit_ridge_per_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of output on irradiance for each grid with at least 48 complete hourly rows."""
    coefficients = [
        first(col("coefficients")[i]).alias(name)
        for i, name in enumerate(linear.COEFFICIENT_NAMES)
    ]
    rmse = root_mean_square(col(LABEL) - col("fitted"))
    fitted_df = _with_grid_model(load_complete_history(spark, data_dir))
    return fitted_df.groupBy(*GRID_KEYS).agg(
        count("*").alias("n_rows"), *coefficients, rmse.alias("rmse")
    )


def underperforming_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a grid produced under 80% of the output predicted from irradiance, e.g. due to curtailment."""
    return (
        _with_grid_model(load_complete_history(spark, data_dir))
        .groupBy("grid_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_hours"),
            F.sum(LABEL).alias("actual_mwh"),
            F.sum(clip_negative("fitted")).alias("expected_mwh"),
        )
        .withColumn("yield_ratio", try_divide("actual_mwh", "expected_mwh"))
        .filter(
            (col("n_hours") >= MIN_DAY_HOURS) & (col("expected_mwh") > MIN_EXPECTED_MWH)
        )
        .filter(col("yield_ratio") < LOW_YIELD_THRESHOLD)
    )


def fit_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lasso regularisation path over all grids to identify which irradiance features are needed."""
    results = []
    if moments := linear.pooled_moments(load_complete_history(spark, data_dir)):
        for alpha in LASSO_ALPHAS:
            coefficients = moments.lasso(alpha)
            results.append(
                (
                    alpha,
                    moments.n_rows,
                    *coefficients,
                    moments.lasso_cost(coefficients, alpha),
                )
            )
    columns_ddl = double_columns_ddl([*linear.COEFFICIENT_NAMES, "objective"])
    return create_small_dataframe(
        spark, results, f"alpha bigint, n_rows bigint, {columns_ddl}"
    )


def fill_missing_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing national solar output from irradiance, preserving observed values.

    Installed capacity differs by grid, so each has its own ridge model. Grids with too few labeled
    rows fall back to a model pooled across all grids.
    """
    history_df = drop_incomplete(
        apply_bounds(HOURLY_HISTORY.read(spark, data_dir)), FEATURES
    )
    labeled_df = drop_incomplete(history_df, [LABEL])
    moments = linear.pooled_moments(labeled_df)
    pooled_coefficients = (
        moments.ridge(RIDGE_PENALTY)
        if moments
        else np.zeros(len(linear.COEFFICIENT_NAMES))
    )
    models_df = linear.fit_ridge(labeled_df, GRID_KEYS, RIDGE_PENALTY, MIN_GRID_ROWS)
    return (
        join_lookup(history_df, models_df, GRID_KEYS, "left")
        .withColumn(
            "fitted",
            linear.linear_prediction(
                coalesce("coefficients", lit(pooled_coefficients.tolist()))
            ),
        )
        .withColumn("estimate_mw", clip_to_range("fitted", UPPER_BOUNDS[LABEL]))
        .select(
            *GRID_HOUR_KEYS,
            "estimate_mw",
            isnull(LABEL).alias("is_estimated"),
            coalesce(LABEL, "estimate_mw").alias("filled_mw"),
        )
    )
