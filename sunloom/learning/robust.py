"""Outlier-robust Huber regression on daily means."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from sunloom.functions.stats import has_variance
from sunloom.measures import GHI, GRID_KEYS, SOLAR
from sunloom.profiling.describe import daily_means
from sunloom.sources.tables import HOURLY_HISTORY

# Huber's constant: 95% as efficient as least squares when errors are normal.
HUBER_SCALE = 1.345
MIN_DAYS = 3

_MAX_ITERATIONS = 10_000
_CONVERGENCE_TOLERANCE = 1e-11


def huber_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Fit a line by iteratively reweighted least squares; return (``delta``, slope, intercept, mean Huber loss).

    The loss is quadratic for residuals up to ``delta`` and linear beyond it. ``delta`` is
    ``HUBER_SCALE`` times the RMSE of the ordinary least-squares fit.
    """

    def fit_weighted(weights: np.ndarray) -> tuple[float, float, np.ndarray]:
        x_mean = weights @ x / weights.sum()
        y_mean = weights @ y / weights.sum()
        weighted_deviations = weights * (x - x_mean)
        slope = (
            weighted_deviations @ (y - y_mean) / (weighted_deviations @ (x - x_mean))
        )
        return slope, y_mean - slope * x_mean, np.abs(y - y_mean - slope * (x - x_mean))

    slope, intercept, abs_errors = fit_weighted(np.ones(len(x)))
    delta = HUBER_SCALE * np.sqrt(np.mean(abs_errors**2))
    for _ in range(_MAX_ITERATIONS if delta > 0 else 0):
        prev_abs_errors = abs_errors
        slope, intercept, abs_errors = fit_weighted(
            delta / np.maximum(abs_errors, delta)
        )
        if (
            np.abs(abs_errors - prev_abs_errors).max()
            <= _CONVERGENCE_TOLERANCE * np.abs(y).max()
        ):
            break
    losses = np.where(
        abs_errors <= delta, abs_errors**2 / 2, delta * (abs_errors - delta / 2)
    )
    return delta, slope, intercept, losses.mean()


def robust_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of daily output on daily global irradiance for each grid.

    Spark aggregates each grid to one point per day, so a fit iterates over at most 366 points per year.
    """

    @pandas_udf("delta double, slope double, intercept double, loss double")
    def fit_huber(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(huber_line, xs, ys), columns=["delta", "slope", "intercept", "loss"]
        )

    points = sort_array(collect_list(struct("utc_day", GHI, SOLAR)))
    return (
        daily_means(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS)
        .groupBy(*GRID_KEYS)
        .agg(
            count("*").alias("n_days"),
            has_variance(GHI).alias("has_slope"),
            points.alias("points"),
        )
        .where((col("n_days") >= MIN_DAYS) & col("has_slope"))
        .select(
            "grid_id",
            "n_days",
            fit_huber(f"points.{GHI}", f"points.{SOLAR}").alias("line"),
        )
        .select("grid_id", "n_days", "line.*")
    )
