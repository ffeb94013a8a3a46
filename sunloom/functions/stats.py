"""Aggregate functions that return null, rather than an error or numerical noise, when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from sunloom.functions import ColumnOrName, as_column

# Approximate relative rounding error between means of identical values.
_RELATIVE_TOLERANCE = 1e-13


def has_variance(value: ColumnOrName) -> Column:
    """Check whether the group's values differ by more than floating-point summation error."""
    max_value = F.max(value)
    return max_value - F.min(value) > F.abs(max_value) * _RELATIVE_TOLERANCE


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over non-null pairs, or null if there are fewer than two or either column is constant."""
    x, y = _complete_pairs(x, y)
    return when(
        has_variance(x) & has_variance(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def trend_line(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return the slope and intercept of the least-squares fit of y on x; both are null if x is constant."""
    x, y = _complete_pairs(x, y)
    slope = when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))
    return slope, avg(y) - slope * avg(x)


def _complete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def mean_absolute(error: ColumnOrName) -> Column:
    """Return the mean absolute error (MAE)."""
    return avg(F.abs(error))


def root_mean_square(error: ColumnOrName) -> Column:
    """Return the root mean squared error (RMSE)."""
    error = as_column(error)
    return sqrt(avg(error * error))


def error_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` over non-null pairs; ``r2`` is null if the actual values are constant."""
    error = as_column(actual) - as_column(predicted)
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(actual))
    return [
        mean_absolute(error).alias("mae"),
        root_mean_square(error).alias("rmse"),
        when(has_variance(actual), 1 - unexplained_variance_ratio).alias("r2"),
    ]
