"""Clip or null out values that fall outside physical limits."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from sunloom.functions import ColumnOrName, as_column
from sunloom.functions.numbers import is_finite
from sunloom.measures import UPPER_BOUNDS, MEASURES


def clip_negative(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest(value, 0)``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def null_above(value: ColumnOrName, upper_bound: float) -> Column:
    """Replace values strictly greater than ``upper_bound`` with null."""
    value = as_column(value)
    return when(value <= upper_bound, value)


def clip_to_range(value: ColumnOrName, upper_bound: float) -> Column:
    """Clip an estimate to the range [0, ``upper_bound``], preserving nulls."""
    value = as_column(value)
    return when(value > upper_bound, upper_bound).otherwise(clip_negative(value))


def apply_bounds(
    df: DataFrame,
    columns: Iterable[str] = MEASURES,
    upper_bounds: Mapping[str, float] = UPPER_BOUNDS,
) -> DataFrame:
    """Clip negatives to 0 and null out values that are non-finite or above their upper bound. No rows are dropped.

    Columns missing from ``df`` are ignored. Columns without an upper bound skip that check.
    """

    def clean_column(name: str) -> Column:
        value = null_above(name, upper_bounds[name]) if name in upper_bounds else name
        return when(is_finite(name), clip_negative(value))

    existing_columns = set(df.columns)
    return df.withColumns(
        {name: clean_column(name) for name in columns if name in existing_columns}
    )
