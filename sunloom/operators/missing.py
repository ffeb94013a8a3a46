"""Missing-value handling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def null_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null so they do not propagate into means and sums."""
    return df.withColumns(
        {
            name: expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")
            for name in columns
        }
    )


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
