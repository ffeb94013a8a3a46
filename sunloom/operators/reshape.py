"""Union and unpivot helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_long(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot ``measures`` into ``measure`` and ``value`` columns, keeping null values."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def to_long_non_null(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot with ``to_long`` and drop null values."""
    return to_long(df, keys, measures).filter(isnotnull("value"))


def aggregate_to_long(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[object, Sequence[Column]],
    label: str = "measure",
) -> DataFrame:
    """Aggregate to one row per key and entry of ``aggregates``.

    Every entry must produce the same column names in the same order. The input is aggregated in wide
    format and only the results are unpivoted.
    """
    entries = [
        struct(lit(name).alias(label), *columns) for name, columns in aggregates.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*entries).alias("_entries"))
        .select(*keys, inline("_entries"))
    )
