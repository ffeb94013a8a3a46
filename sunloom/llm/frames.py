"""DataFrame helpers shared by the corpus operators."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from sunloom.functions.draws import deterministic_uniform
from sunloom.session import shuffle_partitions


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_packed")
    return (
        df.withColumn(struct_col, struct)
        .withColumns({field: col(struct_col)[field] for field in fields})
        .drop(struct_col)
    )


def bounded_sample(
    df: DataFrame, key_col: str, n_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` rows by lowest seeded key hash, independent of partitioning.

    Rows are pre-filtered by a threshold so that only about twice ``max_rows`` are sorted.
    """
    random_value = deterministic_uniform([key_col], seed)
    return (
        df.filter(random_value * n_rows < 2 * max_rows)
        .orderBy(random_value, key_col)
        .limit(max_rows)
    )


def with_hash_ordered_offsets(
    df: DataFrame, group_col: str, sort_hash: Column, amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``amount`` within each group, ordered by a 64-bit hash.

    The top bits of the hash split each group into equal-width buckets, at least two per task. Buckets are
    summed in parallel and only their totals are combined, which handles skewed groups. ``group_col`` must
    not be null. Rows with the same hash get consecutive offsets. The input is scanned twice.
    """
    bucket_col = unique_column_name(df, "_range")
    base_col = unique_column_name(df, "_before")
    n_bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed = df.withColumn(bucket_col, shiftright(sort_hash, 64 - n_bits))
    totals = bucketed.groupBy(group_col, bucket_col).agg(F.sum(amount).alias(base_col))
    bucket_offsets = totals.withColumn(
        base_col,
        F.sum(base_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - col(base_col),
    )
    running_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(sort_hash)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col(base_col) + F.sum(amount).over(running_window) - amount
    return (
        bucketed.join(bucket_offsets, [group_col, bucket_col])
        .withColumn(output_col, offset)
        .drop(bucket_col, base_col)
    )


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value that may use this package's classes, even if executors lack the package."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Spark broadcasts use plain pickle, which serializes classes by reference."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
