"""Data skew detection, and aggregations and joins that handle keys too large for one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode_outer,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from sunloom.operators.reshape import union_by_name
from sunloom.session import shuffle_partitions
from sunloom.storage.workspace import checkpoint_and_measure

# A group of up to this many rows is never worth splitting.
SMALL_GROUP_ROWS = 50_000
BROADCAST_BYTES = 64 * 2**20
# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
# Target rows per task when grouping by near-unique keys, since the task holds them all in memory.
ROWS_PER_TASK = 300_000

_BUCKETS_PER_TASK = 16
_SIZE_BUCKETS = 2**14
_ID_BUCKETS = 2**10
_ROW_OVERHEAD_BYTES = 64


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups known to fit in one task and potentially skewed groups (None if there are none).

    Rows are counted per hash bucket rather than per key. This gives an upper bound on each group's size
    and shuffles only a few counts per task, regardless of key cardinality. If the unskewed side is large,
    it is repartitioned by key into as many partitions as its row count requires.
    """
    n_tasks = shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*keys), n_tasks * _BUCKETS_PER_TASK)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(SMALL_GROUP_ROWS, sum(bucket_sizes.values()) / n_tasks)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    unskewed_df, skewed_df = (
        (df.filter(~bucket.isin(hot_buckets)), df.filter(bucket.isin(hot_buckets)))
        if hot_buckets
        else (df, None)
    )
    n_unskewed = sum(size for size in bucket_sizes.values() if size <= skew_threshold)
    if n_unskewed > ROWS_PER_TASK:
        unskewed_df = unskewed_df.repartition(
            estimate_task_count(df.sparkSession, n_unskewed), *keys
        )
    return unskewed_df, skewed_df


def collapse_hot_duplicates(df: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Drop exact duplicates in hot hash buckets and return the result with its row count.

    Near-unique IDs fill hash buckets evenly, so only rows in oversized buckets are shuffled.
    Duplicates in other buckets are kept.
    """
    bucket = pmod(xxhash64(id_col), _ID_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) // _ID_BUCKETS + SMALL_GROUP_ROWS
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    n_unskewed = sum(size for size in bucket_sizes.values() if size <= skew_threshold)
    if not hot_buckets:
        return df, n_unskewed
    deduplicated, metrics = checkpoint_and_measure(
        df.filter(bucket.isin(hot_buckets)).distinct(), n_rows=count("*")
    )
    return (
        union_by_name([df.filter(~bucket.isin(hot_buckets)), deduplicated]),
        n_unskewed + metrics["n_rows"],
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to use every core with at most about ``ROWS_PER_TASK`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def apply_in_bounded_tasks(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *groupings: Sequence[str],
    regroup: Sequence[str] = (),
) -> DataFrame:
    """Apply a grouped transformation, scaling the task count with the input to keep task size bounded.

    With mostly distinct keys, map-side aggregation saves nothing and holds an entire input split in
    memory, and tasks sized by compressed bytes get millions of rows. Rows are therefore counted and
    repartitioned up front, by the first of ``groupings`` under which their group fits in one task.
    ``transform`` must be valid for each of these groupings. Rows that fit under none, such as heavily
    duplicated ones, fall back to map-side aggregation.

    If ``regroup`` is given, the result is repartitioned by those columns to bound downstream task size.
    """
    results, n_rows, spark = [], 0, df.sparkSession
    for keys in groupings:
        bucket = pmod(xxhash64(*keys), _SIZE_BUCKETS)
        counts = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
        bucket_sizes = dict(zip(counts["bucket"], counts["count"]))
        n_rows = n_rows or sum(bucket_sizes.values())
        skew_threshold = max(ROWS_PER_TASK, _BUCKETS_PER_TASK * n_rows / _SIZE_BUCKETS)
        hot_buckets = [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        ]
        n_unskewed = sum(
            size for size in bucket_sizes.values() if size <= skew_threshold
        )
        n_tasks = estimate_task_count(spark, n_unskewed)
        if not hot_buckets:
            results.append(transform(df.repartition(n_tasks, *keys)))
            break
        if n_unskewed:
            results.append(
                transform(
                    df.filter(~bucket.isin(hot_buckets)).repartition(n_tasks, *keys)
                )
            )
        df = df.filter(bucket.isin(hot_buckets))
    else:
        results.append(transform(df))
    n_tasks = estimate_task_count(spark, n_rows)
    return (
        union_by_name(results).repartition(n_tasks, *regroup)
        if regroup
        else union_by_name(results)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], largest: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split rows into groups of at most ``SMALL_GROUP_ROWS`` and larger groups. Keys must be non-null.

    A side is None if all rows are on the other, so callers can skip its query plan. ``largest`` is an
    optional upper bound on group size; the count is skipped if it shows that every group is small.
    """
    if largest is not None and largest <= SMALL_GROUP_ROWS:
        return df, None
    size_flags = df.groupBy(*keys).agg(
        (count("*") > SMALL_GROUP_ROWS).alias("_is_large")
    )
    any_large, all_large = size_flags.agg(
        bool_or("_is_large"), bool_and("_is_large")
    ).first()
    if not any_large:
        return df, None
    if all_large:
        return None, df
    flagged = join_lookup(df, size_flags.filter("_is_large"), keys, "left")
    return flagged.filter("_is_large IS NULL").drop("_is_large"), flagged.filter(
        "_is_large"
    ).drop("_is_large")


def salt_column(df: DataFrame) -> Column:
    """Return a salt hashed from the row's values and partition ID, stable across task retries.

    The partition ID spreads exact duplicates. Columns containing maps or variants are excluded because
    Spark cannot hash them.
    """
    hashable_cols = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name}`" for name in hashable_cols), spark_partition_id())


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values, such as a mean or a file's header, onto the group's rows (inner or left).

    The lookup is checkpointed and its size estimated. A small lookup is broadcast to avoid shuffling
    ``df``. A large one uses a shuffle join with salted hot keys.
    """
    lookup, metrics = checkpoint_and_measure(
        lookup, n_bytes=F.sum(expr(_row_size_sql(lookup.schema)))
    )
    if (metrics["n_bytes"] or 0) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join (inner or left), salting the hot keys of ``df`` to spread them across tasks.

    Only the lookup rows for hot keys are replicated, with the number of salts based on each key's row count.
    """
    keys = list(keys)
    max_salts = lit(shuffle_partitions(df.sparkSession) * _BUCKETS_PER_TASK)
    key_counts = df.groupBy(*keys).count().filter(col("count") > SMALL_GROUP_ROWS)
    top_keys = key_counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS)
    hot_keys, metrics = checkpoint_and_measure(
        top_keys.select(
            *keys,
            least(ceil(col("count") / SMALL_GROUP_ROWS), max_salts).alias("_salts"),
        ),
        n_keys=count("*"),
    )
    if not metrics["n_keys"]:
        return df.join(lookup, keys, how)

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_side.join(broadcast(hot_keys), keys, "left")
        return (
            with_salt_counts.withColumn("_salt", salt)
            .fillna(0, ["_salt"])
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(salt_column(df), "_salts"))
    replicated_lookup = add_salt(
        lookup, explode_outer(expr("sequence(0L, _salts - 1)"))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates a row's size in a hash table, in bytes. Assumes arrays and maps hold numbers."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(schema))]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        match field.dataType:
            case StringType():
                size_exprs.append(f"coalesce(octet_length({name}), 0)")
            case ArrayType():
                size_exprs.append(f"coalesce(8 * array_size({name}), 0)")
            case MapType():
                size_exprs.append(f"coalesce(16 * array_size(map_keys({name})), 0)")
            case StructType():
                size_exprs.append(_row_size_sql(field.dataType, f"{name}."))
    return " + ".join(size_exprs)
