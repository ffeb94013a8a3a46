"""Exact quantiles and box plot statistics per key and measure, for groups of any size.

Spark's built-in ``percentile`` holds an entire group in one task's memory, so this module splits groups
by size first. Small groups are sorted as arrays, which is several times faster than a window. Large
groups are aggregated to value counts, which are then ranked across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    first,
    floor,
    isnull,
    size,
    sort_array,
    when,
)

from sunloom.functions.numbers import FLOAT_TOLERANCE
from sunloom.operators.ranking import add_running_totals_by_range
from sunloom.operators.reshape import aggregate_to_long, to_long_non_null, union_by_name
from sunloom.operators.skew import join_lookup, split_by_group_size
from sunloom.storage.workspace import checkpoint

# Maps each output column to a function giving its 1-based, possibly fractional rank in a group of n values.
RankRules = Mapping[str, Callable[[Column], Column]]

IQR_MULTIPLIER = 1.5


def quantile_rank(probability: float) -> Callable[[Column], Column]:
    """Return the rank rule for a linearly interpolated quantile (Hyndman and Fan type 7)."""
    return lambda n: (n - 1) * probability + 1


def _hinge_depth(n: Column) -> Column:
    return floor((n + 3) / 2) / 2


MEDIAN = {"median_value": quantile_rank(0.5)}
QUARTILES = {"q1": quantile_rank(0.25), **MEDIAN, "q3": quantile_rank(0.75)}
TUKEY_HINGES = {"q1": _hinge_depth, **MEDIAN, "q3": lambda n: n + 1 - _hinge_depth(n)}


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], rules: RankRules
) -> DataFrame:
    """Compute the interpolated value at each rule's rank, for each key and ``measure`` with non-null values."""
    small_df, large_df = split_by_group_size(df, keys)
    results = []
    if small_df is not None:
        results.append(
            _quantiles_from_arrays(small_df, keys, measures, rules).drop("values")
        )
    if large_df is not None:
        results.append(
            _quantiles_from_counts(
                _count_values(large_df, keys, measures), [*keys, "measure"], rules
            )
        )
    return union_by_name(results)


def compute_exact_box_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    rules: RankRules,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute box plot statistics using the ``QUARTILES`` or ``TUKEY_HINGES`` rules.

    Returns the same columns as ``add_whiskers_and_outlier_counts``. ``max_group_size`` is an optional
    upper bound on the rows per key, for callers that have already counted them.
    """
    group_keys = [*keys, "measure"]
    small_df, large_df = split_by_group_size(df, keys, max_group_size)
    results = []
    if small_df is not None:
        quartiles = _quantiles_from_arrays(small_df, keys, measures, rules).withColumns(
            _fence_columns()
        )
        with_inliers = quartiles.withColumn(
            "inside", F.filter("values", lambda value: _outlier_side(value).isNull())
        )
        results.append(
            with_inliers.select(
                *group_keys,
                size("values").cast("long").alias("n_values"),
                array_min("inside").alias("lower_whisker"),
                *rules,
                array_max("inside").alias("upper_whisker"),
                (size("values") - size("inside")).cast("long").alias("n_outliers"),
            )
        )
    if large_df is not None:
        counts = _count_values(large_df, keys, measures)
        results.append(
            add_whiskers_and_outlier_counts(
                counts,
                _quantiles_from_counts(counts, group_keys, rules),
                group_keys,
                col("count"),
            )
        )
    return union_by_name(results)


def add_whiskers_and_outlier_counts(
    df: DataFrame, quartiles: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``n_values``, whiskers (the min and max within the fences) and ``n_outliers`` to each group's quartiles."""
    is_inlier = isnull("side")
    inlier_value = when(is_inlier, col("value"))
    return (
        with_fences(df, quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("n_values"),
            F.min(inlier_value).alias("lower_whisker"),
            *(first(name).alias(name) for name in QUARTILES),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(weight)).alias("n_outliers"),
        )
    )


def with_fences(df: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each ``value`` to its group's quartiles, ``low_fence`` and ``high_fence``, and flag outliers in ``side``."""
    return join_lookup(df, quartiles.withColumns(_fence_columns()), keys).withColumn(
        "side", _outlier_side(col("value"))
    )


def _fence_columns() -> dict[str, Column]:
    margin = f"{IQR_MULTIPLIER} * (q3 - q1)"
    return {"low_fence": expr(f"q1 - {margin}"), "high_fence": expr(f"q3 + {margin}")}


def _outlier_side(value: Column) -> Column:
    return when(value < col("low_fence") - FLOAT_TOLERANCE, "low").when(
        value > col("high_fence") + FLOAT_TOLERANCE, "high"
    )


def _quantiles_from_arrays(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], rules: RankRules
) -> DataFrame:
    def interpolate_at(rank: Column) -> Column:
        lower, upper = (
            element_at("values", round_fn(rank).cast("int"))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (rank % 1)

    array_aggs = {
        name: [sort_array(collect_list(name)).alias("values")] for name in measures
    }
    sorted_values = aggregate_to_long(df, keys, array_aggs).filter("size(values) > 0")
    return sorted_values.withColumns(
        {name: interpolate_at(rule(size("values"))) for name, rule in rules.items()}
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return checkpoint(
        to_long_non_null(df, keys, measures).groupBy(*keys, "measure", "value").count()
    )


def _quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], rules: RankRules
) -> DataFrame:
    cumulative_count = col("running")
    value = col("value")

    def interpolate_at(rank: Column) -> Column:
        lower, upper = (
            F.min(when(cumulative_count >= round_fn(rank), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(rank % 1)

    ranked = add_running_totals_by_range(counts, keys, "value", "count")
    return ranked.groupBy(*keys).agg(
        *(
            interpolate_at(rule(col("total"))).alias(name)
            for name, rule in rules.items()
        )
    )
