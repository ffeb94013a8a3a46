"""Z-scores within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev_samp, try_divide, when

from sunloom.functions.stats import has_variance
from sunloom.operators.skew import join_lookup


def standardise(
    df: DataFrame, keys: Sequence[str], column_map: Mapping[str, str]
) -> DataFrame:
    """Add the z-score of each column in ``column_map`` under its mapped name, which may overwrite the input.

    A z-score is the value minus the group mean, divided by the group's sample standard deviation. It is
    null for null values and for groups with fewer than two distinct values.
    """
    moments = {}
    for name in column_map:
        moments[f"_mean_{name}"] = avg(name)
        moments[f"_sd_{name}"] = when(has_variance(name), stddev_samp(name))
    group_stats = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in moments.items())
    )
    z_scores = {
        output_col: try_divide(col(name) - col(f"_mean_{name}"), f"_sd_{name}")
        for name, output_col in column_map.items()
    }
    return join_lookup(df, group_stats, keys).withColumns(z_scores).drop(*moments)
