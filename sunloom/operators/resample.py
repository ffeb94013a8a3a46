"""Resample irregular readings, timestamped by ``reading_ts``, to one row per series and UTC hour.

Readings are shuffled once into partitions of bounded size. Dense series are partitioned by hour and
heavily duplicated readings are aggregated map-side, so both are spread across all tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from sunloom.functions.times import floor_hour, to_epoch_hour, from_epoch_hour
from sunloom.operators.duplicates import collapse_mean
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.skew import join_lookup, apply_in_bounded_tasks
from sunloom.storage.workspace import checkpoint_and_measure


def with_hour(readings: DataFrame) -> DataFrame:
    """Drop readings without a timestamp and add ``hour_ts``, the timestamp truncated to the hour."""
    return drop_incomplete(readings, ["reading_ts"]).withColumn(
        "hour_ts", floor_hour("reading_ts")
    )


def by_whole_hours(
    readings: DataFrame,
    keys: Sequence[str],
    step: Callable[[DataFrame], DataFrame],
    regroup: Sequence[str] = (),
) -> DataFrame:
    """Apply ``step``, which must group by at least ``keys`` and ``hour_ts``, to readings where these are non-null.

    Series that share the first key, such as a grid's regions, are co-located if they fit in one task. The result
    is repartitioned by ``regroup`` (default: ``keys``), so downstream gap filling also runs in bounded tasks.
    """
    hourly_keys = [*keys, "hour_ts"]
    valid_readings = drop_incomplete(with_hour(readings), [*keys, "reading_ts"])
    return apply_in_bounded_tasks(
        valid_readings, step, hourly_keys[:1], hourly_keys, regroup=regroup or keys
    )


def hourly_mean(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean per key and hour, with the row count in ``n_rows``."""
    return collapse_mean(with_hour(readings), [*keys, "hour_ts"], measures)


def hourly_mean_of_instants(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    regroup: Sequence[str] = (),
) -> DataFrame:
    """Average per timestamp and then per hour, so the hour's ``n_instants`` timestamps have equal weight.

    A reading delivered ten times would otherwise dominate the ``n_rows`` rows of its hour.
    ``regroup`` names the columns that the caller groups by next, if they differ from ``keys``.
    """
    means = [avg(name).alias(name) for name in measures]
    counts = [count("*").alias("n_instants"), F.sum("n_rows").alias("n_rows")]

    def resample(df: DataFrame) -> DataFrame:
        timestamp_means = df.groupBy(*keys, "hour_ts", "reading_ts").agg(
            *means, count("*").alias("n_rows")
        )
        return timestamp_means.groupBy(*keys, "hour_ts").agg(*means, *counts)

    return by_whole_hours(readings, keys, resample, regroup)


def filter_to_changed_hours(
    readings: DataFrame, changed: DataFrame, hourly_keys: Sequence[str]
) -> DataFrame:
    """Keep readings in the same series and hour as a changed reading. The time range is pushed down to the scan."""
    epoch_hour = to_epoch_hour("hour_ts")
    changed_hours = with_hour(changed).select(*hourly_keys).distinct()
    changed_hours, bounds = checkpoint_and_measure(
        changed_hours, start=F.min(epoch_hour), end=F.max(epoch_hour) + 1
    )
    start, end = (
        from_epoch_hour(lit(bounds[name]).cast("long")) for name in ("start", "end")
    )
    return join_lookup(
        with_hour(readings.filter(col("reading_ts").between(start, end))),
        changed_hours,
        hourly_keys,
    )
