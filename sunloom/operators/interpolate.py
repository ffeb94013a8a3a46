"""Gap filling for hourly time series by linear interpolation.

The input has one row per series and ``hour_ts``, so each window partition holds at most 8,784 rows
per year of history, regardless of the source's reporting frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    least,
    min_by,
    struct,
    unix_seconds,
    when,
)

from sunloom.functions.times import to_epoch_hour, from_epoch_hour
from sunloom.operators.ranges import expand_range
from sunloom.operators.skew import join_lookup


def interpolate_between(
    prev_anchor: Column, next_anchor: Column, hour: Column
) -> Column:
    """Linearly interpolate the value at ``hour`` between two anchors, each a struct of ``hour`` and ``value``."""
    delta = next_anchor["value"] - prev_anchor["value"]
    return prev_anchor["value"] + delta * (hour - prev_anchor["hour"]) / (
        next_anchor["hour"] - prev_anchor["hour"]
    )


def fill_hours(
    hourly: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    within: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add the missing hours between the first and last row of each series, and fill each measure.

    Gaps between two known values are interpolated, regardless of length. Trailing nulls are
    forward-filled and leading nulls stay null. ``is_added`` flags inserted rows, in which any other
    column is null, and ``<measure>_filled`` flags imputed values.

    Each row looks up its anchors and then expands into the hours up to the next row, which needs one
    shuffle and no calendar join. Very long gaps are expanded across multiple tasks.
    ``within`` limits the emitted hours to a (start, end) range of ``to_epoch_hour`` values.
    """
    other_columns = [
        name for name in hourly.columns if name not in (*keys, "hour_ts", *measures)
    ]
    series_window = Window.partitionBy(*keys).orderBy("_from")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start, hour = col("_from"), col("_hour")

    def make_anchor(name: str) -> Column:
        return when(
            isnotnull(name), struct(start.alias("hour"), col(name).alias("value"))
        )

    anchored_df = (
        hourly.withColumn("_from", to_epoch_hour("hour_ts"))
        .withColumns({name: make_anchor(name) for name in measures})
        .select(
            *keys,
            *other_columns,
            start,
            coalesce(lead(start).over(series_window) - 1, start).alias("_until"),
            *(
                last(name, ignorenulls=True)
                .over(running_window)
                .alias(f"_before_{name}")
                for name in measures
            ),
            *(
                expr(f"lead(`{name}`) IGNORE NULLS")
                .over(series_window)
                .alias(f"_after_{name}")
                for name in measures
            ),
        )
    )

    values, flags = [], []
    for name in measures:
        prev_anchor = col(f"_before_{name}")
        next_anchor = col(f"_after_{name}")
        is_filled = prev_anchor.isNotNull() & (hour > prev_anchor["hour"])
        interpolated = when(
            is_filled & next_anchor.isNotNull(),
            interpolate_between(prev_anchor, next_anchor, hour),
        )
        values.append(interpolated.otherwise(prev_anchor["value"]).alias(name))
        flags.append(is_filled.alias(f"{name}_filled"))

    return expand_range(anchored_df, "_from", "_until", "_hour", within).select(
        *keys,
        from_epoch_hour(hour).alias("hour_ts"),
        *values,
        *(when(hour == start, col(name)).alias(name) for name in other_columns),
        (hour > start).alias("is_added"),
        *flags,
    )


def find_affected_ranges(
    hourly: DataFrame, changes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each series in ``changes``, return the range ``from_ts`` to ``until_ts`` whose filled values may change.

    ``hourly`` must already include the changes, which may add hours and values but never delete them.
    A new value affects the range from the previous known value to the next one, or to the end of the
    series if there is none. A new hour at either end also affects the hours up to the adjacent row.
    """
    changed_ranges = changes.groupBy(*keys).agg(
        F.min("hour_ts").alias("from_ts"),
        F.max("hour_ts").alias("until_ts"),
        *(expr(f"count(`{name}`) > 0 AS `_has_{name}`") for name in measures),
    )
    prev_ts_sql = (
        "max(hour_ts) FILTER (WHERE hour_ts < from_ts AND `{}` IS NOT NULL)".format
    )
    next_ts_sql = (
        "min(hour_ts) FILTER (WHERE hour_ts > until_ts AND `{}` IS NOT NULL)".format
    )
    starts = ["min(from_ts)", prev_ts_sql("hour_ts")]
    ends = ["max(until_ts)", next_ts_sql("hour_ts")]
    for name in measures:
        starts.append(f"if(any(`_has_{name}`), {prev_ts_sql(name)}, NULL)")
        ends.append(
            f"if(any(`_has_{name}`), coalesce({next_ts_sql(name)}, max(hour_ts)), NULL)"
        )
    bounds = [
        least(*map(expr, starts)).alias("from_ts"),
        greatest(*map(expr, ends)).alias("until_ts"),
    ]
    return join_lookup(hourly, changed_ranges, keys).groupBy(*keys).agg(*bounds)


def fill_hours_within(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the ``fill_hours`` values between ``from_ts`` and ``until_ts``, which must be constant per series.

    Only the nearest row and the nearest non-null values on each side of the range are needed. Map-side
    aggregation reduces the remaining history to those rows, so it is neither shuffled nor sorted.
    """
    range_keys = [*keys, "from_ts", "until_ts"]
    in_range = expr("hour_ts BETWEEN from_ts AND until_ts")
    row = struct("hour_ts", *measures)
    offset = unix_seconds("hour_ts") - unix_seconds("from_ts")
    nearest_rows = [
        min_by(row, when(isnotnull(name), F.abs(offset)))
        for name in ("hour_ts", *measures)
    ]
    anchors = (
        df.filter(~in_range)
        .groupBy(*range_keys, (offset < 0).alias("is_before"))
        .agg(array_distinct(array_compact(array(*nearest_rows))).alias("rows"))
        .select(*range_keys, inline("rows"))
    )
    input_df = (
        df.filter(in_range)
        .select(*range_keys, "hour_ts", *measures)
        .unionByName(anchors)
    )
    filled_df = fill_hours(
        input_df,
        range_keys,
        measures,
        within=(to_epoch_hour("from_ts"), to_epoch_hour("until_ts")),
    )
    return filled_df.filter(in_range).select(*keys, "hour_ts", *measures)
