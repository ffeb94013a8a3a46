"""Time-based shifts of hourly series. ``lag`` and ``lead`` use row offsets, which are wrong across gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
)

from sunloom.functions.times import HOUR_SECONDS, MICROS_PER_SECOND, add_hours

_HOUR_MICROS = HOUR_SECONDS * MICROS_PER_SECOND
_BLOCK_MICROS = 2_048 * _HOUR_MICROS


def join_shifted_values(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    column_map: Mapping[str, str],
    offset_hours: Column | int,
) -> DataFrame:
    """Join the values of ``series`` from exactly ``offset_hours`` after each row, renamed using ``column_map``.

    Values are null where the series has no such hour. The join key includes the hour, which avoids skew.
    """
    lookup = series.select(
        *keys,
        col("hour_ts").alias("_at"),
        *(col(old).alias(new) for old, new in column_map.items()),
    )
    return (
        df.withColumn("_at", add_hours("hour_ts", offset_hours))
        .join(lookup, [*keys, "_at"], "left")
        .drop("_at")
    )


def expand_lags(
    series: DataFrame, keys: Sequence[str], measure: str, lags: Sequence[int]
) -> DataFrame:
    """Return one row per input row and lag, with ``shifted`` holding the measure exactly ``lag_hours`` later.

    The series is shuffled once for all lags. Windows are partitioned into time blocks rather than whole
    series, and rows near a block boundary are replicated into the adjacent block.
    """
    max_lag_micros = max(map(abs, lags)) * _HOUR_MICROS
    ts_micros = col("_at")
    blocks = sequence(
        floor((ts_micros - max_lag_micros) / _BLOCK_MICROS),
        floor((ts_micros + max_lag_micros) / _BLOCK_MICROS),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(ts_micros)

    def build_lag_struct(lag: int) -> Column:
        lag_window = block_window.rangeBetween(lag * _HOUR_MICROS, lag * _HOUR_MICROS)
        return struct(
            lit(lag).alias("lag_hours"),
            F.max(measure).over(lag_window).alias("shifted"),
        )

    return (
        series.withColumn("_at", unix_micros("hour_ts"))
        .withColumn("_block", explode(blocks))
        .withColumn("_found", array(*map(build_lag_struct, lags)))
        .filter(col("_block") == floor(ts_micros / _BLOCK_MICROS))
        .select(*series.columns, inline("_found"))
    )
