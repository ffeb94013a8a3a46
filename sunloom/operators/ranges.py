"""Operations on inclusive ranges of hours or days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from sunloom.functions import ColumnOrName, as_column
from sunloom.session import shuffle_partitions

_BLOCK_SIZE = 4_096


def expand_range(
    df: DataFrame,
    first: ColumnOrName,
    last: ColumnOrName,
    output_col: str,
    within: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    Ranges are exploded in blocks, so even a span of centuries never builds a large array. The first
    block stays in the row's partition; only additional blocks are shuffled across tasks.
    ``within`` clips each range to inclusive lower and upper bounds before it is exploded.
    """
    first = as_column(first)
    last = as_column(last)
    may_exceed_block = lit(True)
    if within:
        lower_bound, upper_bound = within
        first = greatest(first, lower_bound)
        last = least(last, upper_bound)
        # With narrow, constant bounds, this avoids recomputing the input to look for additional blocks.
        df = df.filter(first <= last)
        may_exceed_block = upper_bound >= lower_bound + _BLOCK_SIZE
    extra_block_start = explode(sequence(first + _BLOCK_SIZE, last, lit(_BLOCK_SIZE)))
    extra_blocks = df.filter(
        may_exceed_block & (last >= first + _BLOCK_SIZE)
    ).withColumn("_block", extra_block_start)
    # A few small rows explode into millions, so the partitions must not be coalesced.
    extra_blocks = extra_blocks.repartition(
        shuffle_partitions(df.sparkSession), "_block"
    )
    blocks = df.withColumn("_block", first).unionByName(extra_blocks)
    block_end = least(col("_block") + (_BLOCK_SIZE - 1), last)
    return blocks.withColumn(output_col, explode(sequence("_block", block_end))).drop(
        "_block"
    )


def subtract_day_ranges(
    requested: DataFrame, covered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal contiguous date ranges that are requested but not covered, per key.

    Both inputs and the result have ``first_day`` and ``last_day``. Ranges are never exploded into days
    or joined: a sweep line runs over endpoint counts, with at most one row per key and calendar day.
    """

    def to_endpoints(ranges: DataFrame, delta_col: str) -> DataFrame:
        start_event = struct(col("first_day").alias("day"), lit(1).alias(delta_col))
        end_event = struct(
            date_add("last_day", 1).alias("day"), lit(-1).alias(delta_col)
        )
        return ranges.filter("first_day <= last_day").select(
            *keys, inline(array(start_event, end_event))
        )

    day_window = Window.partitionBy(*keys).orderBy("day")
    is_missing = (F.sum("wanted").over(day_window) > 0) & (
        F.sum("covered").over(day_window) == 0
    )
    return (
        to_endpoints(requested, "wanted")
        .unionByName(to_endpoints(covered, "covered"), allowMissingColumns=True)
        .fillna(0, ["wanted", "covered"])
        .groupBy(*keys, "day")
        .agg(F.sum("wanted").alias("wanted"), F.sum("covered").alias("covered"))
        .withColumn("is_missing", is_missing)
        .withColumn("was_missing", lag("is_missing", default=False).over(day_window))
        .filter("is_missing != was_missing")
        .withColumn("last_day", date_sub(lead("day").over(day_window), 1))
        .filter("is_missing")
        .select(*keys, col("day").alias("first_day"), "last_day")
    )
