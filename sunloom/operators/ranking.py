"""Row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id, struct

from sunloom.operators.skew import join_lookup, salt_column, split_skewed_groups
from sunloom.storage.workspace import checkpoint


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str | None = None
) -> DataFrame:
    """Add ``running``, ``total`` and ``lowest`` columns per group, ordered by ascending ``order_col``.

    ``running`` is the cumulative sum of ``weight_col`` including the current row, or the row number if
    no weight is given. ``total`` is the group's total weight and ``lowest`` its minimum ``order_col``.
    Null keys are grouped together, and ties are broken arbitrarily.
    """
    unskewed_df, skewed_df = split_skewed_groups(df, keys)
    result = _add_running_totals_by_window(unskewed_df, keys, order_col, weight_col)
    return (
        result
        if skewed_df is None
        else result.unionByName(
            add_running_totals_by_range(skewed_df, keys, order_col, weight_col)
        )
    )


def _add_running_totals_by_window(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str | None
) -> DataFrame:
    """Compute ``add_running_totals`` with a single shuffle, for groups known to fit in one task each."""
    weight = weight_col or lit(1)
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running": F.sum(weight).over(running_window),
            "total": F.sum(weight).over(full_window),
            "lowest": F.min(order_col).over(running_window),
        }
    )


def add_running_totals_by_range(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str | None
) -> DataFrame:
    """Compute ``add_running_totals`` for groups that are too large for one task.

    Range partitioning splits each group into consecutive, evenly sized chunks. Each chunk is summed
    independently, so the group-level window only processes one summary row per chunk.
    """
    partitioned = checkpoint(
        df.withColumn("_tie", salt_column(df))
        .repartitionByRange(*keys, order_col, "_tie")
        .drop("_tie")
        .withColumn("_piece", struct(*keys, spark_partition_id().alias("_range")))
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys))
    summaries = (
        partitioned.groupBy("_piece")
        .agg(
            F.sum(weight_col or lit(1)).alias("amount"),
            F.min(order_col).alias("lowest"),
        )
        .select(
            "_piece",
            (
                F.sum("amount").over(group_window.orderBy("_piece._range"))
                - col("amount")
            ).alias("_carried"),
            F.sum("amount").over(group_window).alias("total"),
            F.min("lowest").over(group_window).alias("lowest"),
        )
    )
    local_totals = _add_running_totals_by_window(
        partitioned, ["_piece"], order_col, weight_col
    ).drop("total", "lowest")
    joined = join_lookup(local_totals, summaries, ["_piece"])
    return joined.withColumn("running", col("running") + col("_carried")).drop(
        "_piece", "_carried"
    )


def rank_with_tolerance(
    df: DataFrame, keys: Sequence[str], value_col: str, tolerance: float
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group whose value is higher by more than ``tolerance``.

    To avoid pairwise comparisons, each row emits two events: a probe at its value plus the tolerance,
    and a counter at its value. The rank is derived from the counters preceding the probe in descending order.
    """
    sort_key = -col(value_col)
    probe = struct((sort_key - tolerance).alias("at"), lit(0).alias("counts"))
    counter = struct(sort_key.alias("at"), lit(1).alias("counts"))
    events = df.withColumn("_event", explode(array(probe, counter)))
    probe_totals = add_running_totals(events, keys, "_event", "_event.counts").filter(
        "_event.counts = 0"
    )
    return probe_totals.select(*df.columns, (col("running") + 1).alias("rank"))
