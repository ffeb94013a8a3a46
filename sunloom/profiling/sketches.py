"""Approximate statistics for tables too large to sort. Sketches merge map-side and have a fixed size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    row_number,
    spark_partition_id,
    xxhash64,
)

from sunloom.functions.draws import DEFAULT_SEED, deterministic_uniform
from sunloom.functions.times import hour_label, seconds_between, utc_day
from sunloom.measures import (
    GHI,
    GRID_KEYS,
    GRID_HOUR_KEYS,
    MEASURES,
    REGION_KEYS,
    SOLAR,
)
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.quantiles import QUARTILES, add_whiskers_and_outlier_counts
from sunloom.operators.reshape import to_long_non_null, union_by_name
from sunloom.profiling.describe import CURVE_MEASURES
from sunloom.sources.tables import FEEDS, HOURLY_HISTORY, REGIONAL_READINGS

# KLL quantile sketch sizes (Karnin, Lang and Liberty, 2016). Rank error is below 0.02% and 0.1%
# respectively at 99% confidence, a fifth of the error bounds that the jobs guarantee.
FINE_SKETCH_SIZE = 16_384
BOX_SKETCH_SIZE = 3_072
# 2^17 HyperLogLog buckets give a standard error of 0.3% in 64 kB.
SKETCH_PRECISION = 17

SCATTER_POINTS = 200

# With a million scan tasks, neither aggregation stage merges more than about a thousand sketches per key.
_TASK_GROUPS = 1_024


def _task_group() -> Column:
    """Bucket scan tasks by partition ID, so their sketches merge within each group and then across groups."""
    return (spark_partition_id() % _TASK_GROUPS).alias("task_group")


def sketch_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float], sketch_size: int
) -> DataFrame:
    """Return the exact count (``n_values``) and approximate quantiles (``estimates``) of ``value`` per key."""
    grouped = df.select("*", _task_group()).groupBy(*keys, "task_group")
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    return (
        grouped.agg(kll_sketch_agg_double("value", sketch_size).alias("sketch"))
        .groupBy(*keys)
        .agg(
            kll_sketch_get_n_double(merged_sketch).alias("n_values"),
            kll_sketch_get_quantile_double(
                merged_sketch, lit(list(probabilities))
            ).alias("estimates"),
        )
    )


def approx_percentiles(
    df: DataFrame, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_values`` and a percentile ``estimate`` of ``value`` per key and ``pct``."""
    estimates_by_pct = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        sketch_quantiles(
            df, [key], [pct / 100 for pct in percentiles], FINE_SKETCH_SIZE
        )
        .select(key, "n_values", explode(estimates_by_pct).alias("pct", "estimate"))
        .select(key, "pct", "n_values", "estimate")
    )


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each measure across all grids, with a rank error within 0.1%."""
    long_df = to_long_non_null(HOURLY_HISTORY.read(spark, data_dir), [], MEASURES)
    return approx_percentiles(long_df, "measure", (1, 25, 50, 75, 99))


def approx_hourly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per hour of day across all grids.

    Quartiles are approximate; whiskers and outlier counts are computed exactly from them.
    """
    group_keys = ["hour_of_day", "measure"]
    history = HOURLY_HISTORY.read(spark, data_dir).withColumn(
        "hour_of_day", hour_label("hour_ts")
    )
    long_df = to_long_non_null(history, ["hour_of_day"], CURVE_MEASURES)
    quartile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    quartiles = sketch_quantiles(
        long_df, group_keys, (0.25, 0.5, 0.75), BOX_SKETCH_SIZE
    ).select(*group_keys, *quartile_columns)
    return add_whiskers_and_outlier_counts(long_df, quartiles, group_keys, lit(1))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's arrival delay in seconds, to choose how long an hour should accept late data."""
    delay = seconds_between("reading_ts", "received_at").alias("value")
    delays = union_by_name(
        drop_incomplete(feed.read_raw(spark, data_dir), ["reading_ts"]).select(
            lit(source).alias("source"), delay
        )
        for source, feed in FEEDS.items()
    )
    percentiles = approx_percentiles(delays, "source", (50, 90, 95, 99))
    return percentiles.withColumnsRenamed({"n_values": "n_rows", "estimate": "delay_s"})


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the regional feed's rate of duplicate (region, timestamp) keys, per arrival day and overall.

    The overall figure merges the daily sketches, so a key received on several days counts once.
    """
    dedup_keys = [*REGION_KEYS, "reading_ts"]
    n_distinct_keys = least(
        hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_rows")
    )
    return (
        drop_incomplete(REGIONAL_READINGS.read_raw(spark, data_dir), dedup_keys)
        .select(*dedup_keys, utc_day("received_at").alias("day"), _task_group())
        .groupBy("day", "task_group")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(*dedup_keys), SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn(
            "period_label", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("period_label")
        .agg(F.sum("n_rows").alias("n_rows"), n_distinct_keys.alias("approx_keys"))
        .withColumn("duplicate_share", 1 - col("approx_keys") / col("n_rows"))
    )


def sample_scatter_points(
    spark: SparkSession,
    data_dir: str,
    n_points: int = SCATTER_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a uniform, reproducible sample per grid for the scatter plot of output against irradiance.

    Spark applies the rank limit before the shuffle, so each task sends at most ``n_points`` per grid.
    """
    eligible = drop_incomplete(
        HOURLY_HISTORY.read(spark, data_dir), [GHI, SOLAR]
    ).select(*GRID_HOUR_KEYS, GHI, SOLAR)
    sample_window = Window.partitionBy(*GRID_KEYS).orderBy(
        deterministic_uniform(GRID_HOUR_KEYS, seed), "hour_ts"
    )
    sampled = (
        eligible.withColumn("lot", row_number().over(sample_window))
        .filter(col("lot") <= n_points)
        .drop("lot")
    )
    return sampled.join(
        eligible.groupBy(*GRID_KEYS).agg(count("*").alias("n_eligible")), GRID_KEYS
    )
