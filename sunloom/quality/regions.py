"""Data quality audits for the regional feed: reporting frequency, gaps and double counting.

Windows and medians over a full series run on one row per hour, so their size is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    percentile,
    struct,
    try_divide,
    unix_micros,
    when,
)

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD, safe_divide
from sunloom.functions.stats import mean_absolute, root_mean_square
from sunloom.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    to_epoch_hour,
    from_epoch_hour,
    seconds_between,
    utc_day,
)
from sunloom.measures import (
    CONSUMPTION,
    GRID_DAY_KEYS,
    GRID_HOUR_KEYS,
    REGION_KEYS,
    REGION_MEASURES,
    SOLAR,
)
from sunloom.operators.interpolate import fill_hours, interpolate_between
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.resample import by_whole_hours, hourly_mean_of_instants
from sunloom.operators.reshape import aggregate_to_long, to_long_non_null
from sunloom.plans.hourly import filled_regions, region_hours
from sunloom.sources.tables import REGIONAL_READINGS

NOMINAL_STEP_SECONDS = HOUR_SECONDS // 2
# With only two regions, equal values would make each look like the total of the other.
MIN_REGIONS_FOR_TOTAL = 3
TOTAL_RATIO_RANGE = (0.95, 1.05)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(
        REGIONAL_READINGS.read(spark, data_dir), [*REGION_KEYS, "reading_ts"]
    )


def overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much sub-hourly and duplicate rows inflate a naive sum of regional solar, per grid and day."""

    def resample(readings: DataFrame) -> DataFrame:
        return (
            readings.groupBy(*REGION_KEYS, "hour_ts", "reading_ts")
            .agg(
                count("*").alias("n_rows"),
                F.sum(SOLAR).alias("raw_sum"),
                avg(SOLAR).alias(SOLAR),
            )
            .groupBy(*REGION_KEYS, "hour_ts")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count("*").alias("n_instants"),
                F.sum("raw_sum").alias("raw_sum"),
                avg(SOLAR).alias(SOLAR),
            )
        )

    hourly_df = by_whole_hours(_load_readings(spark, data_dir), REGION_KEYS, resample)
    return (
        fill_hours(hourly_df, REGION_KEYS, [SOLAR])
        .groupBy("grid_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_instants").alias("n_instants"),
            count_if(~col("is_added")).alias("n_region_hours"),
            coalesce(F.sum("raw_sum"), lit(0.0)).alias("raw_sum"),
            coalesce(F.sum(SOLAR), lit(0.0)).alias("hourly_sum"),
        )
        .filter("n_region_hours > 0")
        .withColumn("inflation", safe_divide("raw_sum", "hourly_sum"))
    )


def interpolated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of the regional totals that was imputed rather than measured, per grid and day.

    The hourly table doesn't flag imputed values, so outages are not visible there.
    Shares use absolute values so that they stay between 0 and 1 when readings are negative.
    """

    def build_share_aggs(measure: str) -> list[Column]:
        is_filled = col(f"{measure}_filled")
        abs_value = F.abs(measure)
        return [
            count(measure).alias("n_values"),
            count_if(is_filled).alias("n_filled"),
            safe_divide(
                F.sum(when(is_filled, abs_value).otherwise(0.0)), F.sum(abs_value)
            ).alias("filled_share"),
        ]

    hourly_df = filled_regions(_load_readings(spark, data_dir)).withColumn(
        "utc_day", utc_day("hour_ts")
    )
    return aggregate_to_long(
        hourly_df,
        GRID_DAY_KEYS,
        {name: build_share_aggs(name) for name in REGION_MEASURES},
    )


def find_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hour ranges with no measured value in each region's solar series, for review.

    A gap ends just before a measured hour or at the end of the series, so only those rows are checked
    and no rows are generated for missing hours.
    """
    series_window = Window.partitionBy(*REGION_KEYS).orderBy("hour")
    hour, is_known = col("hour"), col("is_known")
    last_known_hour = F.max(when(is_known, hour)).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        _load_readings(spark, data_dir)
        .groupBy(*REGION_KEYS, to_epoch_hour("reading_ts").alias("hour"))
        .agg((count(SOLAR) > 0).alias("is_known"))
        .select(
            *REGION_KEYS,
            is_known,
            last_known_hour.isNull().alias("opens_series"),
            lead(hour).over(series_window).isNull().alias("is_last"),
            coalesce(last_known_hour + 1, F.min(hour).over(series_window)).alias(
                "first"
            ),
            when(is_known, hour - 1).otherwise(hour).alias("last"),
        )
        .filter("(is_known OR is_last) AND first <= last")
    )
    gap_type = (
        when(col("opens_series") & is_known, "leading")
        .when(col("opens_series"), "whole")
        .when(is_known, "inner")
        .otherwise("trailing")
    )
    return gaps.select(
        *REGION_KEYS,
        from_epoch_hour("first").alias("first_hour"),
        from_epoch_hour("last").alias("last_hour"),
        (col("last") - col("first") + 1).alias("n_hours"),
        gap_type.alias("kind"),
    )


def reading_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region's reporting intervals against the nominal 30-minute schedule.

    The median is computed from one count per distinct interval. Distinct intervals sum to at most the
    series' time span, so their cardinality stays low regardless of the number of readings.
    """
    timestamps = (
        _load_readings(spark, data_dir).select(*REGION_KEYS, "reading_ts").distinct()
    )
    is_misaligned = (
        unix_micros("reading_ts") % (NOMINAL_STEP_SECONDS * MICROS_PER_SECOND) != 0
    )
    return (
        _with_previous_instant(timestamps)
        .groupBy(
            *REGION_KEYS, seconds_between("previous_ts", "reading_ts").alias("step")
        )
        .agg(
            count("*").alias("n_instants"), count_if(is_misaligned).alias("n_off_beat")
        )
        .groupBy(*REGION_KEYS)
        .agg(
            F.sum("n_instants").alias("n_instants"),
            F.sum("n_off_beat").alias("n_off_beat"),
            F.min("step").alias("min_step_s"),
            percentile("step", 0.5, col("n_instants")).alias("median_step_s"),
            F.max("step").alias("max_step_s"),
        )
    )


def _with_previous_instant(timestamps: DataFrame) -> DataFrame:
    """Add ``previous_ts``, partitioning by hour so that no task sorts an entire high-frequency series.

    The first timestamp of each hour gets its predecessor from a second window over one row per hour.
    """
    timestamps = timestamps.withColumn("hour", to_epoch_hour("reading_ts"))
    hour_window = Window.partitionBy(*REGION_KEYS, "hour").orderBy("reading_ts")
    lagged_df = timestamps.withColumn(
        "previous_ts", lag("reading_ts").over(hour_window)
    )
    first_per_hour_df = (
        timestamps.groupBy(*REGION_KEYS, "hour")
        .agg(
            F.min("reading_ts").alias("reading_ts"),
            F.max("reading_ts").alias("previous_ts"),
        )
        .withColumn(
            "previous_ts",
            lag("previous_ts").over(Window.partitionBy(*REGION_KEYS).orderBy("hour")),
        )
    )
    return lagged_df.filter(isnotnull("previous_ts")).unionByName(first_per_hour_df)


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate interpolation error with leave-one-out validation over the measured hours.

    ``carry_mae`` is the mean absolute error of a forward-fill baseline.
    """
    keys = [*REGION_KEYS, "measure"]
    series_window = Window.partitionBy(*keys).orderBy("hour")
    hourly_df = region_hours(_load_readings(spark, data_dir)).withColumn(
        "hour", to_epoch_hour("hour_ts")
    )
    point = struct("hour", "value")
    prev_point = col("before")
    next_point = col("after")
    error = interpolate_between(prev_point, next_point, col("hour")) - col("value")
    return (
        to_long_non_null(hourly_df, [*REGION_KEYS, "hour"], REGION_MEASURES)
        .withColumns(
            {
                "before": lag(point).over(series_window),
                "after": lead(point).over(series_window),
            }
        )
        .filter(prev_point.isNotNull() & next_point.isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_tested"),
            mean_absolute(error).alias("mae"),
            root_mean_square(error).alias("rmse"),
            mean_absolute(prev_point["value"] - col("value")).alias("carry_mae"),
        )
    )


def detect_total_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regions whose consumption is close to the sum of all the others, which doubles the national total."""
    value = col(CONSUMPTION)
    sum_excl_max = col("rest")
    max_entry = col("largest")
    readings = _load_readings(spark, data_dir)
    hourly_df = hourly_mean_of_instants(
        readings, REGION_KEYS, [CONSUMPTION], regroup=GRID_HOUR_KEYS
    ).filter(value > NEAR_ZERO_THRESHOLD)
    window = Window.partitionBy(*GRID_HOUR_KEYS)
    entry = struct(value, "region_name")
    # Exclude the maximum from the sum: subtracting a huge value from the total causes catastrophic cancellation.
    ratio_to_others = try_divide(
        value,
        when(entry == max_entry, sum_excl_max).otherwise(
            sum_excl_max - value + max_entry[CONSUMPTION]
        ),
    )
    return (
        hourly_df.withColumns(
            {"largest": F.max(entry).over(window), "n_regions": count("*").over(window)}
        )
        .filter(col("n_regions") >= MIN_REGIONS_FOR_TOTAL)
        .withColumn("rest", F.sum(when(entry != max_entry, value)).over(window))
        .groupBy(*REGION_KEYS)
        .agg(count("*").alias("n_hours"), median(ratio_to_others).alias("median_ratio"))
        .withColumn(
            "is_suspect",
            coalesce(col("median_ratio").between(*TOTAL_RATIO_RANGE), lit(False)),
        )
    )
