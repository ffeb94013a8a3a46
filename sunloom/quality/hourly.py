"""Audits of the hourly table: data lost to cleaning and joins, and consistency between sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from sunloom.functions.numbers import FLOAT_TOLERANCE
from sunloom.functions.stats import mean_absolute
from sunloom.functions.times import to_epoch_hour
from sunloom.measures import (
    UPPER_BOUNDS,
    GRID_KEYS,
    MEASURES,
    REGION_KEYS,
    REGIONAL_SOLAR,
    SOLAR,
    SOLAR_TYPE,
    SOURCE_MEASURES,
)
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.ranges import expand_range
from sunloom.operators.reshape import aggregate_to_long, union_by_name
from sunloom.plans.hourly import IN_ALL_SOURCES, align_feeds, solar_readings
from sunloom.sources.tables import FEEDS, HOURLY_HISTORY


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed per grid, since the join silently drops a grid that is missing from any feed.

    ``status`` is ``absent`` if there are no rows, ``unusable`` if the build can use none of them, else ``ok``.
    """
    conditions = {
        "generation": col("production_type") == SOLAR_TYPE,
        "irradiance": lit(True),
        "regional": isnotnull("region_name"),
    }

    def read_feed(source: str) -> DataFrame:
        usable_ts = when(conditions[source], col("reading_ts")).alias("usable_ts")
        return (
            FEEDS[source]
            .read_raw(spark, data_dir)
            .select("grid_id", lit(source).alias("feed"), usable_ts)
        )

    def build_agg_exprs(source: str) -> list[Column]:
        is_from_source = col("feed") == source
        usable_ts = when(is_from_source, col("usable_ts"))
        n_rows = count_if(is_from_source)
        n_usable = count(usable_ts)
        return [
            when(n_rows == 0, "absent")
            .when(n_usable == 0, "unusable")
            .otherwise("ok")
            .alias("status"),
            n_rows.alias("n_rows"),
            n_usable.alias("n_usable"),
            F.min(usable_ts).alias("first_ts"),
            F.max(usable_ts).alias("last_ts"),
        ]

    return aggregate_to_long(
        union_by_name(map(read_feed, FEEDS)),
        GRID_KEYS,
        {source: build_agg_exprs(source) for source in FEEDS},
        "source",
    )


def count_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly values that cleaning will clip or set to null, per grid, source and measure."""

    def build_agg_exprs(source: str, measure: str) -> list[Column]:
        return [
            lit(source).alias("source"),
            count_if(f"has_{source}").alias("n_hours"),
            count_if(col(measure) < -FLOAT_TOLERANCE).alias("n_negative"),
            count_if(col(measure) > UPPER_BOUNDS[measure] + FLOAT_TOLERANCE).alias(
                "n_above"
            ),
        ]

    agg_exprs = {
        measure: build_agg_exprs(source, measure)
        for source, measures in SOURCE_MEASURES.items()
        for measure in measures
    }
    return aggregate_to_long(align_feeds(spark, data_dir), GRID_KEYS, agg_exprs).filter(
        "n_hours > 0"
    )


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per grid and measure, and the training rows lost because only that measure is null."""
    n_null_measures = col("n_gaps")

    def build_agg_exprs(measure: str) -> list[Column]:
        return [
            count("*").alias("n_rows"),
            count_if(isnull(measure)).alias("n_missing"),
            count_if(isnull(measure) & (n_null_measures == 1)).alias("n_only_missing"),
            count_if(n_null_measures == 0).alias("n_complete"),
        ]

    history = HOURLY_HISTORY.read(spark, data_dir)
    df = history.withColumn(
        "n_gaps", sum(isnull(measure).cast("int") for measure in MEASURES)
    )
    return aggregate_to_long(
        df, GRID_KEYS, {measure: build_agg_exprs(measure) for measure in MEASURES}
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours missing from each feed and the fraction dropped by the inner join.

    Only keys and timestamps are read: a region is treated as covering every hour from its first to its last.
    """
    feeds = {
        source: drop_incomplete(feed.read_raw(spark, data_dir), ["reading_ts"])
        for source, feed in FEEDS.items()
    }
    hour = to_epoch_hour("reading_ts")
    region_ranges = (
        drop_incomplete(feeds["regional"], REGION_KEYS)
        .groupBy(*REGION_KEYS)
        .agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"))
    )
    feed_hours = {
        "generation": solar_readings(feeds["generation"]).withColumn("hour", hour),
        "irradiance": feeds["irradiance"].withColumn("hour", hour),
        "regional": expand_range(region_ranges, "first_hour", "last_hour", "hour"),
    }
    return (
        union_by_name(
            df.select("grid_id", "hour", lit(source).alias("source"))
            for source, df in feed_hours.items()
        )
        .groupBy("grid_id", "hour")
        .agg(
            *(
                bool_or(col("source") == source).alias(f"has_{source}")
                for source in feed_hours
            )
        )
        .groupBy("grid_id")
        .agg(
            count("*").alias("n_hours"),
            *(
                count_if(~col(f"has_{source}")).alias(f"missing_{source}")
                for source in feed_hours
            ),
            count_if(expr(IN_ALL_SOURCES)).alias("n_joined"),
        )
        .withColumn("lost_share", 1 - col("n_joined") / col("n_hours"))
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national solar output with the sum of regions; a ratio far from 1 means over-counting."""
    measure_by_source = {"national": SOLAR, "regional": REGIONAL_SOLAR}
    agg_funcs = {"mean": avg, "max": F.max, "sd": stddev_samp}
    return (
        drop_incomplete(HOURLY_HISTORY.read(spark, data_dir), [SOLAR, REGIONAL_SOLAR])
        .groupBy(*GRID_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            *(
                agg_func(measure).alias(f"{source}_{name}")
                for source, measure in measure_by_source.items()
                for name, agg_func in agg_funcs.items()
            ),
            try_divide(avg(REGIONAL_SOLAR), avg(SOLAR)).alias("mean_ratio"),
            mean_absolute(col(REGIONAL_SOLAR) - col(SOLAR)).alias("mean_abs_diff"),
        )
    )
