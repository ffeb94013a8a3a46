"""Validate run requests and match their periods against the hourly history and saved responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from sunloom.functions.times import parse_day, utc_day
from sunloom.measures import GRID_KEYS, GRID_DAY_KEYS, GRID_HOUR_KEYS, MEASURES
from sunloom.operators.ranges import subtract_day_ranges
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup, salted_join
from sunloom.sources.generation import GENERATION
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.tables import HOURLY_HISTORY, RUN_REQUESTS
from sunloom.storage.publish import DEFAULT_FORMAT, FORMATS

OK = "ok"
GRID_PERIOD = ["grid_id", "first_day", "last_day"]
REMOTE_SOURCES = (GENERATION, IRRADIANCE_SITES)

# Maximum lookback of the weather service's forecast endpoint. Older data comes from the archive endpoint.
FORECAST_REACH_DAYS = 92


def resolve_runs(requests: DataFrame) -> DataFrame:
    """Apply defaults and validate each request, adding ``today``, the date range and ``status``.

    The start defaults to yesterday, the end to today and the format to CSV. Defaults apply only to
    nulls, not to empty strings.
    """

    def parse_day_or_default(column: str, default: Column) -> Column:
        return when(isnull(column), default).otherwise(parse_day(column))

    today = utc_day("requested_at")
    status = (
        when(~col("output_format").isin(*FORMATS), "bad_format")
        .when(isnull("first_day") | isnull("last_day"), "bad_date")
        .when(col("first_day") > col("last_day"), "start_after_end")
        .otherwise(OK)
    )
    return requests.select(
        "run_id",
        "grid_id",
        "requested_at",
        today.alias("today"),
        parse_day_or_default("start_date", date_sub(today, 1)).alias("first_day"),
        parse_day_or_default("end_date", today).alias("last_day"),
        coalesce("output_format", lit(DEFAULT_FORMAT)).alias("output_format"),
    ).withColumn("status", status)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all run requests, apply defaults and validate them."""
    return resolve_runs(RUN_REQUESTS.read(spark, data_dir))


def is_ok() -> Column:
    """Return a predicate matching runs whose status is ok."""
    return col("status") == OK


def weather_endpoint() -> Column:
    """Return the irradiance endpoint that covers ``first_day`` as of ``today``, or null for generation."""
    needs_archive = datediff("today", "first_day") > FORECAST_REACH_DAYS
    return when(
        col("source") == IRRADIANCE_SITES.name,
        when(needs_archive, "archive").otherwise("forecast"),
    )


def usable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``source``, grid and requested period that has a saved response with readings."""
    return union_by_name(
        source.usable(spark, data_dir)
        .select(lit(source.name), "grid_id", "start_date", "end_date")
        .toDF("source", *GRID_PERIOD)
        for source in REMOTE_SOURCES
    ).distinct()


def expand_remote_sources(df: DataFrame) -> DataFrame:
    """Explode each row into one row per remote ``source``."""
    return df.withColumn(
        "source", explode(lit([source.name for source in REMOTE_SOURCES]))
    )


def validate_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's dates and format before any data is read. Future dates are only warnings."""
    return read_runs(spark, data_dir).select(
        "run_id",
        "first_day",
        "last_day",
        "output_format",
        "status",
        when(is_ok(), expr("first_day > today")).alias("start_in_future"),
        when(is_ok(), expr("last_day > today")).alias("end_in_future"),
    )


def extract_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid request's period from the stored hourly table.

    Periods are clipped to their grid's stored date range and exploded into days. This turns the range
    join into an equi-join on grid and day in which every match is an output row.
    """
    history = HOURLY_HISTORY.read(spark, data_dir).withColumn(
        "utc_day", utc_day("hour_ts")
    )
    stored_ranges = history.groupBy(*GRID_KEYS).agg(
        F.min("utc_day").alias("oldest"), F.max("utc_day").alias("newest")
    )
    days = sequence(greatest("first_day", "oldest"), least("last_day", "newest"))
    run_days = (
        join_lookup(
            read_runs(spark, data_dir).filter(is_ok()), stored_ranges, GRID_KEYS
        )
        .filter("first_day <= newest AND last_day >= oldest")
        .select("run_id", "grid_id", explode(days).alias("utc_day"))
    )
    return salted_join(run_days, history, GRID_DAY_KEYS).select(
        "run_id", *GRID_HOUR_KEYS, *MEASURES
    )


def plan_missing_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested date ranges that no usable response covers, with the endpoint to fetch them from.

    Days after a grid's latest request are treated as future dates and excluded.
    """
    runs = read_runs(spark, data_dir)
    latest_request_days = runs.groupBy(*GRID_KEYS).agg(F.max("today").alias("today"))
    requested = (
        runs.filter(is_ok())
        .groupBy("grid_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    required = expand_remote_sources(
        requested.join(latest_request_days, GRID_KEYS).withColumn(
            "last_day", least("last_day", "today")
        )
    )
    missing = subtract_day_ranges(
        required, usable_periods(spark, data_dir), ["grid_id", "source"]
    )
    return missing.join(latest_request_days, GRID_KEYS).select(
        "grid_id",
        "source",
        "first_day",
        "last_day",
        (datediff("last_day", "first_day") + 1).cast("long").alias("n_days"),
        weather_endpoint().alias("endpoint"),
    )
