"""Process all run requests in one batch, building each dataset from its own saved responses.

Requests are processed as DataFrame rows rather than in a loop: the period is part of every key, and
duplicate requests share one build. Datasets are written to ``<format>/period=<first>_<last>``, sorted
by grid. Partitioning by both grid and period would create millions of files of a few kilobytes each.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from sunloom.functions.numbers import all_finite
from sunloom.functions.times import utc_day
from sunloom.measures import (
    GRID_KEYS,
    GRID_HOUR_KEYS,
    IRRADIANCE,
    MEASURES,
    REGION_KEYS,
    REGION_MEASURES,
    SOLAR,
)
from sunloom.operators.bounds import apply_bounds
from sunloom.operators.interpolate import fill_hours
from sunloom.operators.periods import Period
from sunloom.operators.resample import hourly_mean
from sunloom.operators.skew import join_lookup
from sunloom.plans.collect import average_sites
from sunloom.plans.hourly import region_hours, sum_regions
from sunloom.plans.requests import GRID_PERIOD, OK, is_ok, read_runs
from sunloom.session import run_concurrently
from sunloom.sources.generation import GENERATION
from sunloom.sources.intake import LandedSource
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.landing import read_landed
from sunloom.sources.regional import REGIONAL
from sunloom.storage.files import Folder
from sunloom.storage.publish import FORMATS, publish_partitions, read_published
from sunloom.storage.workspace import checkpoint, output_folder, save_table


def run_requested_builds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request, write its dataset and log the outcome. A failed request doesn't block the others."""
    output_dir = output_folder(spark, "runs", output_dir)
    runs = read_runs(spark, data_dir)
    requested_periods = checkpoint(runs.filter(is_ok()).select(*GRID_PERIOD).distinct())

    def resample_generation() -> DataFrame:
        readings = _first_response_readings(
            spark, data_dir, GENERATION, requested_periods
        )
        return checkpoint(hourly_mean(readings, GRID_PERIOD, [SOLAR]))

    def resample_irradiance() -> DataFrame:
        sites = _first_response_readings(
            spark, data_dir, IRRADIANCE_SITES, requested_periods
        )
        return checkpoint(
            hourly_mean(
                average_sites(sites, ["first_day", "last_day"]), GRID_PERIOD, IRRADIANCE
            )
        )

    def resample_regional() -> DataFrame:
        # Rows without a region are excluded from the totals, but they still show that the grid has an export.
        readings = checkpoint(
            REGIONAL.usable(spark, data_dir).select(*REGIONAL.columns)
        )
        return checkpoint(region_hours(readings.fillna("", ["region_name"])))

    generation, irradiance, regional = run_concurrently(
        spark, resample_generation, resample_irradiance, resample_regional
    )
    totals = sum_regions(
        fill_hours(regional.filter("region_name != ''"), REGION_KEYS, REGION_MEASURES)
    )
    datasets, runs = run_concurrently(
        spark,
        lambda: checkpoint(_join_periods(generation, irradiance, totals)),
        lambda: checkpoint(_with_source_status(runs, generation, irradiance, regional)),
    )
    run_concurrently(
        spark,
        *(partial(_publish, datasets, runs, output_dir, name) for name in FORMATS),
    )
    return save_table(_build_run_log(runs, datasets), f"{output_dir}/run_log")


def read_run_dataset(
    spark: SparkSession,
    output_dir: str,
    grid_id: int,
    period: Period,
    output_format: str,
) -> DataFrame:
    """Read the most recently built dataset for a grid and period."""
    published = read_published(
        spark, f"{output_dir}/{output_format}", output_format, ["period"]
    )
    return published.filter(
        (col("period") == period.label) & (col("grid_id") == grid_id)
    ).drop("period")


def _first_response_readings(
    spark: SparkSession,
    data_dir: str,
    source: LandedSource,
    requested_periods: DataFrame,
) -> DataFrame:
    """Parse only the earliest response for each requested grid and period, and return its valid readings."""
    payloads = read_landed(spark, data_dir, source.table).withColumnsRenamed(
        {"start_date": "first_day", "end_date": "last_day"}
    )
    earliest_ids = (
        payloads.groupBy(*GRID_PERIOD)
        .agg(F.min(struct("fetched_at", "payload_id")).alias("first"))
        .join(requested_periods, GRID_PERIOD, "left_semi")
        .select("first.payload_id")
    )
    return source.parse(join_lookup(payloads, earliest_ids, ["payload_id"])).filter(
        isnull("reason")
    )


def _join_periods(
    generation: DataFrame, irradiance: DataFrame, totals: DataFrame
) -> DataFrame:
    in_period = utc_day("hour_ts").between(col("first_day"), col("last_day"))
    joined = (
        generation.filter(in_period)
        .join(irradiance, [*GRID_PERIOD, "hour_ts"])
        .join(totals, GRID_HOUR_KEYS)
    )
    return apply_bounds(joined.select(*GRID_PERIOD, "hour_ts", *MEASURES))


def _with_source_status(
    runs: DataFrame, generation: DataFrame, irradiance: DataFrame, regional: DataFrame
) -> DataFrame:
    """Set each valid run's status to ``no_<source>`` for the first source, if any, that has no rows for it."""
    runs = runs.select("run_id", *GRID_PERIOD, "output_format", "status")
    for source, df, join_keys in (
        (GENERATION, generation, GRID_PERIOD),
        (IRRADIANCE_SITES, irradiance, GRID_PERIOD),
        (REGIONAL, regional, GRID_KEYS),
    ):
        available_keys = (
            df.select(*join_keys).distinct().withColumn("is_served", lit(True))
        )
        status = when(is_ok() & isnull("is_served"), f"no_{source.name}").otherwise(
            col("status")
        )
        runs = (
            join_lookup(runs, available_keys, join_keys, "left")
            .withColumn("status", status)
            .drop("is_served")
        )
    return runs


def _publish(
    datasets: DataFrame, runs: DataFrame, output_dir: str, output_format: str
) -> None:
    """Overwrite the datasets requested in this format, preserving other grids in the same period partitions."""
    spark = datasets.sparkSession
    folder = f"{output_dir}/{output_format}"
    period = concat_ws("_", "first_day", "last_day").alias("period")
    requested = (
        runs.filter(is_ok() & (col("output_format") == output_format))
        .select("grid_id", period)
        .distinct()
    )
    output = datasets.select(*GRID_HOUR_KEYS, *MEASURES, period).join(
        requested, requested.columns, "left_semi"
    )
    periods_to_replace = []
    if existing_periods := [
        name.removeprefix("period=") for name in Folder(spark, folder).names()
    ]:
        periods_to_replace = (
            requested.filter(col("period").isin(existing_periods))
            .agg(collect_set("period"))
            .first()[0]
        )
        existing_rows = read_published(spark, folder, output_format, ["period"]).filter(
            col("period").isin(periods_to_replace)
        )
        output = output.unionByName(
            existing_rows.join(requested, requested.columns, "left_anti")
        )
    publish_partitions(
        output, folder, output_format, "period", also_replace=periods_to_replace
    )


def _build_run_log(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    totals = datasets.groupBy(*GRID_PERIOD).agg(
        count("*").alias("n_rows"),
        count_if(all_finite(MEASURES)).alias("n_complete"),
        F.sum(SOLAR).alias("solar_mwh"),
    )

    def coalesce_count_if_ok(name: str) -> Column:
        return when(is_ok(), coalesce(name, lit(0))).alias(name)

    run_log = join_lookup(
        runs, totals.withColumn("status", lit(OK)), [*GRID_PERIOD, "status"], "left"
    )
    return run_log.select(
        "run_id",
        "grid_id",
        "status",
        coalesce_count_if_ok("n_rows"),
        coalesce_count_if_ok("n_complete"),
        "solar_mwh",
    )
