"""Full build pipeline, from landed source files to a published hourly dataset."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunloom.functions.times import add_hours, day_start
from sunloom.measures import REGION_KEYS, REGION_MEASURES
from sunloom.operators.interpolate import fill_hours_within
from sunloom.operators.periods import Period
from sunloom.operators.resample import with_hour
from sunloom.operators.skew import estimate_task_count
from sunloom.plans.collect import average_sites
from sunloom.plans.hourly import align_sources, join_and_report, region_hours
from sunloom.session import run_concurrently
from sunloom.sources.generation import GENERATION
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.regional import REGIONAL
from sunloom.storage.publish import (
    DEFAULT_FORMAT,
    check_format,
    publish,
    read_published,
)
from sunloom.storage.workspace import output_folder, save_report

log = logging.getLogger(__name__)

SOURCES = (GENERATION, IRRADIANCE_SITES, REGIONAL)
DEFAULT_START = "2025-10-23"
DEFAULT_END = "2025-10-29"


def build_hourly_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: str | None = DEFAULT_START,
    end_date: str | None = DEFAULT_END,
    output_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Build a clean hourly dataset for a period from landed generation, irradiance and regional files.

    The period defaults to the week of the autumn 2025 DST transition; ``None`` means yesterday for the
    start and today for the end. Arguments are validated before any data is read. Each run overwrites
    the ``hourly_<period>.<format>`` directory and ``report_<period>.json`` under ``output_dir``. The
    accepted and quarantined readings in ``intake`` are shared across periods, so only new files are
    parsed. Returns the published dataset, read back from storage.
    """
    period = Period.parse(start_date, end_date)
    check_format(output_format)
    output_dir = output_folder(spark, "build", output_dir)

    intake_dir = f"{output_dir}/intake"
    ingest_results = run_concurrently(
        spark,
        *(partial(source.top_up, spark, data_dir, intake_dir) for source in SOURCES),
    )
    n_tasks = estimate_task_count(
        spark, max(result.counts["accepted"] for result in ingest_results)
    )
    hourly, measure_stats = join_and_report(
        _align_period(period, *(result.accepted for result in ingest_results), n_tasks)
    )

    dataset_dir = dataset_folder(output_dir, period, output_format)
    publish(hourly, dataset_dir, output_format)
    counts = {
        source.name: result.counts for source, result in zip(SOURCES, ingest_results)
    }
    save_report(
        spark,
        output_dir,
        f"report_{period.label}",
        {"intake": counts, "measures": measure_stats},
    )
    log.info("published %s", dataset_dir)
    return read_published(spark, dataset_dir, output_format)


def dataset_folder(output_dir: str, period: Period, output_format: str) -> str:
    """Return the path of the published dataset for a period."""
    return f"{output_dir}/hourly_{period.label}.{output_format}"


def _align_period(
    period: Period,
    generation: DataFrame,
    site_readings: DataFrame,
    regional: DataFrame,
    n_tasks: int,
) -> DataFrame:
    first_hour, last_day_start = (
        day_start(lit(day)) for day in (period.first_day, period.last_day)
    )
    regional_with_bounds = region_hours(regional).withColumns(
        {"from_ts": first_hour, "until_ts": add_hours(last_day_start, 23)}
    )
    return align_sources(
        with_hour(period.restrict(generation, "reading_ts")),
        with_hour(average_sites(period.restrict(site_readings, "reading_ts"))),
        # Readings outside the period are still used for interpolation, but only hours within it are filled.
        fill_hours_within(regional_with_bounds, REGION_KEYS, REGION_MEASURES),
        n_tasks,
    )
