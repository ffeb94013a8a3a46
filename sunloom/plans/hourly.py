"""Build the hourly table: generation, irradiance and regional totals joined on grid and UTC hour.

    generation  mean per hour -------------------------------------------+
    irradiance  mean per timestamp, then per hour -----------------------+-- clean -- join
    regional    mean per timestamp, then per hour -- fill -- sum regions +

The order matters. Summing regions before resampling would overcount sub-hourly and duplicate rows.
Cleaning comes last because the upper bounds are national, and the nulls it introduces are not interpolated.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnotnull

from sunloom.measures import (
    UPPER_BOUNDS,
    GRID_KEYS,
    GRID_HOUR_KEYS,
    IRRADIANCE,
    MEASURES,
    REGION_KEYS,
    REGION_MEASURES,
    REGIONAL_SOLAR,
    SOLAR,
    SOLAR_TYPE,
    SOURCE_MEASURES,
)
from sunloom.operators.bounds import apply_bounds
from sunloom.operators.interpolate import fill_hours
from sunloom.operators.resample import by_whole_hours, hourly_mean_of_instants
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import estimate_task_count
from sunloom.session import run_concurrently
from sunloom.sources.tables import (
    FEEDS,
    GENERATION_READINGS,
    IRRADIANCE_READINGS,
    REGIONAL_READINGS,
)
from sunloom.storage.workspace import checkpoint_and_measure, output_folder, save_report

log = logging.getLogger(__name__)

IN_ALL_SOURCES = " AND ".join(f"has_{source}" for source in SOURCE_MEASURES)


@dataclass(frozen=True)
class MeasureReport:
    """Data quality counts for a measure: out-of-bounds hours in its source and nulls in the joined table."""

    source: str
    measure: str
    n_negative: int
    n_above: int
    n_null: int


def solar_readings(generation: DataFrame) -> DataFrame:
    """Filter the generation feed to solar rows and rename the value column to match the hourly table."""
    return generation.filter(col("production_type") == SOLAR_TYPE).withColumnRenamed(
        "production_mw", SOLAR
    )


def region_hours(regional: DataFrame) -> DataFrame:
    """Return one row per region and hour with readings, weighting each distinct timestamp equally."""
    return hourly_mean_of_instants(regional, REGION_KEYS, REGION_MEASURES)


def filled_regions(regional: DataFrame) -> DataFrame:
    """Resample raw readings to a gap-filled hourly series for each region."""
    return fill_hours(region_hours(regional), REGION_KEYS, REGION_MEASURES)


def sum_regions(filled: DataFrame) -> DataFrame:
    """Sum regional values per grid and hour. Nulls count as 0, so an all-null hour sums to 0."""
    sums = [F.sum(measure).alias(measure) for measure in SOURCE_MEASURES["regional"]]
    return (
        _region_contributions(filled)
        .groupBy(*GRID_HOUR_KEYS)
        .agg(*sums, count("*").alias("n_regions"))
    )


def _region_contributions(filled: DataFrame) -> DataFrame:
    return filled.fillna(0.0, list(REGION_MEASURES)).withColumnRenamed(
        SOLAR, REGIONAL_SOLAR
    )


def align_sources(
    generation: DataFrame,
    irradiance: DataFrame,
    regions: DataFrame,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return every grid and hour in any source, with the six uncleaned measures and ``has_<source>`` flags.

    Each input may have many rows per grid and ``hour_ts``: generation and irradiance are averaged,
    and the gap-filled regions are summed. Unioning them first replaces three aggregations and a full
    outer join with a single shuffle.

    Inputs that are already hourly gain little from map-side aggregation. Pass ``n_partitions`` to
    repartition them first, so the hours per task don't depend on the session's shuffle partition count.
    """
    sources = {
        "generation": generation,
        "irradiance": irradiance,
        "regional": _region_contributions(regions),
    }
    unioned = union_by_name(
        df.selectExpr(
            *GRID_HOUR_KEYS, *SOURCE_MEASURES[source], f"true AS has_{source}"
        )
        for source, df in sources.items()
    )
    unioned = (
        unioned.repartition(n_partitions, *GRID_HOUR_KEYS) if n_partitions else unioned
    )
    return unioned.groupBy(*GRID_HOUR_KEYS).agg(
        *(avg(measure).alias(measure) for measure in (SOLAR, *IRRADIANCE)),
        *(F.sum(measure).alias(measure) for measure in SOURCE_MEASURES["regional"]),
        *(
            isnotnull(F.max(f"has_{source}")).alias(f"has_{source}")
            for source in sources
        ),
    )


def align_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and resample the three feeds, then combine them with ``align_sources``."""
    generation = solar_readings(GENERATION_READINGS.read(spark, data_dir))

    def average_by_hour(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*GRID_HOUR_KEYS).agg(avg(SOLAR).alias(SOLAR))

    sources = run_concurrently(
        spark,
        partial(by_whole_hours, generation, GRID_KEYS, average_by_hour),
        partial(
            hourly_mean_of_instants,
            IRRADIANCE_READINGS.read(spark, data_dir),
            GRID_KEYS,
            IRRADIANCE,
        ),
        partial(filled_regions, REGIONAL_READINGS.read(spark, data_dir)),
    )
    row_counts = run_concurrently(
        spark, *(feed.read_raw(spark, data_dir).count for feed in FEEDS.values())
    )
    return align_sources(*sources, estimate_task_count(spark, max(row_counts)))


def join_sources(aligned: DataFrame) -> DataFrame:
    """Return the cleaned hours present in all three sources, including those with null measures."""
    return apply_bounds(
        aligned.filter(IN_ALL_SOURCES).select(*GRID_HOUR_KEYS, *MEASURES)
    )


def join_and_report(aligned: DataFrame) -> tuple[DataFrame, list[MeasureReport]]:
    """Build the hourly table, counting out-of-bounds and null values in the same pass."""
    conditions = {}
    for measure, upper_bound in UPPER_BOUNDS.items():
        conditions[f"n_negative_{measure}"] = f"{measure} < 0"
        conditions[f"n_above_{measure}"] = f"{measure} > {upper_bound}"
        conditions[f"n_null_{measure}"] = (
            f"{IN_ALL_SOURCES} AND ({measure} IS NULL OR {measure} > {upper_bound})"
        )
    counts = {name: count_if(expr(condition)) for name, condition in conditions.items()}
    aligned, metrics = checkpoint_and_measure(aligned, **counts)

    reports = []
    for source, measures in SOURCE_MEASURES.items():
        for measure in measures:
            issue_counts = [
                metrics[f"{kind}_{measure}"]
                for kind in ("n_negative", "n_above", "n_null")
            ]
            reports.append(MeasureReport(source, measure, *issue_counts))
            if any(issue_counts):
                log.warning(
                    "%s of %s: %d negative, %d above the ceiling, %d null",
                    measure,
                    source,
                    *issue_counts,
                )
    return join_sources(aligned), reports


def unified_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the three feeds on UTC hours, then clean and join them into one hourly table per grid.

    Fails if a feed is empty or is missing a column. Counts of out-of-bounds values and remaining nulls
    are logged and written to ``cleaning_report.json`` under ``output_dir``.
    """
    run_concurrently(
        spark, *(partial(feed.check, spark, data_dir) for feed in FEEDS.values())
    )
    hourly, reports = join_and_report(align_feeds(spark, data_dir))
    save_report(
        spark,
        output_folder(spark, "hourly", output_dir),
        "cleaning_report",
        {"measures": reports},
    )
    return hourly


def outer_join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned hours present in any feed, with a presence flag for each feed."""
    return apply_bounds(align_feeds(spark, data_dir))
