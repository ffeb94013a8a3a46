"""Jobs that expose intermediate stages of the hourly pipeline and compact the regional feed into an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    row_number,
    spark_partition_id,
)

from sunloom.measures import (
    CONSUMPTION,
    IRRADIANCE,
    PARK_KEYS,
    REGION_KEYS,
    REGION_MEASURES,
    SOLAR,
)
from sunloom.operators.duplicates import (
    collapse_by_type,
    collapse_mean,
    later_occurrences,
)
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.skew import (
    join_lookup,
    collapse_hot_duplicates,
    estimate_task_count,
)
from sunloom.plans.hourly import filled_regions, region_hours, sum_regions
from sunloom.sources.tables import IRRADIANCE_READINGS, REGIONAL_READINGS
from sunloom.storage.workspace import output_folder, save_table

REGION_INSTANT = [*REGION_KEYS, "reading_ts"]


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every regional reading with the same region and timestamp as an earlier one."""
    readings = REGIONAL_READINGS.read_raw(spark, data_dir).select(
        "reading_id", *REGION_INSTANT
    )
    duplicates = later_occurrences(readings, REGION_INSTANT, "reading_id")
    return duplicates.select(
        "reading_id", "occurrence", *REGION_INSTANT, "first_reading_id"
    )


def dedup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate irradiance readings from overlapping downloads by averaging per park and timestamp."""
    return collapse_mean(
        IRRADIANCE_READINGS.read(spark, data_dir),
        [*PARK_KEYS, "reading_ts"],
        IRRADIANCE,
    )


def dedup_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate regional readings: average numeric columns and take the first non-null value of the rest."""
    return collapse_by_type(
        REGIONAL_READINGS.read_raw(spark, data_dir), REGION_INSTANT, "reading_id"
    )


def site_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average irradiance across a grid's parks at each timestamp, and count the parks."""
    group_keys = ["grid_id", "reading_ts"]
    means = [avg(measure).alias(measure) for measure in IRRADIANCE]
    readings = drop_incomplete(IRRADIANCE_READINGS.read(spark, data_dir), group_keys)
    return readings.groupBy(*group_keys).agg(
        *means, count_distinct("park_id").alias("n_parks")
    )


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular and duplicate regional readings to one row per region and hour."""
    return region_hours(REGIONAL_READINGS.read(spark, data_dir)).drop("n_rows")


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a continuous hourly series for each region, flagging added hours and filled values."""
    return filled_regions(REGIONAL_READINGS.read(spark, data_dir)).select(
        *REGION_KEYS,
        "hour_ts",
        *REGION_MEASURES,
        "is_added",
        col(f"{SOLAR}_filled").alias("solar_filled"),
        col(f"{CONSUMPTION}_filled").alias("consumption_filled"),
    )


def national_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gap-filled regions into hourly solar output and consumption per grid, without applying bounds."""
    return sum_regions(filled_regions(REGIONAL_READINGS.read(spark, data_dir)))


def compact_regional_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the arrival-ordered regional feed as an archive sorted by series and time.

    Redelivered readings are deduplicated. Files cover non-overlapping key ranges, so a query for one
    series can skip nearly all of them. Returns each stored reading with its position within its grid.
    """
    folder = f"{output_folder(spark, 'archive', output_dir)}/regional_series"
    readings, n_rows = collapse_hot_duplicates(
        REGIONAL_READINGS.read_raw(spark, data_dir), "reading_id"
    )
    archive = _sort_and_deduplicate(
        readings, [*REGION_INSTANT, "reading_id"], estimate_task_count(spark, n_rows)
    )
    stored = save_table(archive.withColumn("range_no", spark_partition_id()), folder)
    return _with_series_positions(stored).select(
        "reading_id", *REGION_INSTANT, "series_pos"
    )


def _sort_and_deduplicate(
    df: DataFrame, sort_keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Return the distinct rows, range-partitioned and sorted by ``sort_keys`` with nulls last.

    Duplicates are adjacent within a partition after the sort, so dropping them needs no extra shuffle.
    """
    # A window sorts its keys nulls first. Putting an is-null flag before each key makes that match the output order.
    null_flags = {f"_lacks_{name}": isnull(name) for name in sort_keys}
    nulls_last_keys = [name for pair in zip(null_flags, sort_keys) for name in pair]
    other_columns = [name for name in df.columns if name not in sort_keys]
    dedup_window = Window.partitionBy(*nulls_last_keys, *other_columns).orderBy(
        sort_keys[-1]
    )
    return (
        df.repartitionByRange(n_partitions, *map(asc_nulls_last, sort_keys))
        .withColumns(null_flags)
        .withColumn("_copy_no", row_number().over(dedup_window))
        .filter("_copy_no = 1")
        .sortWithinPartitions(*nulls_last_keys)
        .select(*df.columns)
    )


def _with_series_positions(archive: DataFrame) -> DataFrame:
    """Number each grid's rows from their row indexes in the sorted files, avoiding another sort."""
    indexed = archive.select("*", "_metadata.file_name", "_metadata.row_index")
    file_keys = ["grid_id", "range_no", "file_name"]
    running_count = F.sum("n_rows").over(
        Window.partitionBy("grid_id").orderBy("range_no", "file_name")
    )
    offsets = (
        indexed.groupBy(*file_keys)
        .agg(count("*").alias("n_rows"), F.min("row_index").alias("first_index"))
        .select(
            *file_keys,
            (running_count - col("n_rows") - col("first_index")).alias("shift"),
        )
    )
    return join_lookup(indexed, offsets, file_keys).withColumn(
        "series_pos", expr("shift + row_index + 1")
    )
