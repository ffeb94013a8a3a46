"""Jobs that profile published datasets and compare their original and corrected editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    stddev_samp,
    try_divide,
    when,
)

from sunloom.functions.stats import mean_absolute
from sunloom.functions.times import hour_label
from sunloom.measures import (
    DNI,
    GRID_KEYS,
    GRID_HOUR_KEYS,
    MEASURES,
    REGIONAL_SOLAR,
    SOLAR,
)
from sunloom.operators.quantiles import QUARTILES, compute_exact_box_stats
from sunloom.operators.reshape import aggregate_to_long
from sunloom.operators.standardise import standardise
from sunloom.profiling import describe
from sunloom.session import run_concurrently
from sunloom.sources.datasets import CORRECTED, DATASETS, ORIGIN
from sunloom.storage.workspace import (
    checkpoint,
    checkpoint_and_measure,
    output_folder,
    save_table,
)

DATASET = ["grid_id", "edition"]
EDITIONS = (ORIGIN, CORRECTED)

_PEAK_COLUMNS = {
    DNI: "peak_hour_dni",
    SOLAR: "peak_hour_solar",
    REGIONAL_SOLAR: "peak_hour_csv",
}


def profile_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid_id: int | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Profile each published dataset and return one overview row per dataset.

    Datasets are read the same way as in ``load_dataset_csv``, so ``data_dir`` may be a published folder.
    """
    output_dir = output_folder(spark, "profile", output_dir)
    ingestion = DATASETS.take_in(
        spark, data_dir, output_dir, {"grid_id": grid_id}, quoted=quoted
    )
    return profile_rows(ingestion.accepted, output_dir)


def profile_rows(df: DataFrame, output_dir: str) -> DataFrame:
    """Profile the hourly rows of each grid and edition, using four scans and two sorts.

    Writes the tables ``summary``, ``boxes``, ``daily``, ``daily_trend``, ``hourly_boxes`` and ``peaks``
    under ``output_dir``. In the returned overview, a ``csv_ratio`` far from 1 indicates over-counted
    regions, and differing peak hours indicate misaligned timestamps.
    """
    moments, metrics = checkpoint_and_measure(
        describe.compute_moments(df, DATASET), largest=F.max("n_rows")
    )

    def write_table(name: str, table: DataFrame) -> DataFrame:
        return save_table(table, f"{output_dir}/{name}")

    def profile_overall() -> DataFrame:
        box_stats = write_table(
            "boxes", describe.tukey_box_stats(df, DATASET, metrics["largest"])
        )
        return write_table(
            "summary", describe.with_medians(moments, box_stats, DATASET)
        )

    def profile_by_day() -> DataFrame:
        daily_df = checkpoint(describe.daily_means(df, DATASET))
        write_table("daily", standardise(daily_df, DATASET, describe.DAILY_SCORES))
        return write_table("daily_trend", describe.daily_trend(daily_df, DATASET))

    def profile_by_hour() -> DataFrame:
        hourly_df = df.withColumn("hour_of_day", hour_label("hour_ts"))
        keys = [*DATASET, "hour_of_day"]
        box_stats = checkpoint(
            compute_exact_box_stats(
                hourly_df, keys, describe.CURVE_MEASURES, QUARTILES, metrics["largest"]
            )
        )
        write_table("hourly_boxes", _standardise_boxes(box_stats, moments))
        return write_table(
            "peaks",
            describe.peak_hours_from_medians(
                box_stats.selectExpr("*", "int(hour_of_day) AS hour"), DATASET
            ),
        )

    _, trends, peaks = run_concurrently(
        df.sparkSession, profile_overall, profile_by_day, profile_by_hour
    )
    return _build_overview(moments, trends, peaks)


def _standardise_boxes(box_stats: DataFrame, moments: DataFrame) -> DataFrame:
    """Convert box plot statistics to z-scores. This preserves order, so the underlying rows aren't needed."""
    stat_columns = ("lower_whisker", *QUARTILES, "upper_whisker")
    z_scores = {
        name: expr(f"({name} - mean_value) / sd_value") for name in stat_columns
    }
    scaled = box_stats.join(
        moments.filter("sd_value > 0").drop("n_values"), [*DATASET, "measure"]
    ).withColumns(z_scores)
    return scaled.select(*box_stats.columns).withColumnRenamed(
        "median_value", "median_z"
    )


def _build_overview(
    moments: DataFrame, trends: DataFrame, peaks: DataFrame
) -> DataFrame:
    means = (
        F.max(when(col("measure") == name, col("mean_value")))
        for name in (REGIONAL_SOLAR, SOLAR)
    )
    summary = moments.groupBy(*DATASET).agg(
        F.max("n_rows").alias("n_rows"), try_divide(*means).alias("csv_ratio")
    )
    pivoted_peaks = (
        peaks.groupBy(*DATASET)
        .pivot("measure", list(_PEAK_COLUMNS))
        .agg(first("peak_hour"))
    )
    return (
        summary.join(
            trends.select(*DATASET, "n_days", "r_ghi_solar", "r_solar_csv"),
            DATASET,
            "left",
        )
        .join(pivoted_peaks.withColumnsRenamed(_PEAK_COLUMNS), DATASET, "left")
        .fillna(0, ["n_days"])
    )


def compare_dataset_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original and corrected editions per measure, for each grid that has both.

    ``mean_abs_change`` is computed over the ``n_shared`` hours that have a value in both editions.
    """
    valid_df = DATASETS.usable(spark, data_dir).filter(col("edition").isin(*EDITIONS))
    df = checkpoint(valid_df.select(*GRID_HOUR_KEYS, "edition", *MEASURES))
    origin_stats, corrected_stats = (
        _edition_statistics(df, edition) for edition in EDITIONS
    )
    join_keys = ["grid_id", "measure"]
    return origin_stats.join(corrected_stats, join_keys).join(
        _hourly_changes(df), join_keys
    )


def _edition_statistics(df: DataFrame, edition: str) -> DataFrame:
    agg_funcs = {"mean": avg, "max": F.max, "sd": stddev_samp}
    agg_exprs = {
        measure: [
            agg_func(measure).alias(f"{edition}_{name}")
            for name, agg_func in agg_funcs.items()
        ]
        for measure in MEASURES
    }
    return aggregate_to_long(df.filter(col("edition") == edition), GRID_KEYS, agg_exprs)


def _hourly_changes(df: DataFrame) -> DataFrame:
    is_corrected = col("edition") == CORRECTED
    changes = df.groupBy(*GRID_HOUR_KEYS).agg(
        *(
            (
                avg(when(is_corrected, col(name))) - avg(when(~is_corrected, col(name)))
            ).alias(name)
            for name in MEASURES
        )
    )
    agg_exprs = {
        name: [
            count(name).alias("n_shared"),
            mean_absolute(name).alias("mean_abs_change"),
        ]
        for name in MEASURES
    }
    return aggregate_to_long(changes, GRID_KEYS, agg_exprs)
