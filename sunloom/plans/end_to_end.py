"""End-to-end pipeline that builds the dataset, then runs profiling and training on the published files."""

from pyspark.sql import DataFrame, SparkSession

from sunloom.learning.training import train_and_test
from sunloom.measures import GRID_KEYS, GRID_HOUR_KEYS, SOLAR
from sunloom.operators.periods import Period
from sunloom.operators.skew import join_lookup
from sunloom.plans.build import (
    DEFAULT_END,
    DEFAULT_START,
    build_hourly_dataset,
    dataset_folder,
)
from sunloom.plans.collect import load_dataset_csv
from sunloom.profiling.datasets import profile_rows
from sunloom.session import run_concurrently
from sunloom.storage.workspace import output_folder


def build_profile_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: str | None = DEFAULT_START,
    end_date: str | None = DEFAULT_END,
    quoted: bool = False,
) -> DataFrame:
    """Publish a period's hourly dataset as CSV, then read it back to profile it and train the model.

    The ``profile`` and ``training`` tables are written to ``output_dir`` alongside the build output.
    Returns each published hour with its grid's summary statistics and, for complete rows, its prediction.
    """
    period, output_dir = Period.parse(start_date, end_date), output_folder(
        spark, "build", output_dir
    )
    build_hourly_dataset(
        spark, data_dir, output_dir, str(period.first_day), str(period.last_day), "csv"
    )
    hourly = load_dataset_csv(
        spark, dataset_folder(output_dir, period, "csv"), output_dir, quoted=quoted
    )
    summary_stats, predictions = run_concurrently(
        spark,
        lambda: profile_rows(hourly, f"{output_dir}/profile"),
        lambda: train_and_test(hourly, GRID_HOUR_KEYS, f"{output_dir}/training"),
    )
    scored = hourly.selectExpr(*GRID_HOUR_KEYS, f"{SOLAR} AS actual_mw").join(
        predictions.drop("actual_mw"), GRID_HOUR_KEYS, "left"
    )
    return join_lookup(
        scored,
        summary_stats.select(
            *GRID_KEYS, "csv_ratio", "r_ghi_solar", "r_solar_csv", "peak_hour_solar"
        ),
        GRID_KEYS,
    )
