"""Jobs that clean, export, upsert and backfill the stored hourly table."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from sunloom.functions.numbers import all_finite
from sunloom.functions.times import utc_day
from sunloom.measures import UPPER_BOUNDS, CONSUMPTION, GRID_HOUR_KEYS, MEASURES, SOLAR
from sunloom.operators import skew
from sunloom.operators.bounds import apply_bounds
from sunloom.operators.periods import Period
from sunloom.plans.hourly import unified_hourly
from sunloom.session import run_concurrently
from sunloom.sources.tables import HOURLY_HISTORY
from sunloom.storage.day_table import DayTable
from sunloom.storage.publish import publish, read_published
from sunloom.storage.workspace import output_folder, save_report, save_table

log = logging.getLogger(__name__)

DAYS_PER_WRITE = 7


def clean_physical_bounds(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MEASURES,
    ceilings: Mapping[str, float] = UPPER_BOUNDS,
) -> DataFrame:
    """Apply physical bounds to the stored table and count the clipped and nulled values in each row.

    Columns missing from the table are ignored. Columns without an upper bound are only clipped at zero.
    """

    def count_true(conditions: Iterable[Column]) -> Column:
        return sum(
            (when(condition, 1).otherwise(0) for condition in conditions), lit(0)
        )

    history = HOURLY_HISTORY.read(spark, data_dir)
    target_columns = [name for name in history.columns if name in columns]
    counts = {
        "n_clipped": count_true(col(name) < 0 for name in target_columns),
        "n_nulled": count_true(
            col(name) > ceilings[name] for name in target_columns if name in ceilings
        ),
    }
    return apply_bounds(history.withColumns(counts), target_columns, ceilings)


def export_history(
    history: DataFrame, output_dir: str, output_format: str
) -> DataFrame:
    """Publish hourly rows to a folder named after their date range, and read them back."""
    first_day, last_day = history.agg(
        utc_day(F.min("hour_ts")), utc_day(F.max("hour_ts"))
    ).first()
    label = f"{first_day}_{last_day}" if first_day else "empty"
    folder = f"{output_dir}/hourly_{label}.{output_format}"
    publish(history, folder, output_format)
    return read_published(history.sparkSession, folder, output_format)


def export_hourly_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored table as JSON records with ISO timestamps and explicit nulls."""
    return export_history(
        HOURLY_HISTORY.read(spark, data_dir),
        output_folder(spark, "export", output_dir),
        "json",
    )


def export_hourly_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored table as CSV with a header, empty fields for nulls and timestamps with UTC offsets."""
    return export_history(
        HOURLY_HISTORY.read(spark, data_dir),
        output_folder(spark, "export", output_dir),
        "csv",
    )


def upsert_hourly_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly built hourly rows into the stored table, replacing any overlapping hours.

    The table is initialised as a copy of the history. ``change_kind`` marks each row as kept, updated or
    inserted relative to that copy. The merge is idempotent, even after an interrupted run.
    """
    output_dir = output_folder(spark, "history", output_dir)
    schema = f"{HOURLY_HISTORY.schema}, change_kind string"
    table = DayTable(spark, f"{output_dir}/hourly", schema, "hour_ts", GRID_HOUR_KEYS)

    def init_table() -> None:
        if not table.head().number:
            table.replace_all(
                HOURLY_HISTORY.read(spark, data_dir).withColumn(
                    "change_kind", lit("kept")
                )
            )

    _, new_hours = run_concurrently(
        spark, init_table, lambda: unified_hourly(spark, data_dir, output_dir)
    )
    table.merge(new_hours, _upsert_hours)
    merged = table.read()
    counts = dict.fromkeys(["inserted", "updated", "kept"], 0) | dict(
        merged.groupBy("change_kind").count().collect()
    )
    log.info("stored hours by kind of change: %s", counts)
    save_report(spark, output_dir, "merge_report", counts)
    return merged


def _upsert_hours(stored: DataFrame, new_hours: DataFrame) -> DataFrame:
    """Upsert by grid and hour. A new row overwrites every stored measure, even with nulls."""
    has_new_row = isnotnull("new")
    previous_kind = col("change_kind")
    kind = (
        when(previous_kind.isNull(), "inserted")
        .when(has_new_row & (previous_kind == "kept"), "updated")
        .otherwise(previous_kind)
    )
    measures = [
        when(has_new_row, col(f"new.{name}")).otherwise(col(name)).alias(name)
        for name in MEASURES
    ]
    joined = stored.join(
        new_hours.select(*GRID_HOUR_KEYS, struct(*MEASURES).alias("new")),
        GRID_HOUR_KEYS,
        "full",
    )
    return joined.select(*GRID_HOUR_KEYS, *measures, kind.alias("change_kind"))


def backfill(
    table: DayTable,
    df: DataFrame,
    days_per_write: int = DAYS_PER_WRITE,
    should_stop: Callable[[float], bool] = lambda progress: False,
) -> list[str]:
    """Write the days of ``df`` that are missing from the table, one commit per day, and return the committed days.

    ``should_stop`` is called with the completed fraction before each commit. A day left staged but
    uncommitted by an early stop or a crash is not visible to readers, and the next run rewrites it.
    """
    row_counts = dict(
        df.filter(table.day.isNotNull()).groupBy(table.day).count().collect()
    )
    pending = sorted(row_counts.keys() - table.head().days.keys())
    committed = []
    for days in batched(pending, days_per_write):
        period = Period(date.fromisoformat(days[0]), date.fromisoformat(days[-1]))
        batch = period.restrict(df, table.time_column).filter(table.day.isin(*days))
        version = _stage_in_bounded_tasks(
            table, batch, sum(row_counts[day] for day in days)
        )
        for day in days:
            if should_stop(len(committed) / len(pending)):
                log.warning("backfill stopped before committing %s", day)
                return committed
            table.commit_days(version, [day])
            committed.append(day)
    return committed


def _stage_in_bounded_tasks(table: DayTable, df: DataFrame, n_rows: int) -> str:
    """Stage rows, range-partitioning large inputs by time.

    Rebalancing sizes partitions by compressed bytes, which can leave one task with millions of rows to sort.
    """
    if n_rows <= skew.ROWS_PER_TASK:
        return table.stage(df)
    n_tasks = skew.estimate_task_count(table.spark, n_rows)
    repartitioned = df.withColumn("_tie", skew.salt_column(df)).repartitionByRange(
        n_tasks, table.time_column, "_tie"
    )
    return table.stage(repartitioned, rebalance=False)


def resume_daily_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the hourly table by day, stop midway, resume, and return the stored totals per grid and day.

    This exercises the recovery path of ``backfill``. The hourly rows are built once from all readings,
    so their values don't depend on where the run is interrupted.
    """
    output_dir = output_folder(spark, "backfill", output_dir)
    table = DayTable(spark, f"{output_dir}/hourly", HOURLY_HISTORY.schema, "hour_ts")
    # Sort the files by time so that each batch can skip the Parquet pages outside its date range.
    hourly = unified_hourly(spark, data_dir, output_dir).sortWithinPartitions("hour_ts")
    hourly = save_table(hourly, f"{output_dir}/built")
    backfill(table, hourly, should_stop=lambda progress: progress >= 0.5)
    backfill(table, hourly)
    return (
        table.read()
        .groupBy("grid_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_hours"),
            count_if(all_finite(MEASURES)).alias("n_complete"),
            F.sum(SOLAR).alias("solar_mwh"),
            F.sum(CONSUMPTION).alias("consumption_mwh"),
        )
    )
