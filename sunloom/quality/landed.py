"""Audits of saved API responses and validation of all landed sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD
from sunloom.functions.stats import mean_absolute, root_mean_square
from sunloom.functions.times import day_start, utc_day
from sunloom.measures import GHI, SOLAR
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.reshape import union_by_name
from sunloom.sources.checks import SourceError
from sunloom.sources.generation import GENERATION
from sunloom.sources.intake import MISSING_FIELD, TOO_LARGE, UNREADABLE
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.landing import read_landed
from sunloom.sources.regional import REGIONAL
from sunloom.storage.workspace import checkpoint


def validate_landed_sources(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that every landed payload and export is readable, has its required fields and is not empty.

    With ``strict``, a failed check raises a ``SourceError`` that names the source and any missing field.
    """
    is_usable = isnull("reason")
    n_timestamps = count_distinct(when(is_usable, col("reading_ts")))
    lines = read_landed(spark, data_dir, REGIONAL.table)
    # A file containing only a valid header yields no parsed rows, but must still appear in the report.
    headers = lines.filter("line_no = 1").select(
        "file_id", lit("header").alias("reason")
    )
    report = union_by_name(
        [
            _assess_items(
                GENERATION.name,
                GENERATION.parsed(spark, data_dir),
                "payload_id",
                count_if(is_usable),
            ),
            _assess_items(
                IRRADIANCE_SITES.name,
                IRRADIANCE_SITES.parsed(spark, data_dir),
                "payload_id",
                n_timestamps,
            ),
            _assess_items(
                REGIONAL.name,
                union_by_name([REGIONAL.parse(lines), headers]),
                "file_id",
                count_if(is_usable),
            ),
        ]
    )
    if strict:
        report = checkpoint(report)
        failure = (
            report.filter("status != 'ok'")
            .orderBy(isnull("missing_name"), "source", "item_id")
            .first()
        )
        if failure:
            detail = (
                f"lacks the field {failure.missing_name!r}"
                if failure.missing_name
                else f"is {failure.status}"
            )
            raise SourceError(
                f"source {failure.source}: item {failure.item_id} {detail}"
            )
    return report


def _assess_items(
    source: str, parsed: DataFrame, id_column: str, n_rows: Column
) -> DataFrame:
    reason = col("reason")
    missing_name = F.max(when(reason == MISSING_FIELD, col("evidence")))
    status = (
        when(bool_or(reason.isin(UNREADABLE, TOO_LARGE)), UNREADABLE)
        .when(missing_name.isNotNull(), MISSING_FIELD)
        .when(n_rows == 0, "empty")
        .otherwise("ok")
    )
    return parsed.groupBy(
        lit(source).alias("source"), col(id_column).alias("item_id")
    ).agg(
        status.alias("status"),
        missing_name.alias("missing_name"),
        n_rows.alias("n_rows"),
    )


def summarise_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records per source, grid and reason, to show which inputs need fixing.

    ``n_records`` counts the payloads, sites, readings or lines, and ``n_items`` the payloads or files.
    """
    rejects = union_by_name(
        source.parsed(spark, data_dir)
        .filter(isnotnull("reason"))
        .select(
            lit(source.name).alias("source"),
            "grid_id",
            "reason",
            col(source.columns[0]).alias("item_id"),
        )
        for source in (GENERATION, IRRADIANCE_SITES, REGIONAL)
    )
    return rejects.groupBy("source", "grid_id", "reason").agg(
        count("*").alias("n_records"), count_distinct("item_id").alias("n_items")
    )


def check_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag saved responses whose readings fall outside the requested date range.

    ``wholly_outside`` compares against midnight of both dates, so data that only begins during the end
    day is flagged too. ``n_outside`` counts the readings on days outside the range.
    """
    columns = ["payload_id", "start_date", "end_date", "reading_ts"]
    readings_by_source = {
        GENERATION.name: GENERATION.usable(spark, data_dir).select(*columns),
        IRRADIANCE_SITES.name: IRRADIANCE_SITES.usable(spark, data_dir)
        .select(*columns)
        .distinct(),
    }
    is_out_of_range = ~utc_day("reading_ts").between(col("start_date"), col("end_date"))
    first_ts = F.min("reading_ts")
    last_ts = F.max("reading_ts")
    return (
        union_by_name(
            df.withColumn("source", lit(source))
            for source, df in readings_by_source.items()
        )
        .groupBy("source", "payload_id", "start_date", "end_date")
        .agg(
            first_ts.alias("first_ts"),
            last_ts.alias("last_ts"),
            (
                (first_ts > day_start("end_date")) | (last_ts < day_start("start_date"))
            ).alias("wholly_outside"),
            count_if(is_out_of_range).alias("n_outside"),
        )
        .drop("start_date", "end_date")
    )


def payload_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where overlapping generation payloads have conflicting values, which averaging would hide."""
    return (
        GENERATION.usable(spark, data_dir)
        .groupBy("grid_id", "reading_ts", "fetched_at", "payload_id")
        .agg(avg(SOLAR).alias("mw"))
        .filter(isnotnull("mw"))
        .groupBy("grid_id", "reading_ts")
        .agg(
            count("*").alias("n_payloads"),
            F.min("mw").alias("min_mw"),
            F.max("mw").alias("max_mw"),
            avg("mw").alias("mean_mw"),
            max_by("mw", struct("fetched_at", "payload_id")).alias("latest_mw"),
        )
        .filter(col("max_mw") - col("min_mw") > NEAR_ZERO_THRESHOLD)
    )


def forecast_archive_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of global irradiance forecasts against later archive values, by horizon.

    The dataset mixes both endpoints, so their difference adds noise to a model's training data.
    """
    join_keys = ["grid_id", "latitude", "longitude", "reading_ts"]
    sites = IRRADIANCE_SITES.usable(spark, data_dir)
    actuals = (
        sites.filter("endpoint = 'archive'")
        .groupBy(*join_keys)
        .agg(avg(GHI).alias("truth"))
    )
    horizon = (
        when(col("reading_ts") <= col("fetched_at"), "past")
        .when(utc_day("reading_ts") == utc_day("fetched_at"), "same_day")
        .otherwise("later_day")
    )
    forecasts = sites.filter("endpoint = 'forecast'").select(
        *join_keys, GHI, horizon.alias("horizon")
    )
    errors = forecasts.join(actuals, join_keys).withColumn(
        "error", col(GHI) - col("truth")
    )
    return (
        drop_incomplete(errors, ["error"])
        .groupBy("grid_id", "horizon")
        .agg(
            count("*").alias("n_pairs"),
            avg("error").alias("bias"),
            mean_absolute("error").alias("mae"),
            root_mean_square("error").alias("rmse"),
        )
    )
