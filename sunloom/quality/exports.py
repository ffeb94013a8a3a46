"""Audits of the regional CSV exports: skipped lines, values parsed as null and UTC offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sunloom.functions.numbers import is_null_token
from sunloom.functions.times import to_epoch_hour, parse_local_date, written_offset
from sunloom.measures import CONSUMPTION, SOLAR
from sunloom.sources.delimited import split_by_header
from sunloom.sources.landing import read_landed
from sunloom.sources.regional import FIELDS, REGIONAL, SEPARATOR

_RAW_TEXT_COLUMNS = {
    "region_name": "region_text",
    SOLAR: "solar_text",
    CONSUMPTION: "consumption_text",
}


def count_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped lines, padded lines and repeated headers in each regional export."""
    lines = split_by_header(
        read_landed(spark, data_dir, REGIONAL.table), SEPARATOR, FIELDS
    )
    in_body = col("line_no") != 1
    has_text = in_body & ~col("is_blank")
    field_count_diff = col("n_fields") - col("n_header_fields")
    n_blank = count_if(in_body & col("is_blank"))
    n_too_long = count_if(has_text & (field_count_diff > 0))
    is_repeated_header = (
        has_text & (field_count_diff <= 0) & (col("date_text") == FIELDS["date_text"])
    )
    return (
        lines.filter(isnotnull("n_header_fields"))
        .groupBy("file_id")
        .agg(
            count_if(in_body).alias("n_lines"),
            n_blank.alias("n_blank"),
            n_too_long.alias("n_too_long"),
            count_if(has_text & (field_count_diff < 0)).alias("n_short"),
            (n_blank + n_too_long).alias("n_skipped"),
            count_if(is_repeated_header).alias("n_repeated_headers"),
        )
    )


def count_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exports' null tokens, absent values and unrecognised strings that silently parse as null."""

    def capture_if_null(field: str, raw_column: str) -> Column:
        return when(
            isnull(field),
            struct(lit(field).alias("field_name"), col(raw_column).alias("text")),
        )

    null_fields = array_compact(
        array(
            *(
                capture_if_null(field, raw_column)
                for field, raw_column in _RAW_TEXT_COLUMNS.items()
            )
        )
    )
    kind = (
        when(isnull("text"), "absent")
        .when(is_null_token("text"), "token")
        .otherwise("other_text")
    )
    return (
        REGIONAL.usable(spark, data_dir)
        .select("file_id", inline(null_fields))
        .groupBy(
            "field_name",
            kind.alias("kind"),
            coalesce("text", lit("")).alias("raw_text"),
        )
        .agg(count("*").alias("n_lines"), count_distinct("file_id").alias("n_files"))
    )


def utc_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exports' UTC offsets per day, to detect DST transitions and timestamps without an offset."""
    return (
        REGIONAL.usable(spark, data_dir)
        .groupBy(
            "grid_id",
            parse_local_date("time_text").alias("written_day"),
            coalesce(written_offset("time_text"), lit("none")).alias("utc_offset"),
        )
        .agg(
            count("*").alias("n_lines"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            count_distinct(to_epoch_hour("reading_ts")).alias("n_utc_hours"),
        )
    )
