"""Tests that gap filling does no work outside the requested time range. The series are synthetic."""

import re

from pyspark.sql.functions import col, lit

from sunloom.functions.times import to_epoch_hour, from_epoch_hour
from sunloom.operators.interpolate import fill_hours_within
from tests.support import physical_plan, tuples


def make_filled_span(spark, first_hour: int, last_hour: int):
    """Interpolate two series over the given range. Each has a reading every 20,000 hours, equal to its epoch hour."""
    readings_df = spark.range(6).selectExpr("id % 2 AS k", "id DIV 2 * 20000 AS hour")
    time_columns = {
        "hour_ts": from_epoch_hour("hour"),
        "from_ts": from_epoch_hour(lit(first_hour)),
        "until_ts": from_epoch_hour(lit(last_hour)),
    }
    with_range_df = readings_df.withColumns(
        {**time_columns, "v": col("hour").cast("double")}
    )
    return fill_hours_within(with_range_df, ["k"], ["v"]).select(
        "k", to_epoch_hour("hour_ts"), "v"
    )


def test_short_range_scans_source_only_for_in_range_and_boundary_rows(spark):
    filled_df = make_filled_span(spark, 19_990, 20_010)
    assert (
        len(re.findall(r"^\(\d+\) Range", physical_plan(filled_df), re.MULTILINE)) == 2
    )
    assert tuples(filled_df) == [
        (k, hour, hour) for k in range(2) for hour in range(19_990, 20_011)
    ]


def test_long_range_emits_each_hour_once(spark):
    filled_df = make_filled_span(spark, 11_000, 24_096)
    assert tuples(filled_df) == [
        (k, hour, hour) for k in range(2) for hour in range(11_000, 24_097)
    ]
