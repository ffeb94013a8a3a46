"""Tests for column functions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, lit

from sunloom.functions import geo, numbers, stats, times
from sunloom.functions.documents import (
    get_document_field,
    json_number,
    with_parsed_json,
)
from sunloom.functions.sun import solar_elevation_sine
from sunloom.session import allow_duplicate_json_keys, create_small_dataframe
from tests.support import tuples, utc


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def apply_to_values(spark, values, data_type, function) -> dict:
    return dict(
        tuples(
            create_small_dataframe(
                spark, [(value,) for value in values], f"x {data_type}"
            ).withColumn("y", function("x"))
        )
    )


def test_parse_utc_honours_offsets_and_treats_naive_timestamps_as_utc(spark):
    expected = {
        "2026-01-15T09:00": utc("2026-01-15T09:00"),
        "2026-01-15 09:00:30": utc("2026-01-15T09:00:30"),
        "2026-01-15T09:00Z": utc("2026-01-15T09:00"),
        "2026-01-15T09:00-03:30": utc("2026-01-15T12:30"),
        "2026-01-15T00:00:00.25+0100": utc("2026-01-14T23:00:00.25"),
        "2026-10-25T02:00:00+02:00": utc("2026-10-25T00:00"),
        "2026-10-25T02:00:00+01:00": utc("2026-10-25T01:00"),
    }
    assert apply_to_values(spark, expected, "string", times.parse_utc) == expected


def test_parse_utc_rejects_partial_and_malformed_timestamps(spark):
    texts = [
        "2026-01-15",
        "2026",
        "now",
        "09:00",
        "2026-02-30T09:00",
        "2026-01-15T09:00 CET",
        "2026-01-15T09:00\n",
        "",
    ]
    assert apply_to_values(spark, texts, "string", times.parse_utc) == dict.fromkeys(
        texts
    )


def test_written_offset_is_normalised(spark):
    offsets_by_suffix = {
        "": None,
        "Z": "+00:00",
        ":00+02": "+02:00",
        ":00.5-0330": "-03:30",
        "+01:00": "+01:00",
    }
    expected = {
        f"2026-01-15T09:00{suffix}": offset
        for suffix, offset in offsets_by_suffix.items()
    }
    assert apply_to_values(spark, expected, "string", times.written_offset) == expected


def test_parse_day_accepts_only_valid_iso_dates(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(["2025-02-29", "2025-1-5", " 2025-01-05", "0000-01-01"])
    assert apply_to_values(spark, expected, "string", times.parse_day) == expected


def test_calendar_keys_floor_pre_epoch_timestamps(spark):
    df = create_small_dataframe(spark, [(utc("1969-12-31T23:59:59.5"),)], "t timestamp")
    keys = [
        function("t")
        for function in (
            times.floor_hour,
            times.utc_day,
            times.hour_label,
            times.week_start,
        )
    ]
    assert tuples(df.select(*keys)) == [
        (utc("1969-12-31T23:00"), date(1969, 12, 31), "23", date(1969, 12, 29))
    ]


def test_parse_number(spark):
    expected = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+3.": 3.0,
        ".5": 0.5,
        "1.0E-4": 1e-4,
        "1e3": 1e3,
        "1e-05": 1e-5,
    }
    expected |= {"1.0E100": 1e100, "1" + "0" * 300: 1e300}
    expected |= dict.fromkeys(
        [
            *numbers.NULL_TOKENS,
            "1,5",
            "12d",
            "Infinity",
            "1.0E999",
            ".",
            "1 2",
            "9" * 400,
        ]
    )
    assert apply_to_values(spark, expected, "string", numbers.parse_number) == expected


def test_json_parsing_requires_fully_valid_document(spark):
    expected = {'{"a": 1}': 1.0, ' {\n"a": 2.5e1}\n': 25.0, '{"a": 1, "a": 2}': 2.0}
    expected |= dict.fromkeys(
        [
            '{"a": 1}}',
            '{"a": 1},{"a": 1}',
            '{"a": 1}]',
            "{'a': 1}",
            '{"a": 1, "b": NaN}',
        ]
    )
    expected |= dict.fromkeys(['{"a": "1"}', '{"a": true}', '{"a": 1e999}', '{"A": 1}'])
    allow_duplicate_json_keys(spark)
    documents_df = with_parsed_json(
        create_small_dataframe(spark, [(text,) for text in expected], "text string"),
        "text",
    )
    assert (
        dict(
            tuples(
                documents_df.select(
                    "text", json_number(get_document_field("variant", "a"))
                )
            )
        )
        == expected
    )


def test_trend_and_correlation_use_complete_pairs(spark):
    points_df = create_small_dataframe(
        spark, [(1, 2), (2, 4), (3, 5), (4, None)], "x double, y double"
    )
    actual = points_df.agg(*stats.trend_line("x", "y"), stats.pearson("x", "y")).first()
    assert tuple(actual) == pytest.approx((1.5, 2 / 3, 0.981981))


def test_trend_and_correlation_are_null_for_near_constant_column(spark):
    points_df = create_small_dataframe(
        spark, [(0.1 + 0.2, 1), (0.3, 2), (9, None)], "x double, y double"
    )
    assert tuple(
        points_df.agg(stats.pearson("x", "y"), *stats.trend_line("x", "y")).first()
    ) == (None, None, None)


def test_error_metrics(spark):
    predictions_df = create_small_dataframe(
        spark, [(1, 1, 7), (2, 3, 7), (3, 5, 7)], "y double, guess double, flat double"
    )
    assert tuple(
        predictions_df.agg(*stats.error_metrics("y", "guess")).first()
    ) == pytest.approx((1, math.sqrt(5 / 3), -1.5))
    assert predictions_df.agg(*stats.error_metrics("flat", "guess")).first().r2 is None


@pytest.mark.parametrize(
    ("a", "b", "degrees"), [((0, 179.5), (0, -179.5), 1), ((90, 0), (-90, 0), 180)]
)
def test_great_circle_distance(spark, a, b, degrees):
    chord = geo.chord_km(
        *(
            geo.to_cartesian(lit(latitude), lit(longitude))
            for latitude, longitude in (a, b)
        )
    )
    distance = spark.range(1).select(geo.chord_to_arc_km(chord)).first()[0]
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)


@pytest.mark.parametrize(
    ("instant", "latitude", "longitude", "elevation"),
    [
        ("2025-06-21T12:02", 45.0, 0.0, 90 - 45 + 23.44),
        ("2025-12-21T05:58", 45.0, 90.0, 90 - 45 - 23.44),
        ("2025-06-21T00:00", 90.0, 17.0, 23.44),
        ("2025-03-20T06:07:30", 0.0, 0.0, 0.0),
    ],
)
def test_solar_elevation_at_solstices_and_equinox(
    spark, instant, latitude, longitude, elevation
):
    elevation_sine = solar_elevation_sine(
        lit(utc(instant)), lit(latitude), lit(longitude)
    )
    assert spark.range(1).select(F.degrees(asin(elevation_sine))).first()[
        0
    ] == pytest.approx(elevation, abs=0.05)
