"""Tests for the per-reading processing cost of a build. The readings are synthetic."""

import json
from datetime import timedelta

from sunloom.functions.times import parse_utc
from sunloom.plans import build
from sunloom.session import create_small_dataframe
from tests.support import tuples, utc

START = utc("2025-10-23T00:00")
TIMES = [(START + timedelta(hours=hour)).isoformat() for hour in range(100)]


def test_common_timestamp_formats_are_parsed_as_strictly_as_others(spark):
    valid = [
        "2025-10-23T09:00",
        "2025-10-23 09:00",
        "2025-10-23T11:00:00+02:00",
        "2025-10-23 09:00:00Z",
    ]
    valid += ["2025-10-23T09:00:00", "2025-10-23T11:00+02", "2025-10-23T09:00:00.0Z"]
    invalid = [
        "2025-10-23T25:00",
        "0000-10-23T09:00",
        "2025-10-23T09:00\n",
        "2025-02-30T09:00:00Z",
        "2025-10-23T9:00Z",
    ]
    invalid += ["2025-10-23T09:00:00Z ", "2025-10-23T09:00:00+19:00", None]
    texts_df = create_small_dataframe(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    actual = dict(tuples(texts_df.select("text", parse_utc("text").alias("instant"))))
    assert actual == dict.fromkeys(valid, utc("2025-10-23T09:00")) | dict.fromkeys(
        invalid
    )
