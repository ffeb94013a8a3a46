"""Tests for shuffle volume when compacting the regional feed. The readings are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from sunloom.operators import skew
from tests.support import tuples, utc

NOON = utc("2025-09-01T12:00")


def make_reading(reading_id, grid_id=1, region="a", time=NOON, solar=1.0) -> tuple:
    return reading_id, grid_id, region, time, solar, None, None, NOON


def read_archive_files(folder) -> list:
    return [
        pq.read_table(path)
        for path in sorted((folder / "regional_series").glob("part-*"))
    ]


def test_hot_key_deduplication_keeps_distinct_rows_with_same_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 100)
    df = spark.range(3_000).selectExpr("if(id < 1000, id, NULL) AS k", "id % 2 AS v")
    deduplicated_df, n_rows = skew.collapse_hot_duplicates(df, "k")
    assert n_rows == 1_002 and tuples(deduplicated_df) == tuples(df.distinct())
