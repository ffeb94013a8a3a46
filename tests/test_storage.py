"""Tests for table storage and jobs that must be safe to interrupt and rerun."""

import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from sunloom.plans.history import (
    clean_physical_bounds,
    export_hourly_json,
    upsert_hourly_history,
)
from sunloom.plans.hourly import unified_hourly
from sunloom.plans.late import refresh_late_hours
from sunloom.plans.series import compact_regional_series
from sunloom.session import create_small_dataframe
from sunloom.sources import tables
from sunloom.storage.workspace import save_table, shared_root
from tests.support import utc

SCHEMA = "t timestamp, v int"


def timestamp_on_day(day: int):
    return utc(f"2026-01-{day:02}T23:30")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, [(timestamp_on_day(day), value) for day, value in pairs], SCHEMA
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    save_table(spark.range(3), output_dir)
    with pytest.raises(Exception, match="broken"):
        save_table(
            spark.range(1).select(raise_error("broken").cast("long").alias("id")),
            output_dir,
        )
    assert spark.read.parquet(output_dir).count() == 3
    assert save_table(spark.range(5), output_dir).count() == 5


def test_shared_root_requires_checkpoint_dir_outside_local_mode():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)
    session.sparkContext.master = "local[2]"
    assert Path(shared_root(session)).is_dir()
    session.conf.get.return_value = "hdfs:///shared"
    assert shared_root(session) == "hdfs:///shared"
