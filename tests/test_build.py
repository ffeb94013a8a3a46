"""Tests for building a published dataset from landed files, using a hand-computed example.

The files and their data quality issues are synthetic.
"""

import json
import logging
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from sunloom import cli
from sunloom.plans.build import build_hourly_dataset
from sunloom.plans.end_to_end import build_profile_train
from sunloom.plans.serve import run_requested_builds
from sunloom.profiling.datasets import profile_dataset
from sunloom.quality.landed import summarise_quarantine, validate_landed_sources

DAY = "2026-01-15"
SOLAR_VALUES = {
    "10:00": -5,
    "11:00": 260,
    "11:30": 280,
    "12:00": 22000,
    "13:00": 22001,
    "15:00": 500,
}
SITES = (
    (
        [0, 100, 300, 1500, 200, 100, 10],
        [0, 50, 200, 400, 100, None, 0],
        [0, 50, 100, 700, 100, 60, 10],
    ),
    (
        [-2, 200, None, 1200, 200, 120, 10],
        [0, 70, 220, 420, 100, None, 0],
        [0, 130, 120, 600, 100, 80, 10],
    ),
)
EXPORT = """\
Région;Date;Date - Heure;Consommation (MW);Solaire (MW)
Nord;2026-01-15;2026-01-15T11:00:00+01:00;1000;100
Nord;2026-01-15;2026-01-15T11:00:00+01:00;1000;200
Nord;2026-01-15;2026-01-15T11:30:00+01:00;1200;300
Nord;2026-01-15;2026-01-15T14:00:00+01:00;1400;525
Nord;2026-01-15;2026-01-15T15:00:00+01:00;ND;N/A
Région;Date;Date - Heure;Consommation (MW);Solaire (MW)
Sud;2026-01-15;2026-01-15T10:00:00+01:00;2000;-
Sud;;2026-01-15T11:00:00+01:00;2000;50
Sud;2026-01-15;2026-01-15T12:00:00+01:00;;30000
Sud;2026-01-15;2026-01-15T13:00:00+01:00;2200;-500
Sud;2026-01-15;2026-01-15T13:30:00+01:00;9;9;extra
Sud;2026-01-15;2026-01-15T14:00:00+01:00;2300
"""
DATASET = """\
grid_id,timestamp,solar_production_mw,ghi,dni,dhi,solar_production_mw_csv,consumption_mw
7,2026-01-15 09:00:00+00:00,0.0,0.0,0.0,0.0,0.0,2000.0
7,2026-01-15 10:00:00+00:00,270.0,150.0,60.0,90.0,275.0,3100.0
7,2026-01-15 11:00:00+00:00,22000.0,300.0,210.0,110.0,,3300.0
7,2026-01-15 12:00:00+00:00,,1350.0,410.0,,0.0,3500.0
7,2026-01-15 14:00:00+00:00,500.0,110.0,,70.0,525.0,1400.0
"""


def read_published_text(folder: Path) -> str:
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def test_invalid_arguments_fail_before_reading_input(spark, caplog):
    with pytest.raises(ValueError, match="output format"):
        build_hourly_dataset(spark, "nowhere", output_format="xlsx")
    dir_args = ["--data-dir=nowhere", "--output-dir=nowhere"]
    assert (
        cli.main(
            ["build", *dir_args, "--start-date=2026-01-02", "--end-date=2026-01-01"]
        )
        == 1
    )
    assert "is after end date" in caplog.text
