"""Tests that the README stays in sync with the code."""

from pathlib import Path

from sunloom.catalog import JOBS


def test_every_job_is_listed():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []
