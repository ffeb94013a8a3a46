"""Shared pytest fixtures."""

import pytest

from sunloom.operators import skew
from sunloom.session import create_session


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with a half-hour offset to expose any reliance on local time."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(monkeypatch, configure):
    """Force large-input query plans on small data by disabling broadcasts and lowering the skew threshold."""
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "at scale"])
def either_plan(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "at scale":
        request.getfixturevalue("at_scale")
