"""Incremental updates of stored regional totals for late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD
from sunloom.functions.times import add_hours
from sunloom.measures import (
    CONSUMPTION,
    GRID_HOUR_KEYS,
    REGION_KEYS,
    REGION_HOUR_KEYS,
    REGION_MEASURES,
    REGIONAL_SOLAR,
    double_columns_ddl,
)
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.resample import filter_to_changed_hours
from sunloom.plans.hourly import region_hours, sum_regions
from sunloom.plans.region_history import RegionHistory
from sunloom.sources.tables import REGIONAL_READINGS
from sunloom.storage.day_table import Commit, DayTable
from sunloom.storage.workspace import output_folder

ON_TIME_HOURS = 2

_REGION_HOURS_SCHEMA = f"grid_id bigint, region_name string, hour_ts timestamp, {double_columns_ddl(REGION_MEASURES)}"
_TOTALS_SCHEMA = f"grid_id bigint, hour_ts timestamp, {REGIONAL_SOLAR} double, {CONSUMPTION} double, n_regions bigint"


class TotalsStore:
    """Hourly totals per grid, stored with the uninterpolated regional hours they are derived from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.region_hours = DayTable(
            spark,
            f"{folder}/region_hours",
            _REGION_HOURS_SCHEMA,
            "hour_ts",
            REGION_HOUR_KEYS,
        )
        self.totals = DayTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, "hour_ts", GRID_HOUR_KEYS
        )
        self._history = RegionHistory(self.region_hours)

    def load(self, readings: DataFrame) -> None:
        """Run a full load from ``readings``, replacing any stored data."""
        self._rebuild(self.region_hours.replace_all(region_hours(readings)))

    def apply(self, late_readings: DataFrame, readings: DataFrame) -> DataFrame:
        """Apply ``late_readings``, a subset of ``readings``, and return the new or changed totals.

        Affected hours are recomputed from the readings rather than adjusted by a delta, so this is
        idempotent, even after an interrupted run.
        """
        old_head = self.totals.head()
        commit = self.region_hours.upsert(
            region_hours(
                filter_to_changed_hours(readings, late_readings, REGION_HOUR_KEYS)
            )
        )
        if commit.spans_most_days():
            self._rebuild(commit)
        else:
            self._history.note_edges(commit)
            self.totals.upsert(
                sum_regions(self._history.filled_within(*self._history.reach(commit)))
            )
        new_head = self.totals.head()
        return _changed_totals(
            self.totals.read(new_head.written_days(), as_of=old_head),
            self.totals.read_change(new_head),
        )

    def _rebuild(self, commit: Commit) -> None:
        self._history.note_edges(commit)
        self.totals.replace_all(sum_regions(self._history.filled()))


def _changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    def prefix_measures(totals: DataFrame, prefix: str) -> DataFrame:
        values = totals.select(*GRID_HOUR_KEYS, REGIONAL_SOLAR, CONSUMPTION)
        return values.toDF(
            *GRID_HOUR_KEYS, f"{prefix}_solar_mw", f"{prefix}_consumption_mw"
        )

    max_abs_diff = expr(
        "greatest(abs(new_solar_mw - old_solar_mw), abs(new_consumption_mw - old_consumption_mw))"
    )
    joined = prefix_measures(before, "old").join(
        prefix_measures(after, "new"), GRID_HOUR_KEYS, "right"
    )
    return joined.filter(max_abs_diff.isNull() | (max_abs_diff > NEAR_ZERO_THRESHOLD))


def refresh_late_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the totals of on-time regional readings, apply the late ones, and return the changed hours.

    A reading is late if it arrived more than two hours after it was measured. A late reading can also
    change neighbouring interpolated values or extend its region's series.
    """
    readings = drop_incomplete(
        REGIONAL_READINGS.read(spark, data_dir), [*REGION_KEYS, "reading_ts"]
    )
    is_late = col("received_at") > add_hours("reading_ts", ON_TIME_HOURS)
    store = TotalsStore(spark, output_folder(spark, "totals", output_dir))
    if not store.totals.head().number:
        store.load(readings.filter(~is_late))
    return store.apply(readings.filter(is_late), readings)
