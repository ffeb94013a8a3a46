"""Incremental gap filling of stored regional hours, reading only the day partitions a commit can affect."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    collect_set,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from sunloom.functions.times import day_start, to_epoch_hour, utc_day
from sunloom.measures import (
    GRID_KEYS,
    REGION_KEYS,
    REGION_HOUR_KEYS,
    REGION_MEASURES,
    double_columns_ddl,
)
from sunloom.operators.interpolate import (
    fill_hours,
    fill_hours_within,
    find_affected_ranges,
)
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup, apply_in_bounded_tasks
from sunloom.storage.day_table import Commit, DayTable
from sunloom.storage.workspace import checkpoint_and_measure

_EDGE_SCHEMA = f"""
    grid_id bigint, region_name string, day_ts timestamp,
    edges array<struct<hour_ts timestamp, {double_columns_ddl(REGION_MEASURES)}>>
"""


class RegionHistory:
    """The uninterpolated regional hours in a table, selected by the SQL predicate ``regional_filter``.

    A second table stores the daily boundary rows (edges) of each series: its first and last hour, and
    the first and last non-null hour of each measure. These are the only rows of a day that are needed
    to interpolate other days.
    """

    def __init__(self, hours: DayTable, regional_filter: str = "true"):
        self.hours = hours
        self._is_regional = regional_filter
        self.edges = DayTable(
            hours.spark,
            f"{hours.path}_edges",
            _EDGE_SCHEMA,
            "day_ts",
            [*REGION_KEYS, "day_ts"],
        )

    def note_edges(self, commit: Commit) -> None:
        """Update the boundary rows after a commit to the hourly table."""
        row = struct("hour_ts", *REGION_MEASURES)
        boundary_rows = [
            agg_fn(when(isnotnull(name), row))
            for name in ("hour_ts", *REGION_MEASURES)
            for agg_fn in (F.min, F.max)
        ]
        edges = array_distinct(array_compact(array(*boundary_rows))).alias("edges")
        day = day_start(utc_day("hour_ts")).alias("day_ts")
        days = commit.written_days()
        hourly = self.hours.read(days).filter(self._is_regional)
        if all(len(commit.days[written_day]) == 1 for written_day in days):
            self.edges.replace_days(hourly.groupBy(*REGION_KEYS, day).agg(edges))
        else:
            changed_regions = (
                self.hours.read_change(commit).select(*REGION_KEYS).distinct()
            )
            self.edges.upsert(
                join_lookup(hourly, changed_regions, REGION_KEYS)
                .groupBy(*REGION_KEYS, day)
                .agg(edges)
            )
        self.edges.expire()

    def reach(self, commit: Commit) -> tuple[DataFrame, list[str]]:
        """Return the range (``from_ts`` to ``until_ts``) a commit can affect per grid, and the stored days covered.

        The commit must already have been passed to ``note_edges``.
        """
        changed = self.hours.read_change(commit)
        changed_ranges = changed.selectExpr(
            "grid_id", "hour_ts AS from_ts", "hour_ts AS until_ts"
        )
        hours_with_edges = self._with_edges(commit.written_days())
        affected_ranges = find_affected_ranges(
            hours_with_edges,
            changed.filter(self._is_regional),
            REGION_KEYS,
            REGION_MEASURES,
        )
        bounds = [
            F.min("from_ts").alias("from_ts"),
            F.max("until_ts").alias("until_ts"),
        ]
        day_ranges = collect_set(
            array(*(utc_day(name).cast("string") for name in ("from_ts", "until_ts")))
        )
        ranges, metrics = checkpoint_and_measure(
            union_by_name([changed_ranges, affected_ranges])
            .groupBy(*GRID_KEYS)
            .agg(*bounds),
            days=day_ranges,
        )
        return ranges, [
            day
            for day in commit.days
            if any(first <= day <= last for first, last in metrics["days"])
        ]

    def filled_within(self, ranges: DataFrame, days: Sequence[str]) -> DataFrame:
        """Return the gap-filled hours of all regions within the ranges and days returned by ``reach``."""
        return fill_hours_within(
            join_lookup(self._with_edges(days), ranges, GRID_KEYS),
            REGION_KEYS,
            REGION_MEASURES,
        )

    def filled(self) -> DataFrame:
        """Return the gap-filled hours of the full history."""
        fill = partial(
            fill_hours,
            keys=REGION_KEYS,
            measures=REGION_MEASURES,
            within=self._stored_span(),
        )
        return apply_in_bounded_tasks(
            self.hours.read().filter(self._is_regional), fill, GRID_KEYS, REGION_KEYS
        )

    def _stored_span(self) -> tuple[Column, Column]:
        """Return the first and last epoch hour of the stored days.

        Gap filling skips the search for very long gaps when this range is too short to contain one.
        """
        days = lit(list(self.hours.head().days)).cast("array<date>")
        return (
            to_epoch_hour(day_start(array_min(days))),
            to_epoch_hour(day_start(array_max(days))) + 23,
        )

    def _with_edges(self, days: Sequence[str]) -> DataFrame:
        """Read all regional hours for ``days``, and only the boundary rows for other days."""
        hourly = (
            self.hours.read(days)
            .filter(self._is_regional)
            .select(*REGION_HOUR_KEYS, *REGION_MEASURES)
        )
        other_edges = self.edges.read(self.edges.head().days.keys() - set(days))
        return hourly.unionByName(other_edges.select(*REGION_KEYS, inline("edges")))
