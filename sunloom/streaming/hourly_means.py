"""Incrementally maintain exact hourly means of per-timestamp means."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from sunloom.operators.resample import filter_to_changed_hours, with_hour
from sunloom.operators.skew import apply_in_bounded_tasks
from sunloom.storage.day_table import Commit, DayTable


class HourlyMeans:
    """Maintains ``hours``, keyed by series and hour, from a companion ``log`` table. ``finish`` may add columns.

    A late reading can change the weight of every timestamp in its hour, so hourly running sums are not enough.
    The log stores each batch's sums and counts per timestamp, and affected hours are recomputed from it.
    """

    def __init__(
        self,
        hours: DayTable,
        measures: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda hours: hours,
    ):
        self.hours = hours
        self._measures = measures
        self._finish = finish
        series_fields = [hours.schema[name] for name in hours.keys if name != "hour_ts"]
        self._instant = [*(field.name for field in series_fields), "reading_ts"]
        column_defs = [
            f"{field.name} {field.dataType.simpleString()}" for field in series_fields
        ]
        column_defs += [
            "reading_ts timestamp, n_rows bigint",
            *(f"{name} double, n_{name} bigint" for name in measures),
        ]
        self.log = DayTable(
            hours.spark, f"{hours.path}_instants", ", ".join(column_defs), "reading_ts"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> Commit:
        """Idempotently append a batch's partial aggregates to the log and recompute the affected hours."""
        sums = [F.sum(name).alias(name) for name in self._measures]
        counts = [
            count("*").alias("n_rows"),
            *(count(name).alias(f"n_{name}") for name in self._measures),
        ]

        def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._instant).agg(*sums, *counts)

        commit = self.log.append(
            apply_in_bounded_tasks(
                batch_df, aggregate_by_timestamp, ["reading_ts"], self._instant
            ),
            batch_id,
        )
        self.log.expire()
        log_df = self.log.read(commit.written_days())
        if self.log.fills_its_days(commit):
            return self.hours.replace_days(self._resample(log_df))
        return self.hours.upsert(
            self._resample(
                filter_to_changed_hours(
                    log_df, self.log.read_change(commit), self.hours.keys
                )
            )
        )

    def _resample(self, log_df: DataFrame) -> DataFrame:
        n_rows = F.sum("n_rows").alias("n_rows")
        means = [
            expr(f"try_divide(sum({name}), sum(n_{name})) AS {name}")
            for name in self._measures
        ]

        def aggregate_by_hour(df: DataFrame) -> DataFrame:
            grouped_means = (
                df.groupBy(*self._instant, "hour_ts")
                .agg(*means, n_rows)
                .groupBy(*self.hours.keys)
            )
            return grouped_means.agg(
                *(avg(name).alias(name) for name in self._measures), n_rows
            )

        return self._finish(
            apply_in_bounded_tasks(
                with_hour(log_df), aggregate_by_hour, self.hours.keys
            )
        )
