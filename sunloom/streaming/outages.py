"""Detect feed outages and recoveries for each park."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from sunloom.functions.times import to_epoch_hour, seconds_between
from sunloom.measures import PARK_KEYS
from sunloom.operators.reshape import union_by_name
from sunloom.sources.tables import IRRADIANCE_READINGS
from sunloom.storage.workspace import checkpoint_and_measure
from sunloom.streaming.job import StreamJob

log = logging.getLogger(__name__)

OUTAGE_THRESHOLD_SECONDS = 150 * 60

_OUTAGE_KEY = [*PARK_KEYS, "silent_since"]
_OUTAGE_SCHEMA = (
    "grid_id bigint, park_id bigint, silent_since timestamp, resumed_at timestamp"
)
_ACTIVITY_SCHEMA = "grid_id bigint, park_id bigint, first_at timestamp, last_at timestamp, is_reported boolean"


class OutageStream(StreamJob):
    """Opens a row in ``outages`` when a park sends no data for over 150 minutes, and closes it when data resumes.

    The current time is the latest arrival in the whole feed, including rows without a park. The state between
    batches is only each park's first and last arrival. Out-of-order arrivals, as when a backlog is batched
    by file, are counted in a logged warning and split any outage that they fall within.
    """

    inputs = (IRRADIANCE_READINGS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.outages = self.table(
            "outages", _OUTAGE_SCHEMA, "silent_since", _OUTAGE_KEY
        )
        self.last_heard = self.table("last_heard", _ACTIVITY_SCHEMA, "last_at")

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.select(*PARK_KEYS, "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_heard.has_batch(batch_id):
            return
        spans_df, metrics = checkpoint_and_measure(
            _activity_spans(self.last_heard.read(), batch_df),
            now=F.max(unix_micros("last_at")),
            n_old=F.sum(when(col("is_old"), col("n_arrivals"))),
        )
        split_spans_df = spans_df
        if metrics["n_old"]:
            log.warning(
                "batch %d: %d arrivals are older than their park's last one",
                batch_id,
                metrics["n_old"],
            )
            split_spans_df = _split_at_outages(
                spans_df,
                self.outages.read().filter(_exceeds_outage_threshold("resumed_at")),
            )
        latest_arrival = timestamp_micros(lit(metrics["now"]).cast("long"))
        is_outage = _exceeds_outage_threshold(coalesce("resumed_at", latest_arrival))
        needs_upsert = when(col("is_reported"), isnotnull("resumed_at")).otherwise(
            is_outage
        )

        # Upsert the outages first, because they depend on the stored spans that the second write replaces.
        self.outages.upsert(
            _find_gaps(split_spans_df).filter(needs_upsert & isnotnull("park_id")),
            batch_id,
        )
        state_df = spans_df.groupBy(*PARK_KEYS).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        self.last_heard.replace_all(
            state_df.withColumn(
                "is_reported", _exceeds_outage_threshold(latest_arrival, "last_at")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the outages, excluding any that no longer exceed the threshold after out-of-order arrivals."""
        return self.outages.read().filter(
            isnull("resumed_at") | _exceeds_outage_threshold("resumed_at")
        )


def _exceeds_outage_threshold(end: Column | str, start: str = "silent_since") -> Column:
    return seconds_between(start, end) > OUTAGE_THRESHOLD_SECONDS


def _activity_spans(state_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Return each park's stored activity span, plus one span per hour with arrivals in this batch.

    An outage is always longer than an hour, so each hour is aggregated to its first and last arrival.
    This keeps window partitions small even for a park with a very high volume of readings.
    """
    hourly_df = arrivals_df.groupBy(
        *PARK_KEYS, to_epoch_hour("received_at").alias("hour")
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("n_arrivals"),
    )
    stored_last_at = F.max(when(isnull("hour"), col("last_at"))).over(
        Window.partitionBy(*PARK_KEYS)
    )
    return union_by_name([state_df, hourly_df]).withColumn(
        "is_old", isnotnull("hour") & (col("first_at") < stored_last_at)
    )


def _split_at_outages(spans_df: DataFrame, closed_outages_df: DataFrame) -> DataFrame:
    """For each park with out-of-order arrivals, split its stored span into the spans between its closed outages."""
    park_outages_df = closed_outages_df.join(
        spans_df.filter("is_old"), PARK_KEYS, "left_semi"
    )
    boundaries_df = park_outages_df.selectExpr(
        *PARK_KEYS, "silent_since AS last_at", "resumed_at", "true AS is_reported"
    )
    park_window = Window.partitionBy(*PARK_KEYS)
    first_at = coalesce(
        lag("resumed_at").over(park_window.orderBy("last_at")),
        F.min("first_at").over(park_window),
    )
    stored_spans_df = union_by_name(
        [spans_df.filter("hour IS NULL"), boundaries_df]
    ).withColumn("first_at", first_at)
    return union_by_name([spans_df.filter("hour IS NOT NULL"), stored_spans_df])


def _find_gaps(spans_df: DataFrame) -> DataFrame:
    """Return the gap after each distinct span end. Its length is zero or negative if another span continues from it."""
    later_spans_window = (
        Window.partitionBy(*PARK_KEYS)
        .orderBy(desc("silent_since"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped_by_end = spans_df.groupBy(*PARK_KEYS, col("last_at").alias("silent_since"))
    span_ends_df = grouped_by_end.agg(
        F.min("first_at").alias("first_at"), bool_or("is_reported").alias("is_reported")
    )
    return span_ends_df.withColumn(
        "resumed_at", F.min("first_at").over(later_spans_window)
    )


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the irradiance feed into a table of outages per park. Open outages have a null ``resumed_at``."""
    return OutageStream(spark, output_dir).replay(data_dir)
