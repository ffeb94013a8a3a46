"""Ingestion of landed sources: valid rows are accepted and invalid rows are quarantined with a reason.

Parsers never drop rows. They add a rejection ``reason``, null for valid rows, and the offending text
as ``evidence``. A single pass over the raw data therefore produces the accepted rows, the quarantined
rows and the counts.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from sunloom.functions.documents import MAX_STRING_LENGTH
from sunloom.operators.skew import join_lookup
from sunloom.sources.checks import SourceError
from sunloom.sources.landing import read_landed
from sunloom.sources.tables import Table
from sunloom.storage.files import Folder
from sunloom.storage.workspace import checkpoint, output_folder, save_table

log = logging.getLogger(__name__)

# Rejection reasons shared by all sources: an entire payload or file is unreadable, is missing a required
# field or has no known grid, or a single reading has an unparseable timestamp.
UNREADABLE = "unreadable"
MISSING_FIELD = "missing_field"
UNKNOWN_GRID = "unknown_grid"
BAD_TIME = "bad_time"
# A response that failed to parse but exceeds the length limit, so it may still be valid.
TOO_LARGE = "too_large"


def parse_failure_reason(body_col: str) -> Column:
    """Return the rejection reason for a response body that failed to parse."""
    return when(length(body_col) > MAX_STRING_LENGTH, TOO_LARGE).otherwise(UNREADABLE)


@dataclass(frozen=True)
class IngestionResult:
    """The stored output of an ingestion run, with counts of accepted rows and of rejected rows by reason."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class LandedSource:
    """A source of landed files, defined by its parser, output columns and rejection reasons."""

    name: str
    table: Table
    parse: Callable[..., DataFrame]
    columns: tuple[str, ...]
    reasons: tuple[str, ...]
    is_required: bool = True

    def parsed(self, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Lazily parse the source and return all rows with their rejection ``reason``."""
        return self._judge(read_landed(spark, data_dir, self.table), options)

    def usable(self, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Lazily return the valid rows with all parser columns, without quarantining invalid rows."""
        return self.parsed(spark, data_dir, **options).filter(isnull("reason"))

    def take_in(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        default_ids: Mapping | None = None,
        **options,
    ) -> IngestionResult:
        """Ingest the files into ``<name>/outcome=accepted`` and ``<name>/outcome=quarantined``.

        ``default_ids`` supplies IDs for files with non-canonical names. A required source with no valid rows
        raises ``SourceError``, but only after the quarantined rows are written so that they can be inspected.
        """
        folder = f"{output_folder(spark, 'intake', output_dir)}/{self.name}"
        raw_df = read_landed(
            spark,
            data_dir,
            self.table,
            default_ids,
            output_folder(spark, self.table.name),
        )
        observation = Observation()
        stored_df = save_table(
            self._sort_out(raw_df, options).observe(observation, *self._tallies()),
            folder,
            "outcome",
        )
        return self._report(stored_df, observation.get, folder)

    def top_up(
        self, spark: SparkSession, data_dir: str, output_dir: str
    ) -> IngestionResult:
        """Ingest incrementally: like ``take_in``, but parse only payloads and files new or changed since the last call.

        Each call writes a batch under ``<name>/``. The manifest ``<name>/items`` is overwritten last, and maps
        each payload or file still in the source to its content hash and the batch that contains its rows.
        """
        folder = f"{output_dir}/{self.name}"
        id_col = self.columns[0]
        batch_id = f"batch-{uuid.uuid4().hex}"
        digest = bit_xor(xxhash64(*self.table.columns)).alias("digest")
        manifest = read_landed(spark, data_dir, self.table).groupBy(id_col).agg(digest)
        if Folder(spark, folder).has("items/_SUCCESS"):
            manifest = checkpoint(
                manifest.join(
                    spark.read.parquet(f"{folder}/items"), [id_col, "digest"], "left"
                )
            )
            manifest, changed_ids = manifest.fillna(
                batch_id, ["batch"]
            ), manifest.filter("batch IS NULL").select(id_col)
        else:
            manifest = manifest.withColumn("batch", lit(batch_id))
            changed_ids = None

        raw_df = read_landed(
            spark,
            data_dir,
            self.table,
            staging_dir=output_folder(spark, self.table.name),
            only=changed_ids,
        )
        observation = Observation()
        batch_df = self._sort_out(raw_df, {}).observe(observation, *self._tallies())
        batch_df.write.parquet(f"{folder}/{batch_id}")
        manifest = save_table(manifest, f"{folder}/items")
        if changed_ids is None:
            return self._report(
                spark.read.schema(batch_df.schema).parquet(f"{folder}/{batch_id}"),
                observation.get,
                folder,
            )
        batch_ids = {batch_id, *manifest.agg(collect_set("batch")).first()[0]}
        stored_df = spark.read.schema(batch_df.schema).parquet(
            *(f"{folder}/{name}" for name in batch_ids)
        )
        stored_df = stored_df.selectExpr(
            "*", "split_part(_metadata.file_path, '/', -2) AS batch"
        )
        current_df = join_lookup(stored_df, manifest.drop("digest"), [id_col, "batch"])
        return self._report(
            current_df, current_df.agg(*self._tallies()).first().asDict(), folder
        )

    def _judge(self, raw_df: DataFrame, options: Mapping) -> DataFrame:
        reason = coalesce("reason", when(isnull("grid_id"), UNKNOWN_GRID))
        return self.parse(raw_df, **options).withColumn("reason", reason)

    def _sort_out(self, raw_df: DataFrame, options: Mapping) -> DataFrame:
        return self._judge(raw_df, options).selectExpr(
            *self.columns,
            "reason",
            "if(reason IS NULL, NULL, evidence) AS evidence",
            "if(reason IS NULL, 'accepted', 'quarantined') AS outcome",
        )

    def _tallies(self) -> list[Column]:
        reason_counts = (
            expr(f"count_if(reason = '{name}') AS {name}")
            for name in (*self.reasons, UNKNOWN_GRID)
        )
        return [expr("count_if(reason IS NULL) AS accepted"), *reason_counts]

    def _report(
        self, stored_df: DataFrame, counts: dict[str, int], folder: str
    ) -> IngestionResult:
        accepted_df = stored_df.filter("outcome = 'accepted'").select(*self.columns)
        quarantined_df = stored_df.filter("outcome = 'quarantined'").select(
            *self.columns, "reason", "evidence"
        )
        log.info("source %s: %d rows accepted", self.name, counts["accepted"])
        for reason, count in counts.items():
            if count and reason != "accepted":
                log.warning("source %s: %d set aside as %s", self.name, count, reason)
        if self.is_required and not counts["accepted"]:
            missing_field_row = (
                quarantined_df.filter(col("reason") == MISSING_FIELD)
                .select("evidence")
                .first()
            )
            cause = (
                f", and lacks the field {missing_field_row.evidence!r}"
                if missing_field_row
                else ""
            )
            raise SourceError(
                f"source {self.name} has no usable rows{cause}; see {folder}"
            )
        return IngestionResult(accepted_df, quarantined_df, counts)
