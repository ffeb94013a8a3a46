"""Base class for streaming jobs: file ingestion, checkpointing, and replay of stored tables."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from sunloom.session import run_concurrently
from sunloom.sources.tables import Table
from sunloom.storage.day_table import DayTable
from sunloom.storage.files import Folder
from sunloom.storage.workspace import output_folder

DELIVERIES = 3

_PACKED_FILE = "packed.json"


class StreamJob(ABC):
    """Reads the ``inputs`` tables as streams and merges each micro-batch into tables under ``output_dir``.

    A job restarted with the same ``output_dir`` resumes from its checkpoint.
    """

    inputs: ClassVar[tuple[Table, ...]]
    arrival_column: ClassVar[str] = "received_at"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_folder(spark, "stream", output_dir)
        self._tables: list[DayTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations to the input streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def table(
        self,
        name: str,
        schema: str,
        time_column: str,
        keys: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> DayTable:
        """Register and return an output table. Its superseded versions are expired as the job runs."""
        self._tables.append(
            DayTable(
                self.spark,
                f"{self.output_dir}/{name}",
                schema,
                time_column,
                keys,
                cluster_by,
            )
        )
        return self._tables[-1]

    def start(
        self, input_dir: str, trigger_interval: str | None = None, **reader_options
    ) -> StreamingQuery:
        """Start a query that reads Parquet files as they arrive under ``<input_dir>/<table>/``.

        With a ``trigger_interval`` such as ``5 minutes`` the query keeps running; otherwise it stops after
        processing all available data. Options such as ``maxBytesPerTrigger`` split a backlog into batches.
        """
        streams = [
            table.read_stream(self.spark, f"{input_dir}/{table.name}", **reader_options)
            for table in self.inputs
        ]
        writer = self.prepare(*streams).writeStream.foreachBatch(self._run_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.output_dir}/checkpoint")

    def replay(self, data_dir: str, n_chunks: int = DELIVERIES) -> DataFrame:
        """Replay the stored input tables through the job in arrival order and return its result.

        The query stops after each chunk and resumes from its checkpoint for the next. The tables are
        split and staged only once, so an interrupted replay continues with the remaining chunks.
        """
        output_root = Folder(self.spark, self.output_dir)
        if not output_root.has(_PACKED_FILE):
            staging_dir = f"undelivered-{uuid.uuid4().hex}"
            staging_tasks = (
                partial(self._pack, table, data_dir, n_chunks, staging_dir)
                for table in self.inputs
            )
            run_concurrently(self.spark, *staging_tasks)
            output_root.add_text(_PACKED_FILE, json.dumps([staging_dir, n_chunks]))
        staging_dir, n_chunks = json.loads(output_root.read_text(_PACKED_FILE))
        for index in range(n_chunks):
            for table in self.inputs:
                if output_root.has(chunk_path := f"{staging_dir}/{table.name}/{index}"):
                    output_root.rename(chunk_path, f"inbox/{table.name}/{index}")
            self.start(f"{self.output_dir}/inbox").awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df, batch_id)
        for table in self._tables:
            table.expire()

    def _pack(
        self, table: Table, data_dir: str, n_chunks: int, staging_dir: str
    ) -> None:
        """Stage a table as roughly equal chunks split by arrival time, without a shuffle or a sort."""
        df = table.read_raw(self.spark, data_dir)
        arrival_ts = col(self.arrival_column)
        probabilities = [index / n_chunks for index in range(1, n_chunks + 1)]
        cutoffs = df.select(unix_seconds(arrival_ts).alias("second")).approxQuantile(
            "second", probabilities, 0.01
        )
        chunks = []
        for cutoff in cutoffs[:-1]:
            has_arrived = arrival_ts <= timestamp_seconds(lit(cutoff))
            chunks.append(df.filter(has_arrived))
            df = df.filter(~has_arrived)
        table_dir = f"{self.output_dir}/{staging_dir}/{table.name}"
        write_tasks = [
            partial(chunk_df.write.parquet, f"{table_dir}/{index}")
            for index, chunk_df in enumerate([*chunks, df])
        ]
        run_concurrently(self.spark, *write_tasks)
