"""The shared working directory, used for checkpoints that truncate lineage and as the default output location."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sunloom.storage.files import Folder, replace_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sunloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_folder(
    spark: SparkSession, purpose: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared root."""
    return (
        output_dir or f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared root for a step's intermediate tables, and delete it on exit."""
    root = Folder(spark, shared_root(spark))
    name = f"{purpose}-{uuid.uuid4().hex}"
    Folder(spark, f"{root.uri}/{name}").create()
    try:
        yield f"{root.uri}/{name}"
    finally:
        root.delete(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def save_table(
    df: DataFrame, output_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame as Parquet, replacing any previous output, and return a DataFrame that reads it back."""
    replace_folder(
        df.sparkSession,
        output_dir,
        lambda path: df.write.parquet(path, partitionBy=partition_by),
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def save_report(spark: SparkSession, output_dir: str, name: str, report: dict) -> None:
    """Write a small run report, which may contain dataclasses, to ``<name>.json``."""
    Folder(spark, output_dir).replace_text(
        f"{name}.json", json.dumps(report, indent=2, default=asdict)
    )
