"""Readers for landed files and the archive tables that replace them after compaction.

A data directory stores a landed source as individual UTF-8 files in ``<table>/``, as the archive
``<table>.parquet``, or as a mix of both. Single-source jobs also accept one file, or a directory that
directly contains the files. In every case, parsers receive rows with the archive's schema.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup
from sunloom.session import allow_duplicate_json_keys
from sunloom.sources.checks import SourceError, require_columns
from sunloom.sources.file_names import (
    is_line_based,
    resolve_file_ids,
    name_fields,
    file_suffix,
)
from sunloom.sources.loose_files import MIN_SPLIT_BYTES, LooseFiles, path_part
from sunloom.sources.staging import round_trip_through_files
from sunloom.sources.tables import Table
from sunloom.storage.files import Folder


def read_landed(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    default_ids: Mapping | None = None,
    staging_dir: str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read a landed source, optionally filtered to the payload or file IDs in ``only``.

    ``default_ids`` supplies IDs, such as ``grid_id``, for files whose names don't encode them. If
    ``staging_dir`` is set, the archive is staged there as text files and read back. Reading a JSON source
    also allows duplicate JSON keys for the whole session.
    """

    def filter_by_id(df: DataFrame) -> DataFrame:
        return df if only is None else join_lookup(df, only, only.columns)

    data_folder, dfs = Folder(spark, data_dir), []
    if not is_line_based(table):
        allow_duplicate_json_keys(spark)
    if data_folder.has(table.file_name):
        archive = filter_by_id(_read_archive(spark, data_dir, table))
        dfs.append(
            round_trip_through_files(archive, table, staging_dir)
            if staging_dir
            else archive
        )
    if data_folder.has(table.name):
        dfs.append(
            filter_by_id(
                read_files(spark, f"{data_dir}/{table.name}", table, default_ids)
            )
        )
    if dfs:
        return union_by_name(dfs)
    if any(name.endswith(file_suffix(table)) for name in data_folder.names()):
        return filter_by_id(read_files(spark, data_dir, table, default_ids))
    raise SourceError(f"source {table.name} is not in {data_dir}")


def _read_archive(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    require_columns(table.read_undeclared(spark, data_dir), table.name, table.columns)
    archive = table.read_raw(spark, data_dir)
    # The text is highly compressed, so even an archive too small to split is worth repartitioning across all cores.
    n_cores = spark.sparkContext.defaultParallelism
    if Folder(spark, data_dir).size_of(table.file_name) < n_cores * MIN_SPLIT_BYTES:
        return archive.repartition(n_cores, *name_fields(table)[:2])
    return archive


def read_files(
    spark: SparkSession, location: str, table: Table, default_ids: Mapping | None = None
) -> DataFrame:
    """Read a file, or all matching files under a directory, as rows of ``table``. Multiline JSON is supported."""
    files = LooseFiles(spark, location, f"*{file_suffix(table)}")
    id_columns = resolve_file_ids(col("path"), path_part(-1), table, default_ids or {})
    if not is_line_based(table):
        return files.bodies().withColumns(id_columns).select(*table.columns)
    metadata = (
        files.paths()
        .withColumns(id_columns)
        .withColumnRenamed("line_no", "first_line_no")
    )
    lines = join_lookup(files.lines(), metadata, ["path"]).withColumn(
        "line_no", expr("first_line_no + line_no - 1")
    )
    return lines.select(*table.columns)
