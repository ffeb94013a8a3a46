"""Whole-file and line-by-line readers for arbitrarily named UTF-8 files, including empty ones."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    split_part,
    url_decode,
)

from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup
from sunloom.session import listing_by_core, create_small_dataframe
from sunloom.storage.files import Folder, list_input_files
from sunloom.storage.workspace import checkpoint

# Delimited files larger than this are split across tasks.
WHOLE_FILE_BYTES = 32 * 2**20
MIN_SPLIT_BYTES = 4 * 2**20

_PATH = "_metadata.file_path AS path"


def path_part(index: int) -> Column:
    """Return a URL-decoded segment of ``path``: -1 is the file name and -2 is the parent directory name."""
    return url_decode(
        replace(split_part("path", lit("/"), lit(index)), lit("+"), lit("%2B"))
    )


class LooseFiles:
    """A reader for a single file, or for all files under a directory tree that match the glob ``pattern``.

    Each row includes its file's URI as ``path``. ``only`` is a SQL predicate that may reference no other
    column; files it excludes are never opened. ``location`` may also be a list of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | list[str],
        pattern: str = "*",
        only: str = "true",
    ):
        self._spark = spark
        self._location = location
        self._only = only
        self._options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
        with listing_by_core(spark):
            self._files = spark.read.format("binaryFile").load(
                location, **self._options
            )

    @classmethod
    def at(cls, spark: SparkSession, paths: Sequence[str]) -> "LooseFiles":
        """Create a reader from ``path`` values, skipping missing files. Their directories are not listed again."""

        def create_reader(file_paths: Sequence[str]) -> "LooseFiles":
            return cls(
                spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in file_paths]
            )

        decoded_paths = list(map(unquote, paths))
        try:
            return create_reader(decoded_paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        folder = Folder(spark, decoded_paths[0])
        return create_reader([path for path in decoded_paths if folder.has(path)])

    def paths(self) -> DataFrame:
        """Return the ``path`` of each file, using the file listing because Spark's scans skip empty files."""
        path_rows = [
            (path.replace(":///", ":/", 1),) for path in list_input_files(self._files)
        ]
        return create_small_dataframe(self._spark, path_rows, "path string").filter(
            self._only
        )

    def bodies(self) -> DataFrame:
        """Return each file's full text as ``body``, which is null for an empty file."""
        return union_by_name([self._whole(self._files), self._empty()])

    def lines(self) -> DataFrame:
        """Return each ``line_text`` with a 1-based ``line_no``. An empty file yields a blank line 0 and no header."""
        is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
        dfs = [_split_lines(self._whole(self._files.filter(is_small)))]
        if not self._files.filter(~is_small).isEmpty():
            with listing_by_core(self._spark):
                large_files_df = self._spark.read.text(
                    self._location, lineSep="\n", **self._options
                ).filter(~is_small)
            dfs.append(
                _number_lines(
                    self._chosen(
                        large_files_df,
                        "_metadata.file_block_start",
                        "value AS line_text",
                    )
                )
            )
        dfs.append(self._empty().selectExpr("path", "0L AS line_no", "'' AS line_text"))
        return union_by_name(dfs).withColumn(
            "line_text", expr(r"trim(TRAILING '\r' FROM line_text)")
        )

    def _chosen(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(_PATH, *columns).filter(self._only)

    def _whole(self, files: DataFrame) -> DataFrame:
        # Coalesce to avoid many small output files: by default, Spark assigns 32 files per task however small they are.
        n_splits = (
            self._sizes().agg(F.sum("length")).first()[0] or 0
        ) // MIN_SPLIT_BYTES
        n_partitions = max(self._spark.sparkContext.defaultParallelism, n_splits)
        return self._chosen(files, "string(content) AS body").coalesce(n_partitions)

    def _sizes(self) -> DataFrame:
        """Return the ``length`` in bytes of each non-empty file."""
        return self._chosen(self._files, "length").coalesce(
            self._spark.sparkContext.defaultParallelism
        )

    def _empty(self) -> DataFrame:
        return self.paths().join(self._sizes(), "path", "left_anti")


def _split_lines(files: DataFrame) -> DataFrame:
    body = col("body")
    trimmed_body = left(body, length(body) - body.endswith("\n").cast("int"))
    lines = files.select(
        "path", posexplode(split(trimmed_body, "\n")).alias("place", "line_text")
    )
    return lines.selectExpr("path", "place + 1L AS line_no", "line_text")


def _number_lines(df: DataFrame) -> DataFrame:
    """Number each file's lines without sorting them, even when the file is split across tasks.

    Generated row IDs are consecutive within a file block, so each block only needs an offset based on
    the number of lines before it.
    """
    lines = checkpoint(df.withColumn("serial", monotonically_increasing_id()))
    block_keys = ["path", "file_block_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.min("serial").alias("first_serial"), count("*").alias("n_lines"))
        .select(
            *block_keys,
            (cumulative_lines - col("n_lines") - col("first_serial")).alias("shift")
        )
    )
    return join_lookup(lines, offsets, block_keys).selectExpr(
        "path", "shift + serial + 1 AS line_no", "line_text"
    )
