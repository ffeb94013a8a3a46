"""Lightweight file utilities for local and remote file systems."""

import re
import uuid
from collections.abc import Callable, Iterable

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

SUPERSEDED = "_superseded"


def new_temp_name() -> str:
    """Return a unique temporary name, prefixed with an underscore so that readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory accessed through the session's Hadoop configuration, for listings and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._root.toString()

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._system.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        self.rename(self._draft_text(text), name)

    def replace_text(self, name: str, text: str) -> None:
        """Write a file like ``add_text``, but replace any existing one."""
        self.promote(self._draft_text(text), name)

    def promote(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary entry to ``name``, archiving any existing one under ``_superseded``."""
        if self.has(name):
            self.rename(name, f"{SUPERSEDED}/{uuid.uuid4().hex}/{name}")
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        target_path = self._child(new_name)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._child(name), target_path):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in the current run."""
        self._system.delete(self._child(name), True)

    def _draft_text(self, text: str) -> str:
        temp_name = new_temp_name()
        stream = self._system.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_name

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` using one JVM call instead of two per file."""
    joined_paths = getattr(
        df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils"
    ).join(" ", df._jdf.inputFiles())
    return joined_paths.split(" ") if joined_paths else []


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write a directory with ``write_fn``, replacing any existing one at ``path`` only after the write succeeds.

    Spark's overwrite mode deletes first, so a failed run would leave no output at all.
    """
    parent_path, _, name = path.rstrip("/").rpartition("/")
    parent = Folder(spark, parent_path or ".")
    if not parent.has(name):
        write_fn(path)
        return
    temp_name = new_temp_name()
    write_fn(f"{parent.uri}/{temp_name}")
    parent.promote(temp_name, name)


class TaskFolder:
    """A directory accessed from Python tasks. Uses Arrow file systems because tasks have no JVM access."""

    def __init__(self, uri: str):
        if uri.startswith("file:"):
            self._system = arrow_fs.LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._system, self._root = arrow_fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", uri)
            )

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._system.get_file_info(f"{self._root}/{name}").is_file

    def put(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, so that a failed or retried task never leaves a partial file."""
        temp_path = f"{self._root}/{new_temp_name()}"
        target_path = f"{self._root}/{name}"
        self._system.create_dir(target_path.rpartition("/")[0])
        with self._system.open_output_stream(temp_path, buffer_size=2**16) as stream:
            stream.writelines(chunks)
        self._system.move(temp_path, target_path)
