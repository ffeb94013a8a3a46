"""Fail-fast validation of input sources."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class SourceError(ValueError):
    """Raised when a source is missing or invalid. The message identifies the source."""


def require_columns(df: DataFrame, source_name: str, columns: Iterable[str]) -> None:
    """Raise ``SourceError`` for the first required column missing from the source."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SourceError(
            f"source {source_name} lacks the column {missing_columns[0]!r}"
        )


def require_rows(df: DataFrame, source_name: str) -> None:
    """Raise ``SourceError`` if the source is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise SourceError(f"source {source_name} has no rows")
