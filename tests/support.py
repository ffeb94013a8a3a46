"""Helpers for building small tables and comparing results."""

import contextlib
import io
import os
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sunloom.learning.examples import FEATURES, LABEL
from sunloom.sources.tables import Table
from sunloom.storage.files import Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(name: str) -> str:
    """Return the path of the named sample data directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(table_name: str, commit_number: int):
    """Return a context manager that crashes the given day table commit after its data is written but before it is recorded."""
    original_add_text = Folder.add_text

    def add_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if (
            folder.uri.endswith(f"/{table_name}/commits")
            and int(name.removesuffix(".json")) == commit_number
        ):
            raise SimulatedCrash
        original_add_text(folder, name, text)

    return mock.patch.object(Folder, "add_text", add_text_or_crash)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert the rows to a pandas DataFrame with timezone-naive UTC timestamps."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types))).to_pandas()


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pd.DataFrame) -> None:
    """Assert that rows match in any order, within floating-point tolerance. Reject NaN in ``actual`` so it cannot match a null."""
    table = actual.toArrow()
    for name, column in zip(table.column_names, table.columns):
        assert not (
            pa.types.is_floating(column.type)
            and True in column.is_nan().unique().to_pylist()
        ), name
    actual_pdf = to_pandas(table)
    expected = to_pandas(expected) if isinstance(expected, DataFrame) else expected
    assert list(actual_pdf.columns) == list(expected.columns)
    sort_columns = sorted(
        actual_pdf.columns,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    actual_pdf, expected = (
        pdf.sort_values(sort_columns, ignore_index=True)
        for pdf in (actual_pdf, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf, expected, check_exact=False, rtol=1e-9, atol=1e-8
    )


def design_matrix(rows: pd.DataFrame) -> np.ndarray:
    """Return the feature matrix with a leading intercept column."""
    return np.column_stack([np.ones(len(rows)), rows[list(FEATURES)]])


def predict_least_squares(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Fit ordinary least squares on the training rows and return predictions for the test rows."""
    return design_matrix(test) @ np.linalg.lstsq(design_matrix(train), train[LABEL])[0]


def rms(errors) -> float:
    """Return the root mean square, or NaN if any error is missing."""
    return float(np.sqrt(np.mean(np.square(np.asarray(errors)))))
