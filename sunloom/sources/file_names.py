"""Naming convention for landed files.

A canonical file name joins the table's non-content columns with commas. Strings are URL-encoded and
timestamps are in epoch microseconds::

    generation_payloads/<payload_id>,<grid_id>,<start_date>,<end_date>,<fetched_at>.json
    irradiance_payloads/<payload_id>,<grid_id>,<start_date>,<end_date>,<endpoint>,<fetched_at>.json
    regional_csv_lines/<file_id>,<line_no>,<grid_id>.csv
    dataset_csv_lines/<file_id>,<line_no>,<grid_id>,<edition>.csv

``line_no`` is the number of the file's first line: 1, unless a large file is split into parts. A file with
any other name, such as ``export.csv``, uses a hash of its path as its ID; the caller supplies the other fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    least,
    lit,
    regexp_replace,
    split,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
    xxhash64,
)

from sunloom.sources.tables import Table


def is_line_based(table: Table) -> bool:
    """Return whether the table has one row per line rather than one row per file."""
    return "line_text" in table.columns


def file_suffix(table: Table) -> str:
    """Return the extension of the table's landed files."""
    return ".csv" if is_line_based(table) else ".json"


def name_fields(table: Table) -> list[str]:
    """Return the columns encoded in a canonical file name. The first is the file's ID."""
    return [name for name in table.columns if name not in ("body", "line_text")]


def encode_ids(table: Table) -> Column:
    """Encode a row's ``name_fields`` as a comma-separated string. Nulls become empty fields."""
    encoders = {"timestamp": unix_micros, "string": url_encode}
    parts = [
        encoders.get(table.columns[name], col)(name).cast("string")
        for name in name_fields(table)
    ]
    return array_join(array(*parts), ",", null_replacement="")


def decode_ids(parts: Column, table: Table) -> dict[str, Column]:
    """Decode the output of ``encode_ids``, already split on commas. Unparseable values become null."""

    def decode_field(text: Column, dtype: str) -> Column:
        if dtype == "timestamp":
            return timestamp_micros(text.try_cast("bigint"))
        return try_url_decode(text) if dtype == "string" else text.try_cast(dtype)

    return {
        name: decode_field(get(parts, i), table.columns[name])
        for i, name in enumerate(name_fields(table))
    }


def file_name(table: Table) -> Column:
    """Build the canonical file name for a row of ``table``."""
    return concat(encode_ids(table), lit(file_suffix(table)))


def resolve_file_ids(
    path: Column, name: Column, table: Table, default_ids: Mapping
) -> dict[str, Column]:
    """Parse ``name_fields`` from a canonical file name, falling back to ``default_ids`` for other names."""
    parsed_ids = decode_ids(split(regexp_replace(name, r"\.[a-z]+$", ""), ","), table)
    is_canonical = least(*(value.isNotNull() for value in parsed_ids.values()))
    fallback_ids = {name_fields(table)[0]: xxhash64(path), "line_no": 1, **default_ids}
    return {
        field: when(is_canonical, value).otherwise(fallback_ids.get(field))
        for field, value in parsed_ids.items()
    }
