"""Staging of archive tables as text files for the collectors, using the same code path at any data volume.

Spark writes a few large files rather than one per response or export, so IDs are embedded in the
records. Responses are written as JSON Lines, and export lines as UTF-8 text prefixed with their IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, split

from sunloom.sources.file_names import (
    decode_ids,
    encode_ids,
    is_line_based,
    name_fields,
)
from sunloom.sources.tables import Table

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxStringLen": 2**31 - 1,
}


def round_trip_through_files(
    archive: DataFrame, table: Table, staging_dir: str
) -> DataFrame:
    """Write an archive's rows as text files to a new directory on shared storage, then read them back."""
    reader = archive.sparkSession.read
    if not is_line_based(table):
        archive.write.options(**_JSON_OPTIONS).json(staging_dir)
        return (
            reader.schema(table.schema)
            .options(**_JSON_OPTIONS)
            .json(staging_dir, mode="FAILFAST")
        )

    escaped = expr(r"replace(replace(line_text, '%', '%25'), '\n', '%0A')")
    archive.select(concat_ws(",", encode_ids(table), escaped)).write.text(
        staging_dir, lineSep="\n"
    )
    n_ids = len(name_fields(table))
    records = reader.text(staging_dir, lineSep="\n").select(
        split("value", ",", n_ids + 1).alias("parts")
    )
    unescaped = expr(rf"replace(replace(get(parts, {n_ids}), '%0A', '\n'), '%25', '%')")
    return records.withColumns(
        {**decode_ids(col("parts"), table), "line_text": unescaped}
    ).select(*table.columns)
