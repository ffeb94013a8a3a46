"""Write and read the published hourly table, a directory of CSV or JSON Lines part files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sunloom.measures import GRID_HOUR_KEYS, MEASURES
from sunloom.storage.files import Folder, new_temp_name, replace_folder

FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    },
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}
FORMATS = tuple(FORMAT_OPTIONS)
DEFAULT_FORMAT = "csv"

_FIELDS = [
    "grid_id bigint",
    "timestamp timestamp",
    *(f"{measure} double" for measure in MEASURES),
]


def check_format(output_format: str) -> None:
    """Raise ``ValueError`` if the output format is not supported."""
    if output_format not in FORMATS:
        raise ValueError(
            f"output format must be one of {', '.join(FORMATS)}, not {output_format!r}"
        )


def publish(hourly_df: DataFrame, path: str, output_format: str) -> None:
    """Write the dataset sorted by grid and hour, replacing any existing output at ``path``."""
    replace_folder(
        hourly_df.sparkSession,
        path,
        _create_writer(hourly_df.orderBy(*GRID_HOUR_KEYS), output_format).save,
    )


def publish_partitions(
    hourly_df: DataFrame,
    path: str,
    output_format: str,
    partition_column: str,
    also_replace: Iterable[str] = (),
) -> None:
    """Write partitioned output, overwriting only partitions that receive rows or are listed in ``also_replace``."""
    sorted_df = hourly_df.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, *GRID_HOUR_KEYS
    )
    temp_name = new_temp_name()
    _create_writer(sorted_df, output_format, [partition_column]).partitionBy(
        partition_column
    ).save(f"{path}/{temp_name}")
    for value in also_replace:
        Folder(
            hourly_df.sparkSession, f"{path}/{temp_name}/{partition_column}={value}"
        ).create()
    output_root = Folder(hourly_df.sparkSession, path)
    for name in Folder(hourly_df.sparkSession, f"{path}/{temp_name}").names():
        output_root.promote(f"{temp_name}/{name}", name)


def read_published(
    spark: SparkSession,
    path: str,
    output_format: str,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a published dataset with an explicit schema, failing on any malformed record."""
    schema = ", ".join([*_FIELDS, *(f"{name} string" for name in partition_columns)])
    reader = (
        spark.read.format(output_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[output_format])
    )
    return reader.load(path, mode="FAILFAST").withColumnRenamed("timestamp", "hour_ts")


def _create_writer(
    hourly_df: DataFrame, output_format: str, partition_columns: Sequence[str] = ()
) -> DataFrameWriter:
    check_format(output_format)
    output_df = hourly_df.select(
        *GRID_HOUR_KEYS, *MEASURES, *partition_columns
    ).withColumnRenamed("hour_ts", "timestamp")
    return output_df.write.format(output_format).options(
        **FORMAT_OPTIONS[output_format]
    )
