"""Input tables and their declared schemas. Each is stored in the data directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunloom.measures import IRRADIANCE, MEASURES, REGION_MEASURES
from sunloom.operators.missing import null_non_finite
from sunloom.sources.checks import require_columns, require_rows


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to data types."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within the data directory."""
        return f"{self.name}.parquet"

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, without normalising values."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.file_name}")

    def read_undeclared(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with an inferred schema. The declared schema would fill missing columns with nulls."""
        return spark.read.parquet(f"{data_dir}/{self.file_name}")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, replacing NaN and infinite values with null."""
        return self._normalise(self.read_raw(spark, data_dir))

    def read_stream(self, spark: SparkSession, folder: str, **options) -> DataFrame:
        """Stream Parquet files from ``folder`` and its subdirectories, normalising values as in ``read``."""
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        return self._normalise(reader.parquet(folder))

    def _normalise(self, df: DataFrame) -> DataFrame:
        return null_non_finite(
            df, [name for name, dtype in self.columns.items() if dtype == "double"]
        )

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise ``SourceError`` if the table is empty or is missing a declared column."""
        stored_df = self.read_undeclared(spark, data_dir)
        require_rows(stored_df, self.name)
        require_columns(stored_df, self.name, self.columns)


def _doubles(names: tuple[str, ...]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


_REQUEST_COLUMNS = {
    "payload_id": "bigint",
    "grid_id": "bigint",
    "start_date": "date",
    "end_date": "date",
}
_RESPONSE_COLUMNS = {"fetched_at": "timestamp", "body": "string"}
_LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "grid_id": "bigint"}
_READING_COLUMNS = {"reading_id": "bigint", "grid_id": "bigint"}

# Archives of landed files: one row per saved response, or per physical line.
GENERATION_PAYLOADS = Table(
    "generation_payloads", {**_REQUEST_COLUMNS, **_RESPONSE_COLUMNS}
)
IRRADIANCE_PAYLOADS = Table(
    "irradiance_payloads",
    {**_REQUEST_COLUMNS, "endpoint": "string", **_RESPONSE_COLUMNS},
)
REGIONAL_CSV_LINES = Table(
    "regional_csv_lines", {**_LINE_COLUMNS, "line_text": "string"}
)
DATASET_CSV_LINES = Table(
    "dataset_csv_lines", {**_LINE_COLUMNS, "edition": "string", "line_text": "string"}
)

# Feeds of typed readings. Redelivered rows are exact duplicates, including the ID.
GENERATION_READINGS = Table(
    "generation_readings",
    {
        **_READING_COLUMNS,
        "production_type": "string",
        "reading_ts": "timestamp",
        "production_mw": "double",
        "received_at": "timestamp",
    },
)
IRRADIANCE_READINGS = Table(
    "irradiance_readings",
    {
        **_READING_COLUMNS,
        "park_id": "bigint",
        "reading_ts": "timestamp",
        **_doubles(IRRADIANCE),
        "received_at": "timestamp",
    },
)
REGIONAL_READINGS = Table(
    "regional_readings",
    {
        **_READING_COLUMNS,
        "region_name": "string",
        "reading_ts": "timestamp",
        **_doubles(REGION_MEASURES),
        "data_status": "string",
        "received_at": "timestamp",
    },
)
FEEDS = {
    "generation": GENERATION_READINGS,
    "irradiance": IRRADIANCE_READINGS,
    "regional": REGIONAL_READINGS,
}

# The stored hourly table, with one row per grid and hour.
HOURLY_HISTORY = Table(
    "hourly_history",
    {"grid_id": "bigint", "hour_ts": "timestamp", **_doubles(MEASURES)},
)

SOLAR_PARKS = Table(
    "solar_parks",
    {
        "park_id": "bigint",
        "grid_id": "bigint",
        "latitude": "double",
        "longitude": "double",
    },
)
RUN_REQUESTS = Table(
    "run_requests",
    {
        "run_id": "bigint",
        "grid_id": "bigint",
        "requested_at": "timestamp",
        "start_date": "string",
        "end_date": "string",
        "output_format": "string",
    },
)
