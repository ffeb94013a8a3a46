"""Parsing of published hourly datasets from CSV files, which may have been edited after publication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sunloom.functions.numbers import parse_number
from sunloom.measures import MEASURES
from sunloom.sources.delimited import LINE_REASONS, parse_lines
from sunloom.sources.intake import LandedSource
from sunloom.sources.tables import DATASET_CSV_LINES

# Dataset editions: the original version or a corrected one.
ORIGIN = "origin"
CORRECTED = "corrected"

FIELDS = {
    "time_text": "timestamp",
    **{measure: measure for measure in MEASURES},
    "grid_text": "grid_id",
}


def parse_datasets(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse each line into a row, without adjusting ``hour_ts`` or cleaning the six measures.

    A line-level ``grid_id``, which published datasets include, takes precedence over the file-level one.
    A missing edition defaults to ``CORRECTED``.
    """
    return parse_lines(
        lines, ",", FIELDS, "hour_ts", optional=["grid_id"], quoted=quoted
    ).withColumns(
        {
            **{measure: parse_number(measure) for measure in MEASURES},
            "grid_id": coalesce(col("grid_text").try_cast("bigint"), "grid_id"),
            "edition": coalesce("edition", lit(CORRECTED)),
        }
    )


DATASETS = LandedSource(
    name="datasets",
    table=DATASET_CSV_LINES,
    parse=parse_datasets,
    columns=("file_id", "line_no", "grid_id", "edition", "hour_ts", *MEASURES),
    reasons=LINE_REASONS,
    is_required=False,
)
