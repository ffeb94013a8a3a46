"""Monitor new hourly data for drift between the regional total and national output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, window

from sunloom.functions.numbers import safe_divide
from sunloom.measures import REGIONAL_SOLAR, SOLAR
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.reshape import union_by_name
from sunloom.sources.tables import HOURLY_HISTORY
from sunloom.streaming.job import StreamJob

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
TOLERATED_RATIOS = (0.5, 2.0)

_WINDOW_SCHEMA = """
    grid_id bigint, window_start timestamp, n_hours bigint, national_mwh double, regional_mwh double,
    ratio double, is_alert boolean
"""


class ReconciliationStream(StreamJob):
    """Maintains 24-hour sliding ``windows``, flagging those where the two solar totals differ more than twofold."""

    inputs = (HOURLY_HISTORY,)
    arrival_column = "hour_ts"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.windows = self.table(
            "windows", _WINDOW_SCHEMA, "window_start", ["grid_id", "window_start"]
        )

    def prepare(self, hourly_df: DataFrame) -> DataFrame:
        return drop_incomplete(hourly_df, [SOLAR, REGIONAL_SOLAR]).select(
            "grid_id",
            window("hour_ts", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                "window_start"
            ),
            lit(1).alias("n_hours"),
            col(SOLAR).alias("national_mwh"),
            col(REGIONAL_SOLAR).alias("regional_mwh"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(
            _sum_by_window(batch_df),
            lambda stored, new: _flag_drift(
                _sum_by_window(union_by_name([stored, new]))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def _sum_by_window(df: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("n_hours", "national_mwh", "regional_mwh")
    ]
    return df.groupBy("grid_id", "window_start").agg(*sums)


def _flag_drift(windows_df: DataFrame) -> DataFrame:
    ratio = safe_divide("regional_mwh", "national_mwh")
    is_alert = coalesce(~ratio.between(*TOLERATED_RATIOS), lit(False))
    return windows_df.withColumns({"ratio": ratio, "is_alert": is_alert})


def stream_rolling_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the hourly table, comparing its two solar series over 24-hour windows that slide every six hours."""
    return ReconciliationStream(spark, output_dir).replay(data_dir)
