"""Training data loading and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from sunloom.functions.draws import DEFAULT_SEED, deterministic_uniform
from sunloom.measures import IRRADIANCE, MEASURES, SOLAR
from sunloom.operators.missing import drop_incomplete
from sunloom.sources.tables import HOURLY_HISTORY

FEATURES = IRRADIANCE
LABEL = SOLAR
TEST_FRACTION = 0.2


def load_complete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly history rows that have all six measures. Incomplete rows are unreliable for training."""
    return drop_incomplete(HOURLY_HISTORY.read(spark, data_dir), MEASURES)


def is_held_out(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Flag a pseudorandom 20% of rows as the test set, based only on their keys and the seed."""
    return deterministic_uniform(keys, seed) < TEST_FRACTION
