"""Deterministic pseudo-random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42
_RESOLUTION = 2**53


def deterministic_uniform(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the seed and the row's key columns to a uniform value in [0, 1).

    Unlike ``rand`` and ``randomSplit``, the result is independent of row order, partitioning and task retries.
    """
    return pmod(xxhash64(lit(seed), *keys), _RESOLUTION) / _RESOLUTION
