"""Tests that approximate aggregations stay within their stated error bounds."""

import re

import numpy as np
import pandas as pd
import pytest
from sunloom.profiling import sketches
from tests.support import physical_plan, tuples


def assert_quantile(
    values: pd.Series, estimate: float, quantile: float, rank_tolerance: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_tolerance) * len(values) - 1


def test_sketches_merged_across_many_partitions_stay_within_error_bound(spark):
    values_df = spark.range(2_000_000, numPartitions=50).selectExpr(
        "'all' AS key", "double(id) AS value"
    )
    percentiles_df = sketches.approx_percentiles(values_df, "key", (1, 50, 99))
    assert not re.search(r"\bCoalesce \(", physical_plan(percentiles_df))
    for _, percentile, n_values, estimate in tuples(percentiles_df):
        assert n_values == 2_000_000 and estimate / n_values == pytest.approx(
            percentile / 100, abs=0.001
        )
