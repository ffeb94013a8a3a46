"""Tests for linear and robust regression against NumPy solutions computed on the full dataset."""

import numpy as np
import pandas as pd
import pytest
from sunloom.learning.examples import LABEL
from sunloom.learning.linear import COEFFICIENT_NAMES
from sunloom.learning.robust import huber_line, robust_daily_trend
from sunloom.sources.tables import HOURLY_HISTORY
from tests.support import design_matrix


def ridge(train: pd.DataFrame) -> np.ndarray:
    """Fit ridge regression by least squares, appending three rows that apply an L2 penalty of 1 to each feature weight."""
    return np.linalg.lstsq(
        np.vstack([design_matrix(train), np.eye(4)[1:]]), [*train[LABEL], 0, 0, 0]
    )[0]


def test_huber_line_is_robust_to_single_outlier():
    x = np.arange(100.0)
    y = np.where(x == 99, 0, 3 * x)
    assert abs(huber_line(x, y)[1] - 3) < abs(np.polyfit(x, y, 1)[0] - 3) / 5
    assert huber_line(x, 2 * x + 1) == pytest.approx((0, 2, 1, 0))
