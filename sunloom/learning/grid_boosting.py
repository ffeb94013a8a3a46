"""Per-grid boosted models, trained in parallel in a single Spark stage.

MLlib fits one model at a time, using hundreds of jobs. A grid has at most 8,784 rows per year, so the data is
partitioned by grid and each task fits its grids locally. Split points come from each grid's own training rows.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from sunloom.learning.binning import MAX_BINS
from sunloom.learning.boosting import BoostingSettings
from sunloom.learning.examples import LABEL
from sunloom.learning.trees import fit_predict_trees
from sunloom.session import shuffle_partitions

_GRIDS_PER_BATCH = 16


def fit_predict_per_grid(
    df: DataFrame, min_rows: int, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit a model per grid on rows where ``is_test`` is false and add ``predicted_mw`` to all of its rows.

    Grids with fewer than ``min_rows`` rows are dropped.
    """

    def predict_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for grid_pdfs in batched(
            (pdf for pdf in _iter_grids(batches) if len(pdf) >= min_rows),
            _GRIDS_PER_BATCH,
        ):
            yield pd.concat(grid_pdfs).assign(
                predicted_mw=_fit_predict(grid_pdfs, settings)
            )

    # Pass timestamps to pandas as epoch microseconds to avoid session time zone conversion.
    epoch_df = df.withColumn("hour_ts", unix_micros("hour_ts"))
    return (
        # Training is CPU-heavy relative to the data size, so the partitions must not be coalesced.
        epoch_df.repartition(shuffle_partitions(df.sparkSession), "grid_id")
        .sortWithinPartitions("grid_id", "hour_ts")
        .mapInPandas(
            predict_partition,
            epoch_df.withColumn("predicted_mw", lit(None).cast("double")).schema,
        )
        .withColumn("hour_ts", timestamp_micros("hour_ts"))
    )


def _iter_grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one pandas DataFrame per grid. The batches must be sorted by grid."""
    chunks = (
        chunk for batch in batches for chunk in batch.groupby("grid_id", sort=False)
    )
    for _, grid_chunks in groupby(chunks, lambda chunk: chunk[0]):
        yield pd.concat(pdf for _, pdf in grid_chunks)


def _fit_predict(
    grid_pdfs: Sequence[pd.DataFrame], settings: BoostingSettings
) -> np.ndarray:
    """Fit a boosted model per grid and return the predictions for all rows, in input order."""
    combined_pdf = pd.concat(grid_pdfs)
    group_ids = np.arange(len(grid_pdfs)).repeat([len(pdf) for pdf in grid_pdfs])
    bin_indices = np.vstack(
        [
            np.column_stack(
                [_assign_bins(pdf, feature) for feature in settings.features]
            )
            for pdf in grid_pdfs
        ]
    )
    weights = 1.0 - combined_pdf["is_test"].to_numpy()
    labels = combined_pdf[LABEL].to_numpy() * weights
    predictions = (
        np.bincount(group_ids, labels) / np.maximum(np.bincount(group_ids, weights), 1)
    )[group_ids]
    for _ in range(settings.n_trees):
        predictions += settings.learning_rate * fit_predict_trees(
            bin_indices, group_ids, weights, labels - predictions, settings.max_depth
        )
    return predictions


def _assign_bins(grid_pdf: pd.DataFrame, feature: str) -> np.ndarray:
    """Return each row's bin index. Edges are midpoints between distinct training values, evenly spaced by rank."""
    values = grid_pdf[feature].to_numpy()
    unique_train_values = np.unique(values[~grid_pdf["is_test"].to_numpy()])
    midpoints = unique_train_values[:-1] / 2 + unique_train_values[1:] / 2
    return np.searchsorted(
        midpoints[:: len(unique_train_values) // MAX_BINS + 1], values
    )
