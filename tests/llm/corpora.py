"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunloom.session import create_small_dataframe
from tests.support import sample_dir


def random_words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate a reproducible list of random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of (``doc_id``, ``text``) rows with the given extra columns."""
    df = create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(3)
    return with_conflicting_columns(df, *conflicting_columns)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns whose names collide with those an operator uses."""
    return df.select("*", *(lit("mine").alias(name) for name in names))


def sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a table from the sample data as a list of dicts."""
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()
