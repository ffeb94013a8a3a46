"""Build a sharded training mixture from raw documents in five stages, materializing the output of each."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunloom.llm.decontamination import drop_contaminated
from sunloom.llm.frames import unique_column_name
from sunloom.llm.jobs import N_SHARDS, RECIPE, domain_of, fit_toxicity, read_table
from sunloom.llm.mixing import mix_documents
from sunloom.llm.sharding import ShardTree, assign_shards
from sunloom.llm.simhash import drop_near_duplicates
from sunloom.storage.workspace import output_folder, save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the mixing recipe, capped at one epoch to avoid reintroducing duplicates."""
    domain_col = unique_column_name(docs, "_domain")
    epoch_col = unique_column_name(docs, "_epoch")
    recipe = replace(RECIPE, max_epochs=1, levels=(domain_col, *RECIPE.levels[1:]))
    return mix_documents(
        docs.withColumn(domain_col, domain_of(col("source"))), recipe, epoch=epoch_col
    ).drop(domain_col, epoch_col)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and ``slot``."""
    return assign_shards(docs, ShardTree.regular(N_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output_dir``, which defaults to a new shared directory. See each operator for its
    handling of nulls, empty texts and duplicates. Extra columns pass through, and empty input yields empty output.
    """
    base_dir = output_folder(spark, "corpus", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
