"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

In addition to short built-in word lists, the features use a lexicon learned from the labels, so the
model works in any language the labels cover. To avoid target leakage, the features of each training
row are computed from an out-of-fold lexicon.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.llm.frames import (
    bounded_sample,
    null_to_empty,
    broadcast_by_value,
    unique_column_name,
)
from sunloom.llm.toxicity_features import (
    ALL_FOLDS,
    N_FOLDS,
    TokenFlag,
    dense_features,
    lexicon_terms,
)
from sunloom.storage.files import Folder, replace_folder
from sunloom.storage.workspace import checkpoint

TOXICITY_THRESHOLD = 0.7

# Minimum log-likelihood ratio against the base rate for a term to get the SUSPECT or SURE flag.
_SUSPECT_EVIDENCE, _SURE_EVIDENCE = 4.0, 9.0
# Minimum normalized lift for the same flags: (term's toxic rate - base rate) / (1 - base rate).
_SUSPECT_LIFT, _SURE_LIFT = 0.5, 0.85
_CALIBRATION_FOLD = 0
_ROWS_PER_TASK = 10_000
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``max_labelled`` caps the training rows (sampled by id) and ``max_terms`` the lexicon size."""

    max_labelled: int = 50_000
    max_terms: int = 50_000
    n_trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT classifier and calibrator. A model trained on a single class has only ``base_rate``."""

    base_rate: float
    lexicon: dict[str, list[int]]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that ``text`` is toxic. Requires no shuffle.

        The score depends only on the full text, so identical texts score the same. Null is treated as empty text.
        """
        if self.trees is None:
            return documents.withColumn(output_col, lit(self.base_rate))
        features = dense_features(
            col("text"),
            lit(ALL_FOLDS),
            broadcast_by_value(documents.sparkSession, self.lexicon),
        )
        features_df = documents.select(
            struct("*").alias("row"), array_to_vector(features).alias("features")
        )
        scored_df = self.calibration.transform(_with_margin(self.trees, features_df))
        temp_col = unique_column_name(documents, "_score")
        return (
            scored_df.select("row.*", col("chance").alias(temp_col))
            .withColumn(output_col, col(temp_col))
            .drop(temp_col)
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below the threshold, preserving the input schema."""
        score_col = unique_column_name(documents, "_chance")
        return (
            self.score(documents, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one, so later crawls are scored consistently."""

        def write_model(output_path: str) -> None:
            if self.trees is not None:
                self.trees.save(f"{output_path}/trees")
                self.calibration.save(f"{output_path}/calibration")
            metadata = {"base_rate": self.base_rate, "lexicon": self.lexicon}
            Folder(spark, output_path).add_text(_METADATA_FILE, json.dumps(metadata))

        replace_folder(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from ``path``."""
        model_dir = Folder(spark, path)
        model_kwargs = json.loads(model_dir.read_text(_METADATA_FILE))
        if model_dir.has("trees"):
            model_kwargs["trees"] = GBTClassificationModel.load(f"{path}/trees")
            model_kwargs["calibration"] = IsotonicRegressionModel.load(
                f"{path}/calibration"
            )
        return cls(**model_kwargs)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the (``doc_id``, ``text``) rows that have a ``toxic`` value of 0 or 1 in ``labels``.

    Labels that are null, have no id or match no document are skipped. Identical texts are deduplicated
    and labelled toxic by strict majority vote. Unless both classes are present, the model predicts a
    constant: the only label seen, or 0 if there are no examples. Other columns are ignored.
    """
    examples = _sample_training_examples(documents, labels, settings)
    class_counts = {
        (row.fold, row.label): row["count"]
        for row in examples.groupBy("fold", "label").count().collect()
    }
    n_examples = sum(class_counts.values())
    n_toxic = sum(n * label for (_, label), n in class_counts.items())
    if n_toxic in (0, n_examples):
        return ToxicityModel(float(n_toxic > 0), {})

    lexicon = _learn_lexicon(examples, n_toxic / n_examples, settings.max_terms)
    features = dense_features(
        col("text"), col("fold"), broadcast_by_value(documents.sparkSession, lexicon)
    )
    features_df = examples.select(
        "digest", "fold", "label", array_to_vector(features).alias("features")
    )
    # Repartition from a fixed sort order so that training is deterministic regardless of input partitioning.
    features_df = checkpoint(
        features_df.orderBy("digest")
        .limit(n_examples)
        .repartition(2 + n_examples // _ROWS_PER_TASK)
    )

    # Hold out one fold for calibration, provided that both splits contain both classes.
    is_holdout = col("fold") == _CALIBRATION_FOLD
    can_split = (
        len({(fold == _CALIBRATION_FOLD, label) for fold, label in class_counts}) == 4
    )
    train_df, calibration_df = (
        (features_df.filter(~is_holdout), features_df.filter(is_holdout))
        if can_split
        else (features_df,) * 2
    )
    gbt = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
    )
    gbt_model = gbt.setSeed(settings.seed).setMaxBins(256).fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="chance")
    return ToxicityModel(
        n_toxic / n_examples,
        lexicon,
        gbt_model,
        isotonic.fit(_with_margin(gbt_model, calibration_df)),
    )


def _with_margin(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    predictions = gbt_model.transform(
        features_df, {gbt_model.probabilityCol: "", gbt_model.predictionCol: ""}
    )
    return predictions.withColumn("margin", vector_to_array(col("rawPrediction"))[1])


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labelled texts, deduplicate them and assign each to a fold by hash."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        valid_labels,
        "doc_id",
        valid_labels.count(),
        settings.max_labelled,
        settings.seed,
    )
    labelled_df = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(
        (avg("toxic") > 0.5).cast("int").alias("label")
    )
    digest = xxhash64(lit(settings.seed), "text")
    return checkpoint(
        deduplicated_df.withColumns(
            {"digest": digest, "fold": pmod(digest, N_FOLDS).cast("int")}
        )
    )


def _learn_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, list[int]]:
    """Map words and stems associated with toxicity to their flags: one mask per held-out fold, then one for all data."""
    label = col("label")
    fold = col("fold")
    is_stem = col("term").endswith("-")

    def count_out_of_fold(held_out_fold: int) -> Column:
        is_included = fold != held_out_fold
        return struct(
            count_if(is_included & (label == 1)).alias("n_toxic"),
            count_if(is_included).alias("n"),
        )

    def log_likelihood_ratio(counts: Column) -> Column:
        class_stats = (
            (counts.n_toxic, base_rate),
            (counts.n - counts.n_toxic, 1 - base_rate),
        )
        return sum(
            when(n > 0, n * log(n / counts.n / prior)).otherwise(0)
            for n, prior in class_stats
        )

    def compute_flags(counts: Column) -> Column:
        lift = (try_divide(counts.n_toxic, counts.n) - base_rate) / (1 - base_rate)
        is_sure = (log_likelihood_ratio(counts) >= _SURE_EVIDENCE) & (
            lift >= _SURE_LIFT
        )
        is_suspect = (
            (log_likelihood_ratio(counts) >= _SUSPECT_EVIDENCE)
            & (lift >= _SUSPECT_LIFT)
            & (counts.n_toxic > 1)
        )
        return (
            when(is_sure & is_stem, int(TokenFlag.SURE_STEM))
            .when(is_sure, int(TokenFlag.SURE_WORD | TokenFlag.SUSPECT_WORD))
            .when(is_suspect & ~is_stem, int(TokenFlag.SUSPECT_WORD))
            .otherwise(0)
        )

    occurrences = examples.select(
        "fold", "label", explode_outer(lexicon_terms(col("text"))).alias("term")
    )
    term_counts = occurrences.groupBy("term").agg(
        array(*map(count_out_of_fold, range(N_FOLDS + 1))).alias("counts")
    )
    total_counts = col("counts")[ALL_FOLDS]
    candidate_terms = term_counts.filter(
        col("term").isNotNull() & (total_counts.n_toxic > 1)
    )
    flagged_terms = candidate_terms.withColumn(
        "marks", transform("counts", compute_flags)
    )
    top_terms = (
        flagged_terms.filter(array_max("marks") > 0)
        .orderBy(log_likelihood_ratio(total_counts).desc(), "term")
        .limit(max_terms)
    )
    return dict(top_terms.select("term", "marks").collect())
