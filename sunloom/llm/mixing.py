"""Weighted data mixing, with token budgets allocated top-down over a tree of domains, languages and sources.

Each node splits its budget among its children by weight. A child that cannot fill its share is capped at its
capacity and the shortfall is redistributed to its siblings. Only a whole subtree's shortfall moves up a level.
Each leaf then samples its documents up to its budget, using a different seeded order for each epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.llm.frames import with_hash_ordered_offsets, unique_column_name
from sunloom.operators.skew import join_lookup
from sunloom.storage.workspace import checkpoint

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureSpec:
    """Target composition and size of a data mixture.

    ``levels`` are the columns that define the tree. ``weights`` maps a node's path, such as
    ``("web", "en")``, to its weight relative to its siblings. ``WILDCARD`` matches any path segment, and the
    pattern with the fewest wildcards takes precedence. The default weight is 1, and 0 excludes a subtree.

    The target size is ``total_tokens`` if set, otherwise ``corpus_share`` of the input tokens. No document is
    sampled more than ``max_epochs`` times, even if the mixture then falls short of the target.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    levels: Sequence[str] = ("domain", "lang", "source")
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(
                self.total_tokens or 0,
                self.corpus_share,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "weights and sizes must not be negative, and max_epochs must be at least 1"
            )
        if not all(1 <= len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(f"a path has from 1 to {len(self.levels)} names")

    @property
    def path(self) -> Column:
        """A row's leaf path, with values cast to strings and nulls replaced by the empty string."""
        return array(
            *(coalesce(col(level).cast("string"), lit("")) for level in self.levels)
        )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at ``path``, which has ``depth`` segments."""
        patterns = sorted(
            (pattern for pattern in self.weights if len(pattern) == depth),
            key=lambda pattern: pattern.count(WILDCARD),
        )

        def matches(pattern: tuple[str, ...]) -> Column:
            return path == array(
                *(
                    path[level] if name == WILDCARD else lit(name)
                    for level, name in enumerate(pattern)
                )
            )

        return coalesce(
            *(
                when(matches(pattern), float(self.weights[pattern]))
                for pattern in patterns
            ),
            lit(1.0),
        )


def count_words() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. This is the default token count."""
    return regexp_count("text", lit(r"\S+"))


def plan_mixture(
    documents: DataFrame, spec: MixtureSpec, token_count: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row per sampled document and epoch. Text is scanned once and not shuffled.

    Each row has ``doc_id``, its leaf's ``path`` and ``budget``, the zero-based ``epoch``, ``n_tokens``, and
    ``tokens_taken``. The latter is less than ``n_tokens`` only for the document that exhausts a leaf's
    budget, so it sums exactly to the budget. ``token_count`` overrides the default ``count_words``.

    Documents without tokens, such as null and empty texts, are never sampled. Rows in a leaf with the same
    id, including null, are treated as one document and their tokens are summed. Other columns are ignored.
    """
    row_tokens = greatest(
        (count_words() if token_count is None else token_count).cast("long"), lit(0)
    )
    doc_sizes = checkpoint(
        documents.groupBy("doc_id", spec.path.alias("path")).agg(
            F.sum(row_tokens).alias("n_tokens")
        )
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0")
    budgets = allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply")), spec
    )
    leaf_key = to_json("path").alias("leaf")
    leaf_epochs = budgets.filter("budget > 0").select(
        leaf_key,
        "budget",
        expr("int(budget div supply) AS n_whole"),
        expr("budget % supply AS rest"),
    )
    with_offsets = with_hash_ordered_offsets(
        join_lookup(doc_sizes.select("*", leaf_key), leaf_epochs, ["leaf"]),
        "leaf",
        epoch_sort_key(col("n_whole"), spec.seed),
        col("n_tokens"),
        "offset",
    )
    n_epochs = col("n_whole") + (col("offset") < col("rest")).cast("int")
    samples = with_offsets.select(
        "*", posexplode(array_repeat(lit(True), n_epochs)).alias("epoch", "is_read")
    )
    remaining_budget = when(col("epoch") == col("n_whole"), col("rest") - col("offset"))
    tokens_taken = least("n_tokens", remaining_budget).alias("tokens_taken")
    return samples.select("doc_id", "path", "budget", "epoch", "n_tokens", tokens_taken)


def mix_documents(
    documents: DataFrame,
    spec: MixtureSpec,
    token_count: Column | None = None,
    epoch: str = "epoch",
) -> DataFrame:
    """Return the full rows sampled by ``plan_mixture``, once per sampled epoch. ``epoch`` names the epoch column."""
    plan_col = unique_column_name(documents, "_read")
    plan = plan_mixture(documents, spec, token_count).select(
        struct("doc_id", "path", "epoch").alias(plan_col)
    )
    join_condition = col("doc_id").eqNullSafe(col(plan_col).doc_id) & (
        spec.path == col(plan_col).path
    )
    return (
        documents.join(plan, join_condition)
        .withColumn(epoch, col(plan_col).epoch)
        .drop(plan_col)
    )


def epoch_sort_key(epoch: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the seeded hash that orders a leaf's ``doc_id`` values in the given epoch."""
    return xxhash64(lit(seed), epoch.cast("int"), "doc_id")


def allocate_leaf_budgets(leaves: DataFrame, spec: MixtureSpec) -> DataFrame:
    """Add an integer token ``budget`` to each (``path``, ``supply``) row without collecting the tree to the driver."""
    depths = range(1, len(spec.levels) + 1)
    is_included = (
        least(
            *(spec.weight(F.slice("path", 1, depth), depth) for depth in depths),
            lit(1.0),
        )
        > 0
    )
    leaves = checkpoint(
        leaves.withColumn(
            "capacity", when(is_included, col("supply") * spec.max_epochs).otherwise(0)
        )
    )

    def aggregate_to_depth(depth: int) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("supply", "capacity"))
        return (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(*sums)
            .filter("capacity > 0")
        )

    target_tokens = (
        F.round(col("supply") * spec.corpus_share)
        if spec.total_tokens is None
        else spec.total_tokens
    )
    budgets = aggregate_to_depth(0).withColumn(
        "budget", least(lit(target_tokens).cast("long"), "capacity")
    )
    for depth in depths:
        children = aggregate_to_depth(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": spec.weight(col("path"), depth),
            }
        )
        budgets = _allocate_child_budgets(
            children.join(
                budgets.selectExpr("path AS parent", "budget AS to_share"), "parent"
            )
        )
    return budgets.select("path", "supply", "budget")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split ``to_share`` among the children of each ``parent`` by weight, capped at capacity (water-filling).

    Children saturate in order of capacity / weight. A child is saturated if its capacity is at most its share of
    the budget left by earlier siblings. The others split the remainder, with cumulative rounding to preserve the total.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("to_share")
    sort_key = struct(capacity / weight, "path")
    sibling_window = Window.partitionBy("parent")
    prefix_window = sibling_window.orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = sibling_window.orderBy(sort_key.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    available_budget = parent_budget - F.sum(capacity).over(prefix_window) + capacity
    flagged = children.withColumn(
        "is_dry",
        capacity <= available_budget * (weight / F.sum(weight).over(suffix_window)),
    )
    is_saturated = col("is_dry")
    unsaturated_weight = when(is_saturated, 0.0).otherwise(weight)
    with_running_weight = flagged.withColumn(
        "weight_so_far", F.sum(unsaturated_weight).over(prefix_window)
    )
    remaining_budget = parent_budget - F.sum(
        when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)
    running_share = try_divide(
        "weight_so_far", F.max("weight_so_far").over(sibling_window)
    )
    with_running_budget = with_running_weight.withColumn(
        "reached", F.round(remaining_budget * running_share).cast("long")
    )
    child_budget = col("reached") - lag("reached", default=0).over(
        sibling_window.orderBy(sort_key)
    )
    return with_running_budget.withColumn(
        "budget", when(is_saturated, capacity).otherwise(least(child_budget, capacity))
    )
