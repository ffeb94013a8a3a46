"""Tests for data mixing, checked against hand-computed budgets and a sequential scan of the epochs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit
from sunloom.llm.mixing import (
    WILDCARD,
    MixtureSpec,
    epoch_sort_key,
    allocate_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from sunloom.session import create_small_dataframe
from tests.llm.corpora import sample_rows, with_conflicting_columns
from tests.support import tuples

SCHEMA = "doc_id long, source string, text string"
SUPPLIES = {
    "web/en/a": 1_000,
    "web/en/b": 50,
    "web/de/a": 1_000,
    "books/en/c": 100,
    "books/de/c": 1_000,
}
WEIGHTS = {("web",): 3, (WILDCARD, "en"): 2, ("books", "en"): 4}


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        # Source b is 150 tokens short and English books 60. Siblings cover the shortfall, so the domain ratio stays 3:1.
        (MixtureSpec(WEIGHTS, total_tokens=800), [350, 50, 200, 100, 100]),
        # Books exceed their 25% share only because the entire web domain is 50 tokens short.
        (MixtureSpec(WEIGHTS, total_tokens=2_800), [1_000, 50, 1_000, 100, 650]),
        (
            MixtureSpec({**WEIGHTS, (WILDCARD, "de"): 0}, corpus_share=9, max_epochs=2),
            [2_000, 100, None, 200, None],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, recipe, expected):
    leaves = [(path.split("/"), supply) for path, supply in SUPPLIES.items()]
    budgets_df = allocate_leaf_budgets(
        create_small_dataframe(spark, leaves, "path array<string>, supply long"), recipe
    )
    actual = {
        "/".join(path): budget for path, budget in tuples(budgets_df, "path", "budget")
    }
    assert [actual.get(path) for path in SUPPLIES] == expected


def test_each_leaf_fills_token_budget_in_seeded_epoch_order(spark, at_scale):
    rng = random.Random(3)
    sources = ["large"] * 400 + ["small"] * 30 + ["tiny"]
    documents_df = create_small_dataframe(
        spark,
        [(n, s, "w " * rng.randrange(1, 40)) for n, s in enumerate(sources)],
        SCHEMA,
    )
    recipe = MixtureSpec(
        {("large",): 2}, total_tokens=4_501, max_epochs=3, levels=["source"]
    )
    plan_df = plan_mixture(documents_df, recipe).withColumn("source", col("path")[0])
    actual = tuples(plan_df, "source", "budget", "epoch", "doc_id", "tokens_taken")
    budgets = {source: budget for source, budget, *_ in actual}

    epochs_df = documents_df.withColumn("epoch", explode(lit([0, 1, 2]))).withColumn(
        "key", epoch_sort_key(col("epoch"))
    )
    expected, remaining_budgets = [], dict(budgets)
    for source, epoch, _, doc_id, text in tuples(
        epochs_df, "source", "epoch", "key", "doc_id", "text"
    ):
        if tokens_taken := min(remaining_budgets[source], len(text.split())):
            expected.append((source, budgets[source], epoch, doc_id, tokens_taken))
            remaining_budgets[source] -= tokens_taken
    assert actual == sorted(expected) and sum(budgets.values()) == 4_501
    assert {source: epoch for source, _, epoch, *_ in actual} == {
        "large": 0,
        "small": 2,
        "tiny": 2,
    }


def test_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "a b"),
        (2, "s", None),
        (3, "s", " "),
        (4, "s", "c"),
        (4, "s", "c"),
        (None, "s", "w " * 200_000),
    ]
    documents_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "path", "_read", "epoch"
    )
    recipe = MixtureSpec(corpus_share=2, max_epochs=2, levels=["source"])
    mixed_df = mix_documents(documents_df, recipe)
    assert mixed_df.columns == documents_df.columns
    expected = [
        (doc_id, "mine", epoch) for doc_id in (1, 4, 4, None) for epoch in (0, 1)
    ]
    assert Counter(tuples(mixed_df, "doc_id", "_read", "epoch")) == Counter(expected)
    assert mix_documents(documents_df.limit(0), recipe).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureSpec({("web",): -1})


def test_supports_integer_source_column(spark):
    documents_df = create_small_dataframe(
        spark,
        [(1, 7, "a b c d"), (2, None, "e f g h")],
        "doc_id long, source int, text string",
    )
    plan_df = plan_mixture(
        documents_df, MixtureSpec({("7",): 3}, total_tokens=4, levels=["source"])
    )
    assert tuples(plan_df, "doc_id", "path", "tokens_taken") == [
        (1, ["7"], 3),
        (2, [""], 1),
    ]
