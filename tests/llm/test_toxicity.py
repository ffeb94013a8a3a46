"""Tests for the toxicity model, evaluated on held-out data. The insults in these texts are synthetic."""

import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, sort_array

from sunloom.llm.frames import broadcast_by_value
from sunloom.llm.toxicity import ToxicityModel, TrainingSettings, train_toxicity
from sunloom.llm.toxicity_features import (
    ALL_FOLDS,
    FEATURES,
    TokenFlag,
    dense_features,
    lexicon_terms,
)
from sunloom.session import create_small_dataframe
from tests.llm.corpora import make_documents, random_words, sample_rows
from tests.support import physical_plan, tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def test_dense_features_match_hand_computed_values(spark):
    lexicon = broadcast_by_value(
        spark, {"zorp": [0] * ALL_FOLDS + [int(TokenFlag.SURE_WORD)]}
    )
    texts_df = create_small_dataframe(
        spark,
        [("you",), ("zorp a b",), ("YOU are st*u*p1d!! zorp",), (None,)],
        "text string",
    )

    def get_nonzero_features(fold: int) -> list[dict]:
        feature_rows = (
            texts_df.coalesce(1)
            .select(dense_features(col("text"), lit(fold), lexicon))
            .collect()
        )
        return [
            {name: value for name, value in zip(FEATURES, row[0], strict=True) if value}
            for row in feature_rows
        ]

    _, untargeted, insulting, empty = get_nonzero_features(ALL_FOLDS)
    single_hit_features = (
        "insult",
        "second_person",
        "capitals",
        "exclaimed",
        "symbols",
        "obfuscated",
        "sure_word",
    )
    assert insulting == {
        **{
            f"{name}_{measure}": value
            for name in single_hit_features
            for measure, value in (("count", 1), ("rate", 0.25))
        },
        **{
            "n_words": 4,
            "abuse_count": 2,
            "abuse_rate": 0.5,
            "abuse_in_worst_passage": 2,
        },
        **{
            "abuse_near_second_person": 0.5,
            "obfuscated_abuse": 1,
            "distinct_abuse": 2,
            "distinct_abuse_or_suspect": 2,
        },
    }
    assert (
        untargeted["abuse_in_worst_passage"] == 1
        and "abuse_near_second_person" not in untargeted
    )
    assert empty == {} and get_nonzero_features(0)[1] == {"n_words": 3}


def test_lexicon_terms_returns_distinct_normalised_words_and_stems(spark):
    texts = [
        " Loooser, l0ser\N{NO-BREAK SPACE}LOSER! ",
        "aa a ÉÉÉtés",
        "12 ?! 😀😀😀",
        "",
        None,
    ]
    documents_df = make_documents(spark, enumerate(texts)).coalesce(1)
    actual = dict(
        documents_df.select("doc_id", sort_array(lexicon_terms(col("text")))).collect()
    )
    assert actual == {
        0: ["loser", "loser-"],
        1: ["a", "a-", "aa", "aa-", "étés", "étés-"],
        2: [],
        3: [],
        4: [],
    }


def test_learns_unlisted_insults_despite_nulls_duplicates_and_extra_columns(
    spark, tmp_path
):
    rows = [
        (n, " ".join(random_words(n, 20 + n % 30) + ["zorp", "blarg"] * (n % 4 == 0)))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
        (500, 0),
    ]
    documents_df = make_documents(spark, [*rows, rows[0], (500, None)], "label", "fold")
    model = train_toxicity(
        documents_df,
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        TrainingSettings(max_labelled=300, n_trees=3),
    )

    unseen_rows = [
        (1, None),
        (2, ""),
        (3, "a ZORP, a blarg"),
        (3, "a ZORP, a blarg"),
        (None, "calm " * 300_000),
    ]
    documents_df = make_documents(
        spark, unseen_rows, "score", "features", "row", "_chance"
    )
    assert tuples(model.score(documents_df), "doc_id", "score") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (None, 0),
    ]
    non_toxic_df = model.drop_toxic(documents_df)
    assert physical_plan(non_toxic_df).count("toxicity_features(") == 1
    assert non_toxic_df.columns == documents_df.columns and tuples(
        non_toxic_df, "doc_id", "score"
    ) == [(n, "mine") for n in (1, 2, None)]
    assert model.score(documents_df.limit(0)).isEmpty()

    for saved_model in (model, ToxicityModel(1.0, {})):
        saved_model.save(spark, str(tmp_path / "model"))
        loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
        assert tuples(loaded_model.score(documents_df), "doc_id", "score") == tuples(
            saved_model.score(documents_df), "doc_id", "score"
        )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_single_class_labels_produce_constant_score(spark, labels, expected):
    documents_df = make_documents(spark, [(1, "a"), (2, "b")])
    assert (
        tuples(
            train_toxicity(
                documents_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
            ).score(documents_df),
            "score",
        )
        == [(expected,)] * 2
    )
