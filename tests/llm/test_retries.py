"""Tests that task output is deterministic when a retry after executor loss reorders the input rows.

Otherwise, tasks downstream of the next shuffle would read parts of two different outputs and lose rows.
"""

import random

from sunloom.llm import components, substrings, words
from sunloom.llm.simhash import build_similarity_edges
from sunloom.session import create_small_dataframe
from tests.llm.corpora import random_words
from tests.support import tuples


def shuffle_twice(rows: list[tuple]) -> list[list[tuple]]:
    return [random.Random(seed).sample(rows, len(rows)) for seed in (1, 2)]


def test_similarity_edges_are_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(components, "HELD_LINKS", 8)
    input_dfs = (
        create_small_dataframe(spark, rows, "fingerprint long")
        for rows in shuffle_twice([(n,) for n in range(60)])
    )
    first, second = (
        tuples(build_similarity_edges(df.coalesce(1), 2)) for df in input_dfs
    )
    assert first and first == second


def test_duplicate_phrase_flags_are_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HELD_PHRASES", 20)
    monkeypatch.setattr(words, "CHUNK_BYTES", 100)
    selector = substrings._AnchorSelector(10, 7, substrings.difference_cover(7))
    texts = [(n, " ".join(random_words(n % 3, 20)), 0) for n in range(30)]
    input_dfs = (
        create_small_dataframe(spark, rows, "doc_id long, text string, tag int")
        for rows in shuffle_twice(texts)
    )
    flagged_dfs = (
        substrings._flag_duplicate_phrases(
            df.coalesce(1), selector.anchors, selector.length, 1
        )
        for df in input_dfs
    )
    first, second = map(tuples, flagged_dfs)
    assert first and first == second
