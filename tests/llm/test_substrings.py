"""Tests for substring deduplication, checked against a brute-force comparison of all windows."""

import random

import pytest
from pyspark.sql.functions import lit
from sunloom.llm import substrings, words
from sunloom.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpora import make_documents, random_words
from tests.support import tuples


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        doc_words = text.split(" ")
        ngrams = [
            tuple(doc_words[pos : pos + window])
            for pos in range(len(doc_words) - window + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(doc_words)
                    if pos not in removed_positions
                ],
                len(doc_words),
                len(removed_positions),
            )
        )
        seen.update(ngrams)
    return results


def collect_results(df) -> list[tuple]:
    return [
        (doc_id, text.split(), *counts)
        for doc_id, text, *counts in tuples(
            df, "doc_id", "text", "n_words", "n_removed"
        )
    ]


def test_difference_cover_generates_all_residues():
    for period in [*range(1, 22), 31, 32, 50, 99]:
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(difference_cover(31)) == 6


def test_removes_window_length_duplicates_at_any_offset_and_keeps_shorter_ones(spark):
    rows = []
    for pair, (left_offset, right_offset, length) in enumerate(
        (a, b, n) for a in range(31) for b in range(31) for n in (49, 50)
    ):
        passage = [f"p{pair}.{n}" for n in range(length)]
        rows += [
            (2 * pair, " ".join(["a"] * left_offset + passage)),
            (2 * pair + 1, " ".join(["b"] * right_offset + passage)),
        ]
    expected = brute_force_deduplicate(rows, 50)
    assert (
        collect_results(remove_repeated_passages(make_documents(spark, rows)))
        == expected
    )
    assert sum(n_removed for *_, n_removed in expected) == 50 * 31 * 31


@pytest.mark.parametrize(("window", "period"), [(9, 7), (12, 12)])
def test_overlapping_duplicates_and_skewed_groups_match_brute_force(
    spark, at_scale, monkeypatch, window, period
):
    monkeypatch.setattr(substrings, "HELD_PHRASES", 300)
    monkeypatch.setattr(words, "CHUNK_BYTES", 500)
    rng = random.Random(window)
    texts = [random_words(n, rng.randrange(1, 90), vocabulary=2) for n in range(60)] + [
        random_words(0, 70)
    ] * 40
    texts += [
        random_words(n, rng.randrange(30))
        + random_words(-1, 20)
        + ["same"] * rng.randrange(30)
        for n in range(60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert collect_results(
        remove_repeated_passages(make_documents(spark, rows), window, period)
    ) == brute_force_deduplicate(rows, window)


def test_phrase_repeated_throughout_corpus_emits_one_row_per_document(spark):
    documents_df = make_documents(
        spark, [(n, "ha " * (500 + n)) for n in range(30)]
    ).withColumn("tag", lit(0))
    selector = substrings._AnchorSelector(50, 31, difference_cover(31))
    anchors_df = substrings._flag_duplicate_phrases(
        documents_df, selector.anchors, selector.length, n_longs=1
    )
    assert tuples(anchors_df, "doc_id", "is_shared", "is_later") == [
        (n, True, n > 0) for n in range(30)
    ]


def test_handles_whitespace_nulls_duplicates_and_conflicting_columns(spark):
    long_text = " ".join(random_words(1, 150_000))
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x a b c"),
        (2, " É\ta\nb  c d\N{NO-BREAK SPACE}e\n"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (None, "a b c"),
        (5, "A b c"),
        (6, "a b"),
        (7, "a b"),
        (8, long_text),
        (9, f"new {long_text}"),
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, rows, "tag", "positions", "n_words"), window=3, period=2
    )
    assert tuples(deduplicated_df) == [
        *[(1, "a b c", 3, 0, [])] * 2,
        (1, "x a b c", 4, 0, []),
        (2, " É\td\N{NO-BREAK SPACE}e\n", 5, 3, [{"start": 1, "end": 4}]),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
        (5, "A b c", 3, 0, []),
        (6, "a b", 2, 0, []),
        (7, "a b", 2, 0, []),
        (8, long_text, 150_000, 0, []),
        (9, "new ", 150_001, 150_000, [{"start": 1, "end": 150_001}]),
        (None, "a b c", 3, 0, []),
    ]
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
