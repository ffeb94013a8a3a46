"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sunloom.llm import decontamination, wu_manber
from sunloom.llm.decontamination import drop_contaminated, find_contamination
from sunloom.llm.words import Words, make_translation_table
from sunloom.llm.wu_manber import PatternSet
from sunloom.session import create_small_dataframe
from tests.llm.corpora import make_documents, random_words
from tests.support import tuples

ITEM_SCHEMA = "item_id long, text string"


def as_words(texts: list[list[str]]) -> Words:
    return Words.of(
        pa.array(map(" ".join, texts), pa.string()),
        make_translation_table(" ", lower_case=False),
    )


def windows(words: list[str], length: int) -> list[tuple[int, list[str]]]:
    return [(pos, words[pos : pos + length]) for pos in range(len(words) - length + 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=40), max_size=12),
    st.integers(1, 9),
)
def test_search_finds_all_matches_without_crossing_text_boundaries(texts, length):
    source = random.Random(length).choices(["a", "b", "ab"], k=60)
    patterns = PatternSet.build(as_words([source]), np.arange(61 - length), length)
    starts = np.cumsum([0, *map(len, texts)])
    ngrams = [
        (start + pos, ngram)
        for start, text in zip(starts, texts)
        for pos, ngram in windows(text, length)
    ]
    expected = [
        (pos, source_pos)
        for pos, ngram in ngrams
        for source_pos, source_ngram in windows(source, length)
        if ngram == source_ngram
    ]
    matches = zip(*patterns.search(as_words(texts)))
    assert [
        (pos, source_pos)
        for pos, pattern in matches
        for source_pos in patterns.copies_of(np.array([pattern]))
    ] == expected


def test_search_skips_most_positions_and_rejects_hash_collisions(monkeypatch):
    source = random_words(1, 13)
    hashed_positions = []
    block_hashes = wu_manber._block_hashes
    patterns = PatternSet.build(as_words([source]), np.array([0]), 13)
    monkeypatch.setattr(
        wu_manber,
        "_block_hashes",
        lambda *args: hashed_positions.extend(args[1]) or block_hashes(*args),
    )
    match_positions, _ = patterns.search(
        as_words(
            [random_words(2, 10_000) + source, [*source[:6], "other", *source[7:]]]
        )
    )
    assert list(match_positions) == [10_000] and len(hashed_positions) < 1_200


def test_chunked_benchmark_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 110)
    items = {n + 5: random_words(n, 3 + n, vocabulary=3) for n in range(10)}
    texts = [random_words(100 + n, 7 * n, vocabulary=3 + n % 7) for n in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        hit_positions, matched_ids = set(), set()
        for item_id, item in items.items():
            patterns = [ngram for _, ngram in windows(item, min(len(item), 6))]
            for pos, ngram in windows(text, len(patterns[0])):
                if ngram in patterns:
                    hit_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(str(item_id))
        expected.append(
            (
                doc_id,
                len(hit_positions),
                sorted(matched_ids),
                0 < 20 * len(hit_positions) >= len(text),
            )
        )

    benchmark_df = create_small_dataframe(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items.items()],
        ITEM_SCHEMA,
    )
    result_df = find_contamination(
        make_documents(spark, enumerate(map(" ".join, texts))), benchmark_df, window=6
    )
    assert tuples(result_df, "doc_id", "n_hit", "item_ids", "contaminated") == expected


def test_applies_threshold_and_handles_nulls_duplicates_and_conflicting_columns(spark):
    benchmark_df = create_small_dataframe(
        spark,
        [(1, "Écho"), (1, "Écho"), (None, "no id"), (2, None), (3, "?!")],
        ITEM_SCHEMA,
    )
    rows = [
        (1, "ÉCHO," + "x_" * 19),
        (2, "Écho " + "x " * 20),
        (3, "écho"),
        (3, "écho"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "x " * 700_000 + "Écho"), (None, "No-ID")]
    documents_df = make_documents(spark, rows, "n_hit", "_found")
    result_df = find_contamination(documents_df, benchmark_df)
    assert tuples(
        result_df, "doc_id", "n_words", "n_hit", "hits", "item_ids", "contaminated"
    ) == [
        (1, 20, 1, [{"start": 0, "end": 1}], ["1"], True),
        (2, 21, 1, [{"start": 0, "end": 1}], ["1"], False),
        *[(3, 1, 0, [], [], False)] * 2,
        (4, 0, 0, [], [], False),
        (5, 0, 0, [], [], False),
        (6, 700_001, 1, [{"start": 700_000, "end": 700_001}], ["1"], False),
        (None, 2, 2, [{"start": 0, "end": 2}], [], True),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert tuples(clean_df.drop("text")) == [
        (doc_id, "mine", "mine") for doc_id in (2, 3, 3, 4, 5, 6)
    ]
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(documents_df.limit(0), benchmark_df).isEmpty()


def test_merges_many_nested_and_adjacent_hits(spark):
    benchmark_df = create_small_dataframe(
        spark, [("1", "a b c"), ("2", "b"), ("3", "d e")], "item_id string, text string"
    )
    result = find_contamination(
        make_documents(spark, [(1, "a b c d e gap " * 30_000)]), benchmark_df
    ).first()
    assert (
        result.hits == [(6 * n, 6 * n + 5) for n in range(30_000)]
        and result.n_hit == 150_000
    )


def test_shared_ngram_is_verified_once_and_reports_all_item_ids(spark):
    instruction = random_words(0, 13)
    items = [[*instruction, f"question{n}"] for n in range(5_000)]
    patterns = PatternSet.build(as_words(items), 14 * np.arange(len(items)), 13)
    assert list(patterns.search(as_words([instruction * 3]))[0]) == [0, 13, 26]

    benchmark_df = create_small_dataframe(
        spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    result = find_contamination(
        make_documents(spark, [(1, " ".join(instruction * 40_000))]), benchmark_df
    ).first()
    assert result.hits == [(0, 520_000)] and result.item_ids == sorted(
        map(str, range(5_000))
    )
