"""End-to-end tests that each corpus pipeline stage is applied to the full output of the previous stage."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import random_words, sample_rows
from tests.support import to_pandas, sample_dir

TABLES = ("documents", "labels", "benchmark")


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")


def test_drops_injected_documents_at_expected_stage_and_keeps_clean_ones(
    spark, tmp_path
):
    # These documents, including the insults, are synthetic test data.
    clean_words = random_words(1, 5_000)
    injected_docs = {
        "clean": clean_words,
        "toxicity": [*random_words(2, 100), "stupid", "idiot", "worthless", "loser"],
        "simhash_near_dedup": [*clean_words, "more"],
        "decontamination": [*random_words(3, 40), sample_rows("benchmark")[0]["text"]],
    }
    injected_ids = {name: 10_000 + i for i, name in enumerate(injected_docs)}
    extra_rows = [
        {"doc_id": injected_ids[name], "text": " ".join(words)}
        for name, words in injected_docs.items()
    ]
    extra_rows += [
        {"doc_id": 20_000},
        {"doc_id": 20_001, "text": ""},
        {"text": "no id"},
        *[{"doc_id": -1, "text": "a"}] * 2,
    ]
    table = pa.Table.from_pylist(
        sample_rows("documents") + extra_rows, read_sample_table("documents").schema
    )
    for name in ("score", "epoch", "domain", "n_words"):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    for name in TABLES:
        pq.write_table(
            table if name == "documents" else read_sample_table(name),
            tmp_path / f"{name}.parquet",
        )

    sharded = to_pandas(
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "out"))
    )
    before = table.to_pandas()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = pd.read_parquet(tmp_path / "out" / name)
        dropped_ids = set(before.doc_id.dropna()) - set(after.doc_id)
        assert list(after.columns) == table.column_names and set(after.epoch) == set(
            after.score
        ) == {"mine"}
        if name in injected_ids:
            assert dropped_ids & set(injected_ids.values()) == {injected_ids[name]}
            n_duplicates = int(name == "simhash_near_dedup")
            assert (
                len(before) - len(after) - n_duplicates
                == len(dropped_ids)
                < 0.15 * len(before)
            )
        else:
            assert (
                0.8
                <= after.text.str.split().str.len().sum()
                / before.text.str.split().str.len().sum()
                < 0.9
            )
        before = after
    assert sorted(sharded.doc_id.fillna(0)) == sorted(before.doc_id.fillna(0))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in TABLES:
        pq.write_table(read_sample_table(name)[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
