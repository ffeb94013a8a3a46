"""Substring deduplication: remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo the period.
Wherever two identical passages start, both reach a cover position after the same number of words, and
in less than one period. It is therefore enough to hash an *anchor* of ``window - period + 1`` words at each
cover position (a fifth of all positions by default): identical windows always contain an aligned, identical anchor.

Anchors shared between documents are then extended in both directions to the full windows that contain
them, which are matched by a 128-bit digest. Documents are never compared pairwise, so a passage shared
by millions of documents costs no more per document than one shared by two.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from sunloom.llm.words import (
    Words,
    expand_counts,
    map_in_chunks,
    chunk_slices,
    encode_utf8,
    make_translation_table,
)
from sunloom.operators.skew import salted_join
from sunloom.storage.workspace import checkpoint

WINDOW_WORDS = 50
PERIOD = 31
# The number of phrases a task buffers and pre-aggregates before the shuffle.
HELD_PHRASES = 1_000_000

_TRANSLATION_TABLE = make_translation_table(string.whitespace, lower_case=False)
_WORD_PATTERN = re.compile(rb"\S+")
_MAX_SEARCH_PERIOD = 31
# The tag distinguishes different texts that have the same id.
_DOCUMENT_KEYS = ["doc_id", "tag"]
_ALONE, _FIRST, _LATER = range(3)
_INPUT_SCHEMA = "doc_id long, text string"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, period: int = PERIOD
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input.
    Each output row has ``doc_id``, the remaining ``text`` with its original spacing, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` word index ranges (0-based, end exclusive).

    Null text stays null and has no words. Texts shorter than a window and repeats within a single text are
    left unchanged. Rows with the same id are processed separately and never deduplicated against each other.
    Rows with a null id pass through unchanged and do not affect other rows. Other columns are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError("period must be from 1 to the window's length")
    selector = _AnchorSelector(window, period, difference_cover(period))
    # All three joins below reuse one shuffle of the texts. A redundant cast would change one plan and prevent that.
    tagged = (
        documents.select("doc_id", "text")
        .to(StructType.fromDDL(_INPUT_SCHEMA))
        .withColumn("tag", F.hash("text"))
    )
    texts = tagged.filter("doc_id IS NOT NULL")
    exact_duplicates = _find_exact_duplicates(texts)

    anchors = _flag_duplicate_phrases(
        texts.join(exact_duplicates, _DOCUMENT_KEYS, "left_anti"),
        selector.anchors,
        selector.length,
        n_longs=1,
    )
    shared_anchors = _collect_positions(anchors.filter("is_shared"))
    windows = _flag_duplicate_phrases(
        texts.join(shared_anchors, _DOCUMENT_KEYS), selector.extend, window, n_longs=2
    )
    removals = _collect_positions(windows.filter("is_later")).unionByName(
        exact_duplicates.withColumn("is_copy", lit(True)), allowMissingColumns=True
    )

    flagged = texts.join(removals, _DOCUMENT_KEYS, "left").unionByName(
        tagged.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return flagged.select(
        "doc_id", _remove_repeated_windows(window).alias("cut")
    ).select("doc_id", "cut.*")


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``: minimal for short periods, about 2 sqrt(period) residues otherwise."""
    if period > _MAX_SEARCH_PERIOD or period == 1:
        step = isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(step * i % period for i in range(step + 1))})
        )
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects the phrases to hash. Both methods return the row index and word position of each phrase."""

    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the cover positions in every text that is at least one window long."""
        n_positions = np.where(
            words.counts >= self.window, words.counts - self.length + 1, 0
        )
        rows, periods = expand_counts(-(-n_positions // self.period))
        rows = np.repeat(rows, len(self.cover))
        positions = np.add.outer(periods * self.period, self.cover).ravel()
        in_bounds = positions < n_positions[rows]
        return rows[in_bounds], positions[in_bounds]

    def extend(
        self, words: Words, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct starts of all windows that contain one of the anchors at ``positions``."""
        rows, _ = expand_counts(pc.list_value_length(chunk["positions"]).to_numpy())
        anchors = words.bounds[rows] + chunk["positions"].flatten().to_numpy()
        min_starts = np.maximum(anchors - self.period + 1, words.bounds[rows])
        max_starts = np.minimum(anchors, words.bounds[rows + 1] - self.window)
        coverage_deltas = np.bincount(
            min_starts, minlength=len(words) + 1
        ) - np.bincount(max_starts + 1, minlength=len(words) + 1)
        window_starts = np.flatnonzero(np.cumsum(coverage_deltas))
        rows = words.text_of(window_starts)
        return rows, window_starts - words.bounds[rows]


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the keys of exact duplicates of an earlier text. They need no anchors, as the original has the same ones."""
    digests = checkpoint(
        texts.select(
            *_DOCUMENT_KEYS, unhex(sha2("text", 256)).alias("digest")
        ).distinct()
    )
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
    )
    duplicate_groups = checkpoint(originals.filter("n_copies > 1"))
    return checkpoint(
        salted_join(digests, duplicate_groups, ["digest"])
        .filter("doc_id > original")
        .select(*_DOCUMENT_KEYS)
    )


def _flag_duplicate_phrases(
    texts: DataFrame, select_phrases: Callable, length: int, n_longs: int
) -> DataFrame:
    """Hash the selected phrases and flag whether each appears in another document, and in one with a smaller id.

    Tasks first pre-aggregate their buffered phrases. Only a phrase's first document in the buffer needs to be
    compared across tasks, as one row with all its ``positions``. Later occurrences are known duplicates and collapse
    to one row per document. This limits skew: any phrase's group gets at most one row per ``HELD_PHRASES`` phrases.
    Texts are sorted by key within each partition, so a retried task buffers the same phrases together.
    """
    digest_columns = [f"digest_{i}" for i in range(n_longs)]
    hash_fn = xxhash.xxh3_64_digest if n_longs == 1 else xxhash.xxh3_128_digest

    def hash_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        words = Words.of(chunk["text"], _TRANSLATION_TABLE)
        rows, positions = select_phrases(words, chunk)
        digests = b"".join(
            map(hash_fn, words.phrases(words.bounds[rows] + positions, length))
        )
        keys = [chunk[name].to_numpy()[rows] for name in _DOCUMENT_KEYS]
        return [
            *keys,
            np.frombuffer(digests, np.int64).reshape(-1, n_longs),
            positions.astype(np.int32),
        ]

    def aggregate_buffer(buffer: list[list[np.ndarray]]) -> pa.RecordBatch:
        ids, tags, digests, positions = map(np.concatenate, zip(*buffer))
        status = _classify_occurrences(ids, digests)
        digests[status == _LATER] = 0
        columns = [status, ids, tags, *digests.T]
        group_ids = _factorize_rows(np.column_stack(columns))
        order = np.argsort(group_ids, kind="stable")
        offsets = np.append(0, np.bincount(group_ids).cumsum()).astype(np.int32)
        aggregated = [
            *(column[order[offsets[:-1]]] for column in columns),
            pa.ListArray.from_arrays(offsets, positions[order]),
        ]
        return pa.record_batch(
            aggregated, ["standing", *_DOCUMENT_KEYS, *digest_columns, "positions"]
        )

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            buffer.append(hash_chunk(chunk))
            if sum(len(ids) for ids, *_ in buffer) >= HELD_PHRASES:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    digest_fields = ", ".join(f"{name} long" for name in digest_columns)
    schema = (
        f"standing byte, doc_id long, tag int, {digest_fields}, positions array<int>"
    )
    status = col("standing")
    doc_id = col("doc_id")
    digest_window = Window.partitionBy(*digest_columns, when(status == _LATER, doc_id))
    min_id = F.min(doc_id).over(digest_window)
    max_id = F.max(doc_id).over(digest_window)
    return (
        texts.sortWithinPartitions(*_DOCUMENT_KEYS)
        .mapInArrow(hash_phrases, schema)
        .withColumns(
            {
                "is_shared": (status != _ALONE) | (min_id < max_id),
                "is_later": (status == _LATER) | (min_id < doc_id),
            }
        )
    )


def _classify_occurrences(ids: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Classify each row's document as the only, the first, or a later document with its digest in this batch."""
    group_ids = _factorize_rows(digests)
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, ids)
    is_later = ids > min_ids[group_ids]
    has_later = np.bincount(group_ids[is_later], minlength=len(ids)) > 0
    return np.select([is_later, has_later[group_ids]], [_LATER, _FIRST], _ALONE).astype(
        np.int8
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of an int64 matrix as 0-based integer codes."""
    packed_rows = pa.Array.from_buffers(
        pa.binary(8 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed_rows.dictionary_encode().indices.to_numpy()


def _collect_positions(phrases: DataFrame) -> DataFrame:
    return phrases.groupBy(*_DOCUMENT_KEYS).agg(
        flatten(collect_list("positions")).alias("positions")
    )


def _remove_repeated_windows(window: int) -> Column:
    """Remove the windows that start at ``positions`` from ``text``, or every window if ``is_copy`` is set."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": pa.list_(span_type),
        }
    )

    def remove_from_text(
        text: bytes, is_null: bool, starts: pa.ListScalar, is_copy: bool | None
    ) -> tuple:
        n_words = len(text.split())
        if is_copy and n_words >= window:
            return b"", n_words, n_words, [(0, n_words)]
        if not starts.is_valid:
            return None if is_null else text, n_words, 0, []
        sorted_starts = np.sort(starts.values.to_numpy())
        runs = np.split(
            sorted_starts, np.flatnonzero(np.diff(sorted_starts) > window) + 1
        )
        removed = [(int(run[0]), int(run[-1]) + window) for run in runs]
        offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
        boundaries = [
            0,
            *(offsets[word_index] for span in removed for word_index in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return (
            remaining_text,
            n_words,
            sum(end - start for start, end in removed),
            removed,
        )

    def remove_from_chunk(
        texts: pa.Array, starts: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                encode_utf8(texts),
                texts.is_null().to_pylist(),
                starts,
                is_copy.to_pylist(),
            ),
            result_type,
        )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_passages(
        texts: pa.Array, starts: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        return map_in_chunks(remove_from_chunk, texts, starts, is_copy)

    return remove_passages("text", "positions", "is_copy")
