"""Benchmark contamination detection in training documents using Wu-Manber multi-pattern search.

The search tables are broadcast, so the corpus is scanned once and never shuffled. An n-gram shared by
many benchmark items, such as a common instruction prefix, is compared only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from sunloom.llm.frames import (
    with_hash_ordered_offsets,
    broadcast_by_value,
    unpack,
    unique_column_name,
)
from sunloom.llm.words import (
    Words,
    expand_counts,
    map_in_chunks,
    make_translation_table,
)
from sunloom.llm.wu_manber import PatternSet
from sunloom.storage.workspace import checkpoint, checkpoint_and_measure

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Bytes of benchmark text per broadcast; the search tables take about six times as much memory.
# A larger benchmark is split into parts, with one pass over the corpus per part.
PART_BYTES = 16 * 2**20

_TRANSLATION_TABLE = make_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()),
    lower_case=True,
)
_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Search each ``text`` for n-grams of ``window`` words from a benchmark of (``item_id``, ``text``) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are case-folded. Items
    shorter than the window are matched in full. Adds or replaces these columns:
    ``n_words``; ``hits``, the matched word index ranges (zero-based, end-exclusive);
    ``n_hit``, the matched word count; ``item_ids``, as sorted, distinct strings; and ``contaminated``,
    which is true if there are matches and they cover at least ``threshold_percent`` of the words.

    Null and empty texts have no words in either input. Duplicate documents are processed independently.
    Benchmark items are deduplicated. An item with a null id still matches but is omitted from ``item_ids``.
    """
    with_matches, matches_col = _with_benchmark_matches(documents, benchmark, window)
    hits = _merge_ranges(col(matches_col).hits)
    n_hit = _total_length(hits)
    report = struct(
        col(matches_col).n_words.alias("n_words"),
        hits.alias("hits"),
        n_hit.alias("n_hit"),
        sort_array(col(matches_col).item_ids).alias("item_ids"),
        _is_contaminated(col(matches_col), threshold_percent).alias("contaminated"),
    )
    return unpack(
        with_matches, report, "n_words", "hits", "n_hit", "item_ids", "contaminated"
    ).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving the input schema."""
    with_matches, matches_col = _with_benchmark_matches(documents, benchmark, window)
    return with_matches.filter(
        ~_is_contaminated(col(matches_col), threshold_percent)
    ).drop(matches_col)


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Add a column of benchmark matches and return the DataFrame along with that column's name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    matches_col = unique_column_name(documents, "_found")
    part_col = unique_column_name(documents, "_more")
    match_exprs = (
        _find_matches(documents.sparkSession, part, window)
        for part in _split_benchmark(benchmark)
    )
    with_matches = documents.withColumn(matches_col, next(match_exprs))
    for match_expr in match_exprs:
        hits = concat(col(matches_col).hits, col(part_col).hits)
        item_ids = array_union(col(matches_col).item_ids, col(part_col).item_ids)
        merged = (
            col(matches_col).withField("hits", hits).withField("item_ids", item_ids)
        )
        with_matches = (
            checkpoint(with_matches)
            .withColumn(part_col, match_expr)
            .withColumn(matches_col, merged)
            .drop(part_col)
        )
    return with_matches, matches_col


def _split_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each exceeding ``PART_BYTES`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).filter("text != ''")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    items, metrics = checkpoint_and_measure(items.distinct(), n_bytes=F.sum(item_bytes))
    n_bytes = metrics["n_bytes"] or 0
    if n_bytes <= PART_BYTES:
        yield items.toArrow()
        return
    single_group = items.withColumn("all", lit(0))
    with_offsets = checkpoint(
        with_hash_ordered_offsets(
            single_group, "all", xxhash64("item_id", "text"), item_bytes, "offset"
        )
    )
    for start in range(0, n_bytes, PART_BYTES):
        yield with_offsets.filter(
            col("offset").between(start, start + PART_BYTES - 1)
        ).select("item_id", "text").toArrow()


def _find_matches(spark: SparkSession, items: pa.Table, window: int) -> Column:
    """Build a column expression that searches ``text`` for the given benchmark items."""
    item_words = Words.of(items["text"].combine_chunks(), _TRANSLATION_TABLE)
    lengths = np.minimum(item_words.counts, window)
    item_indices, positions = expand_counts(
        np.where(lengths > 0, item_words.counts - lengths + 1, 0)
    )
    starts, lengths = item_words.bounds[item_indices] + positions, lengths[item_indices]
    # Build separate tables per pattern length, or one short item would reduce the shift distance for all patterns.
    pattern_sets = [
        PatternSet.build(item_words, starts[lengths == n], n)
        for n in np.unique(lengths).tolist()
    ]
    broadcast_tables = broadcast_by_value(
        spark, (pattern_sets, items["item_id"].to_pylist())
    )

    @arrow_udf(_MATCH_SCHEMA)
    def search_benchmark(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: _search_chunk(chunk, *broadcast_tables.value), texts
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it twice when the result is filtered.
    return search_benchmark.asNondeterministic()("text")


def _search_chunk(
    texts: pa.Array, pattern_sets: list[PatternSet], item_ids: list[str | None]
) -> pa.Array:
    words = Words.of(texts, _TRANSLATION_TABLE)
    hits = [[] for _ in range(len(texts))]
    matched_ids = [set() for _ in range(len(texts))]
    for patterns in pattern_sets:
        positions, matched_patterns = patterns.search(words)
        row_bounds = np.searchsorted(positions, words.bounds)
        for row in np.flatnonzero(np.diff(row_bounds)).tolist():
            row_slice = slice(row_bounds[row], row_bounds[row + 1])
            item_indices = patterns.source.text_of(
                patterns.copies_of(np.unique(matched_patterns[row_slice]))
            )
            matched_ids[row].update(
                item_ids[index] for index in np.unique(item_indices).tolist()
            )
            starts = positions[row_slice] - words.bounds[row]
            runs = np.split(
                starts, np.flatnonzero(np.diff(starts) > patterns.length) + 1
            )
            hits[row] += [(run[0], run[-1] + patterns.length) for run in runs]
    columns = {
        "n_words": pa.array(words.counts),
        "hits": pa.array(
            hits, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "item_ids": pa.array(
            [list(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping and adjacent word ranges into sorted, disjoint ranges.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def make_range(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    previous_ends = array_prepend(sort_array(ranges["end"]), lit(None).cast("long"))
    boundaries = zip_with(sort_array(ranges["start"]), previous_ends, make_range)
    gaps = F.filter(
        boundaries, lambda boundary: coalesce(boundary.start > boundary.end, lit(True))
    )
    return zip_with(
        array_compact(gaps["start"]), array_compact(gaps["end"]), make_range
    )


def _total_length(ranges: Column) -> Column:
    return aggregate(
        ranges, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _is_contaminated(matches: Column, threshold_percent: float) -> Column:
    n_hit = _total_length(_merge_ranges(matches.hits))
    return (size(matches.hits) > 0) & (
        100 * n_hit >= threshold_percent * matches.n_words
    )
