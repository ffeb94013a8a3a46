"""Near-duplicate detection by SimHash, with an inverted index of positional bytes and a count filter.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each
posting list holds the fingerprints with given bytes at given positions. Within a list, tasks count each
pair's matching bytes, keep the pairs that reach the minimum, and verify their Hamming distance.

A posting list keyed on one byte would hold 1/256 of the corpus. Lists are therefore keyed on the first three
positions at which a pair can match: 35 lists per fingerprint at distance four, each with 2^-24 of the corpus.
"""

import string
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from sunloom.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from sunloom.llm.frames import unique_column_name
from sunloom.llm.words import (
    Words,
    expand_counts,
    map_in_chunks,
    make_translation_table,
)
from sunloom.operators.skew import join_lookup, salted_join
from sunloom.storage.workspace import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Long posting lists are split into blocks of about this size, and each pair of blocks is compared in its own group.
POSTINGS_PER_BLOCK = 512

_TRANSLATION_TABLE = make_translation_table(string.whitespace, lower_case=True)
_FINGERPRINT_BYTES = 8
_POSTING_KEY_BYTES = 3


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute the ``fingerprint`` and ``component_id`` of each (``doc_id``, ``text``) row.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each component is labelled with its
    smallest id, or null if all its ids are null. Null and empty texts have fingerprint 0 and are matched normally.
    Duplicate rows each produce an output row, and sharing an id does not connect rows. Other columns are ignored.
    """
    fingerprinted = checkpoint(
        documents.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    components = checkpoint(
        _fingerprint_components(fingerprinted, col("doc_id").cast("long"), max_distance)
    )
    component_ids = components.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = salted_join(components, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprinted, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and an arbitrary row is kept among those with the same id and text.
    """
    key_col = unique_column_name(documents, "_row")
    keyed_documents = documents.withColumn(
        key_col, struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    )
    fingerprinted = keyed_documents.select(
        key_col, fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    canonical_keys = (
        _fingerprint_components(fingerprinted, col(key_col), max_distance)
        .groupBy("root")
        .agg(F.min("least").alias(key_col))
    )
    return (
        keyed_documents.dropDuplicates([key_col])
        .join(canonical_keys.select(key_col), key_col)
        .drop(key_col)
    )


def _fingerprint_components(
    fingerprinted: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum sort key (``least``) and its component's ``root``."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    parents = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root = coalesce("parent", "fingerprint").alias("root")
    return distinct_fingerprints.join(parents, "fingerprint", "left").select(
        "fingerprint", "least", root
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: a long with the bits that are set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _TRANSLATION_TABLE)
        lengths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
        text_indices, positions = expand_counts(n_shingles)
        shingles = words.phrases(
            words.bounds[text_indices] + positions, lengths[text_indices]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(text_indices),
        )
        has_words = n_shingles > 0
        start_offsets = np.flatnonzero(positions == 0)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            votes = np.add.reduceat((hashes >> bit) & 1, start_offsets)
            fingerprints[has_words] |= (2 * votes > n_shingles[has_words]).astype(
                np.uint64
            ) << bit
        return pa.array(fingerprints.view(np.int64))

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_in_chunks(fingerprint_chunk, texts)

    return simhash(text)


def build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Build edges that connect, possibly transitively, all distinct ``fingerprint`` pairs within ``max_distance``.

    Pairs are materialised only within tasks; each task emits a spanning forest of the pairs it verified.
    Postings are totally ordered within a partition, so a retried task emits the same forest.
    """

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for posting_lists in _rebatch_by_tile(batches)
            for pairs in _verified_pairs(posting_lists, max_distance)
        )

    n_key_bytes = min(_POSTING_KEY_BYTES, _FINGERPRINT_BYTES - max_distance)
    masks = [
        _byte_mask(positions)
        for positions in combinations(range(n_key_bytes + max_distance), n_key_bytes)
    ]
    postings = distinct_fingerprints.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    partition_keys = ["mask", col("fingerprint").bitwiseAND(col("mask")), "tile"]
    tiled = _tile_posting_lists(postings.withColumn("bytes", partition_keys[1])).select(
        "mask", "tile", "fingerprint"
    )
    return (
        tiled.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "fingerprint")
        .mapInArrow(build_partition_edges, EDGE_SCHEMA)
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)),
        "little",
        signed=True,
    )


def _tile_posting_lists(postings: DataFrame) -> DataFrame:
    """Add a ``tile`` column so that any two postings in a list share a tile and no tile exceeds about two blocks."""
    block_counts = postings.groupBy("mask", "bytes").agg(
        ceil(count("*") / POSTINGS_PER_BLOCK).alias("n_blocks")
    )
    with_block_counts = join_lookup(
        postings, block_counts.filter("n_blocks > 2"), ["mask", "bytes"], "left"
    )
    n_blocks = col("n_blocks")
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_blocks = array_remove(sequence(lit(0), n_blocks - 1), block)
    tiles = transform(
        other_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
    return with_block_counts.withColumn("tile", explode_outer(tiles)).fillna(
        0, ["tile"]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted postings into arrays with rows (mask, tile, fingerprint), without splitting any tile."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_start = _posting_list_offsets(buffer)[-1]
        yield buffer[:, :last_start]
        buffer = buffer[:, last_start:]
    yield buffer


def _posting_list_offsets(postings: np.ndarray) -> np.ndarray:
    masks, tiles, fingerprints = postings
    keys = np.stack([masks, fingerprints & masks, tiles])
    return np.flatnonzero(
        np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    )


def _verified_pairs(postings: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each list's pairs within ``max_distance``, comparing postings at increasing offsets in all lists at once."""
    masks, _, fingerprints = postings
    boundaries = np.append(_posting_list_offsets(postings), len(fingerprints))
    list_ends = np.repeat(boundaries[1:], np.diff(boundaries))
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < list_ends[left]]):
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        matching_bytes = (differing_bits.view(np.uint8) == 0).view(np.uint64)
        candidates = np.flatnonzero(
            np.bitwise_count(matching_bytes) >= _FINGERPRINT_BYTES - max_distance
        )
        verified = candidates[
            np.bitwise_count(differing_bits[candidates]) <= max_distance
        ]
        # A pair can appear in several lists. Emit it only from the list keyed on its first matching byte positions.
        list_masks = masks[left[verified]].view(np.uint64)
        non_key_matches = matching_bytes[verified] & ~list_masks
        edge_indices = left[
            verified[
                (non_key_matches == 0)
                | ((non_key_matches & -non_key_matches) > list_masks)
            ]
        ]
        if len(edge_indices):
            yield np.stack(
                [fingerprints[edge_indices], fingerprints[edge_indices + offset]]
            )
        offset += 1
