"""Word-level Wu-Manber (1994) multi-pattern search for patterns of equal length."""

from dataclasses import dataclass
from itertools import chain, pairwise, starmap
from operator import eq, ne

import numpy as np
import xxhash

from sunloom.llm.words import Words, expand_counts

_BLOCK_WORDS = 3
_TABLE_SLOTS_PER_BLOCK = 8
# The text is scanned in lanes of this many words. All lane cursors advance in one vectorized operation.
_LANE_WORDS = 256


@dataclass(frozen=True)
class PatternSet:
    """Distinct patterns of ``length`` words. Pattern n starts at ``firsts[bounds[n]:bounds[n + 1]]`` in ``source``.

    ``shifts`` maps the hash of the last ``block`` words in the search window to the distance the cursor
    can advance without missing a match. On a shift of 0, that suffix hash selects a bucket of candidate
    patterns. ``keys`` is sorted by suffix hash and then prefix hash, so each bucket is contiguous.
    """

    source: Words
    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, source: Words, firsts: np.ndarray, length: int) -> "PatternSet":
        """Build the lookup tables for the patterns that start at ``firsts``, deduplicating identical patterns."""
        block = min(_BLOCK_WORDS, (length + 1) // 2)
        suffix_offset = length - block
        is_block_start = np.zeros(len(source), bool)
        for offset in range(suffix_offset + 1):
            is_block_start[firsts + offset] = True
        hashes = np.zeros(len(source), np.uint64)
        hashes[is_block_start] = _block_hashes(
            source, np.flatnonzero(is_block_start), block
        )

        shifts = np.full(
            _TABLE_SLOTS_PER_BLOCK * is_block_start.sum() + 1,
            suffix_offset + 1,
            np.min_scalar_type(suffix_offset + 1),
        )
        for offset in range(suffix_offset + 1):
            shifts[hashes[firsts + offset] % len(shifts)] = suffix_offset - offset
        keys = _bucket_keys(hashes[firsts + suffix_offset], hashes[firsts])
        order = np.lexsort((_block_hashes(source, firsts, length), keys))
        keys, firsts = keys[order], firsts[order]
        is_new_pattern = starmap(
            ne, pairwise(chain([None], source.phrases(firsts, length)))
        )
        distinct_indices = np.flatnonzero(
            np.fromiter(is_new_pattern, bool, len(firsts))
        )
        return cls(
            source,
            length,
            block,
            shifts,
            keys[distinct_indices],
            firsts,
            np.append(distinct_indices, len(firsts)),
        )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, ordered by position. Matches never span texts."""
        positions, suffix_hashes = self._stops(words)
        keys = _bucket_keys(suffix_hashes, _block_hashes(words, positions, self.block))
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        candidate_indices, offsets = expand_counts(ends - starts)
        positions = positions[candidate_indices]
        pattern_ids = starts[candidate_indices] + offsets
        expected_phrases = self.source.phrases(
            self.firsts[self.bounds[pattern_ids]], self.length
        )
        is_match = np.fromiter(
            map(eq, words.phrases(positions, self.length), expected_phrases),
            bool,
            len(positions),
        )
        order = np.argsort(positions[is_match])
        return positions[is_match][order], pattern_ids[is_match][order]

    def copies_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the start positions in ``source`` of the given patterns, including their duplicates."""
        parent_indices, offsets = expand_counts(
            self.bounds[pattern_ids + 1] - self.bounds[pattern_ids]
        )
        return self.firsts[self.bounds[pattern_ids[parent_indices]] + offsets]

    def _stops(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions that the shift table cannot rule out, and their suffix hashes."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        positions = [np.empty(0, np.int64)]
        suffix_hashes = [np.empty(0, np.uint64)]
        while len(cursors):
            hashes = _block_hashes(
                words, cursors + self.length - self.block, self.block
            )
            shifts = self.shifts[hashes % len(self.shifts)]
            positions.append(cursors[shifts == 0])
            suffix_hashes.append(hashes[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        positions = np.concatenate(positions)
        suffix_hashes = np.concatenate(suffix_hashes)
        in_one_text = (
            positions + self.length <= words.bounds[words.text_of(positions) + 1]
        )
        return positions[in_one_text], suffix_hashes[in_one_text]


def _block_hashes(words: Words, firsts: np.ndarray, block: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words.phrases(firsts, block)),
        np.uint64,
        len(firsts),
    )


def _bucket_keys(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    return suffix_hashes << 32 | prefix_hashes
