"""Batch tokenization into a contiguous buffer, so that a task can hash or compare any word n-gram."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2**20
_PHRASES_PER_BATCH = 2**16
_SPACE = ord(" ")


def make_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps the ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed from 0 across the whole batch.

    ``line`` holds each word followed by one space. ``starts`` holds the byte offset of each word, and
    ``bounds`` the index of each text's first word. Both have an extra trailing entry that marks the end.
    """

    line: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using a table from ``make_translation_table``. A null text has no words."""
        encoded = encode_utf8(texts)
        data = np.frombuffer(
            b" ".join([*encoded, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        buffer = data[in_word | prev_in_word]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(
            buffer.tobytes(),
            np.concatenate(([0], np.flatnonzero(buffer == _SPACE) + 1)),
            np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def phrases(
        self, start_indices: np.ndarray, length: int | np.ndarray
    ) -> Iterator[bytes]:
        """Yield the n-gram of ``length`` words at each of ``start_indices``, joined by single spaces."""
        buffer = self.line
        byte_starts = self.starts[start_indices]
        byte_ends = self.starts[start_indices + length] - 1
        for batch_start in range(0, len(start_indices), _PHRASES_PER_BATCH):
            batch = slice(batch_start, batch_start + _PHRASES_PER_BATCH)
            yield from [
                buffer[start:end]
                for start, end in zip(
                    byte_starts[batch].tolist(), byte_ends[batch].tolist()
                )
            ]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs (i, 0) through (i, counts[i] - 1) for every i, as two parallel arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Split a batch at text boundaries into slices of about ``CHUNK_BYTES`` each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def map_in_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Compute a value for each text, applying ``func`` one chunk at a time to bound memory usage."""
    return pa.concat_arrays(
        [
            func(*(column[chunk] for column in (texts, *other_columns)))
            for chunk in chunk_slices(texts)
        ]
    )
