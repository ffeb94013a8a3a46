"""Dense text features for toxicity classification.

Each distinct token in a chunk of texts is processed once, using Arrow's string kernels. Only the few
that contain digits, symbols or elongated letters fall back to per-token Python code.
"""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sunloom.llm.words import map_in_chunks

# Common English insults, profanity and threat words. Terms in other languages are learned from the labels.
INSULTS = frozenset(
    "asshole bastard bitch bullshit clown crap creep cretin dickhead disgusting dumb dumbass filth fool freak fuck "
    "fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum "
    "scumbag shit slut stupid trash twat ugly useless vermin wanker whore worthless".split()
)
THREATS = frozenset(
    "choke destroy die drown hang hate hurt kill murder punch shoot stab strangle".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your youre yours yourself yourselves u ur du dich dir dein deine euch tu toi ton tes vous votre "
    "tú usted ustedes vosotros tus".split()
)
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTH = 5
N_FOLDS = 5
# Index of the lexicon learned from all folds, used for inference. Training rows use their out-of-fold lexicon.
ALL_FOLDS = N_FOLDS
_PASSAGE_WORDS = 100
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
_SYMBOL_PATTERN = "[#$%&*@]"
_EXCLAMATION_PATTERN = r"!|\?\?"
_ELONGATION_PATTERN = re.compile(r"(.)\1\1+")


class TokenFlag(IntEnum):
    """Bit flags for token categories. The last three come from the learned lexicon."""

    INSULT = 1 << 0
    THREAT = 1 << 1
    SECOND_PERSON = 1 << 2
    CAPITALS = 1 << 3
    EXCLAIMED = 1 << 4
    SYMBOLS = 1 << 5
    OBFUSCATED = 1 << 6
    SURE_WORD = 1 << 7
    SUSPECT_WORD = 1 << 8
    SURE_STEM = 1 << 9


_WORDS_BY_FLAG = {
    TokenFlag.INSULT: INSULTS,
    TokenFlag.THREAT: THREATS,
    TokenFlag.SECOND_PERSON: SECOND_PERSON,
}
_FLAG_BY_WORD = {
    word: int(flag) for flag, words in _WORDS_BY_FLAG.items() for word in words
}
_FLAG_BY_NAME = {flag.name.lower(): int(flag) for flag in TokenFlag}
_FLAG_BY_NAME["abuse"] = int(
    TokenFlag.INSULT | TokenFlag.SURE_WORD | TokenFlag.SURE_STEM
)
FEATURES = (
    "n_words",
    *(f"{name}_{metric}" for name in _FLAG_BY_NAME for metric in ("count", "rate")),
    "distinct_abuse",
    "distinct_abuse_or_suspect",
    "abuse_near_second_person",
    "abuse_in_worst_passage",
    "obfuscated_abuse",
)


def lexicon_terms(text: Column) -> Column:
    """Return the distinct normalized words of a text and their stems."""

    @arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return map_in_chunks(_terms, texts)

    return terms(text)


def dense_features(text: Column, fold: Column, lexicon: Broadcast) -> Column:
    """Compute ``FEATURES`` over the full text, as an array. ``lexicon`` maps each term to its per-fold flags."""

    @arrow_udf("array<double>")
    def toxicity_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        marker = _TokenTagger(lexicon.value)
        return (
            map_in_chunks(partial(_compute_features, marker), texts, folds)
            for texts, folds in batches
        )

    return toxicity_features(text, fold)


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens. ``owners`` holds each token's text index, and ``kinds`` its vocabulary index.

    The vocabulary has three forms: ``typed`` (raw), ``bare`` (lowercased, surrounding punctuation stripped) and
    ``words`` (leetspeak and elongation normalized). A token without letters normalizes to the empty string.
    """

    owners: np.ndarray
    kinds: np.ndarray
    typed: pa.Array
    bare: pa.Array
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        """Tokenize texts on whitespace. A null text has no tokens."""
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        vocab = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        is_token = _to_numpy_mask(pc.not_equal(vocab, ""))[token_ids]
        bare = pc.utf8_lower(pc.utf8_trim(vocab, _EDGE_PUNCTUATION))
        needs_normalization = pa.array(
            ~_to_numpy_mask(pc.utf8_is_alpha(bare)) | _may_be_elongated(bare)
        )
        normalized = pa.array(
            map(_deobfuscate, bare.filter(needs_normalization).to_pylist()), pa.string()
        )
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls(
            text_indices[is_token],
            token_ids[is_token],
            vocab,
            bare,
            pc.replace_with_mask(bare, needs_normalization, normalized),
        )

    @property
    def stems(self) -> pa.Array:
        """The prefix stem of each word, used as a shared lexicon key for its inflected forms."""
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.words, 0, STEM_LENGTH), "-", ""
        )

    def hold(self, pattern: str) -> np.ndarray:
        """Return a mask of the distinct tokens that contain a match of ``pattern``, which must not match letters."""
        mask = ~_to_numpy_mask(pc.utf8_is_alpha(self.typed))
        mask[mask] = _to_numpy_mask(
            pc.match_substring_regex(self.typed.filter(mask), pattern)
        )
        return mask


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


def _may_be_elongated(words: pa.Array) -> np.ndarray:
    """Return a mask of the words in which a run of three identical characters starts. Runs may span words."""
    concatenated = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    chars = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    run_starts = np.flatnonzero((chars[:-2] == chars[1:-1]) & (chars[:-2] == chars[2:]))
    word_indices = np.searchsorted(
        np.cumsum(pc.utf8_length(words).to_numpy()), run_starts, side="right"
    )
    return np.bincount(word_indices, minlength=len(words)) > 0


def _deobfuscate(bare: str) -> str:
    if not any(map(str.isalpha, bare)):
        return ""
    return _ELONGATION_PATTERN.sub(
        r"\1", "".join(filter(str.isalpha, bare.translate(_LEETSPEAK_TABLE)))
    )


class _TokenTagger:
    """Flags tokens using their surface form, the built-in word lists and a learned lexicon."""

    def __init__(self, lexicon: Mapping[str, list[int]]):
        terms = list({**_FLAG_BY_WORD, **lexicon})
        default_flags = [0] * (N_FOLDS + 1)
        term_flags = [
            [
                flags | _FLAG_BY_WORD.get(term, 0)
                for flags in lexicon.get(term, default_flags)
            ]
            for term in terms
        ]
        self._terms = pa.array(terms)
        self._marks = np.array([*term_flags, default_flags], np.int16)

    def mark(self, tokens: _Tokens, folds: np.ndarray) -> np.ndarray:
        """Return each token's flag bitmask, using the lexicon for its fold."""
        lengths = pc.utf8_length(tokens.words).to_numpy()
        is_altered = _to_numpy_mask(
            pc.not_equal(tokens.words, pc.replace_substring(tokens.bare, "'", ""))
        )
        surface_masks = {
            TokenFlag.CAPITALS: (lengths > 1)
            & _to_numpy_mask(pc.utf8_is_upper(tokens.typed)),
            TokenFlag.EXCLAIMED: tokens.hold(_EXCLAMATION_PATTERN),
            TokenFlag.SYMBOLS: tokens.hold(_SYMBOL_PATTERN),
            TokenFlag.OBFUSCATED: (lengths > 0) & is_altered,
        }
        flags = sum(np.int16(flag) * mask for flag, mask in surface_masks.items())[
            tokens.kinds
        ]
        for terms in (tokens.words, tokens.stems):
            term_ids = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
            flags |= self._marks[term_ids[tokens.kinds], folds]
        return flags


def _terms(texts: pa.Array) -> pa.Array:
    tokens = _Tokens.of(texts)
    terms = pa.concat_arrays([tokens.words, tokens.stems]).dictionary_encode()
    is_word = _to_numpy_mask(pc.not_equal(tokens.words, ""))[tokens.kinds]
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, tokens.kinds[is_word]]
    packed_keys = np.sort(tokens.owners[is_word] << 32 | term_ids, axis=None)
    text_indices, term_ids = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], 2**32
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_ids))


def _compute_features(
    marker: _TokenTagger, texts: pa.Array, folds: pa.Array
) -> pa.Array:
    tokens = _Tokens.of(texts)
    text_indices = tokens.owners
    n_words = np.bincount(text_indices, minlength=len(texts))
    flags = marker.mark(tokens, folds.to_numpy()[text_indices])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.maximum.at(maxima := np.zeros(len(texts)), text_indices[positions], values)
        return maxima

    positions_by_flag = {
        name: np.flatnonzero(flags & mask) for name, mask in _FLAG_BY_NAME.items()
    }
    columns = [n_words]
    for counts in map(count_per_text, positions_by_flag.values()):
        columns += [counts, counts / np.maximum(n_words, 1)]

    abuse_pos = positions_by_flag["abuse"]
    pronoun_pos = positions_by_flag["second_person"]
    for positions in (
        abuse_pos,
        np.union1d(abuse_pos, positions_by_flag["suspect_word"]),
    ):
        word_ids = (
            tokens.words.take(tokens.kinds[positions])
            .dictionary_encode()
            .indices.to_numpy()
        )
        columns.append(
            count_per_text(
                positions[
                    np.unique(
                        text_indices[positions] << 32 | word_ids, return_index=True
                    )[1]
                ]
            )
        )
    proximity = np.zeros(len(abuse_pos))
    for side in (0, 1) if len(pronoun_pos) else ():
        nearest_pos = pronoun_pos[
            np.clip(
                np.searchsorted(pronoun_pos, abuse_pos) - side, 0, len(pronoun_pos) - 1
            )
        ]
        proximity = np.maximum(
            proximity,
            (text_indices[nearest_pos] == text_indices[abuse_pos])
            / np.maximum(np.abs(nearest_pos - abuse_pos), 1),
        )
    passage_ends = np.minimum(
        abuse_pos + _PASSAGE_WORDS, np.cumsum(n_words)[text_indices[abuse_pos]]
    )
    passage_counts = np.searchsorted(abuse_pos, passage_ends) - np.arange(
        len(abuse_pos)
    )
    columns += [
        max_per_text(abuse_pos, proximity),
        max_per_text(abuse_pos, passage_counts),
        count_per_text(np.intersect1d(abuse_pos, positions_by_flag["obfuscated"])),
    ]
    return pa.array(list(np.column_stack(columns)), pa.list_(pa.float64()))
