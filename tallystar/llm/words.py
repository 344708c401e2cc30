"""Vectorized word splitting and n-gram hashing for text batches. Null text is treated as empty."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SPACE, _LINE_FEED = b" \n"

_IS_ASCII_LETTER = np.zeros(256, dtype=bool)
_IS_ASCII_LETTER[list(string.ascii_letters.encode())] = True

_STRIP_PUNCTUATION_TABLE = np.arange(256, dtype=np.uint8)
_STRIP_PUNCTUATION_TABLE[list(string.punctuation.encode())] = _SPACE

# UTF-8 whitespace characters (U+3000 is the highest) and a lookup of their trailing byte pairs.
_WHITE_SPACE = [chr(n).encode() for n in range(0x3001) if chr(n).isspace()]
_MAY_END_WHITE_SPACE = np.zeros((256, 256), dtype=bool)
_MAY_END_WHITE_SPACE[:, [char[0] for char in _WHITE_SPACE if len(char) == 1]] = True
_MAY_END_WHITE_SPACE[
    tuple(zip(*(char[-2:] for char in _WHITE_SPACE if len(char) > 1)))
] = True


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` spans the words in
    ``offsets[t]:offsets[t + 1]``. Per-word values are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Build an instance by dictionary-encoding a flat array of words."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_run_ids(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def only(self, mask: np.ndarray) -> Words:
        """Filter words by a boolean ``mask``, preserving text boundaries."""
        return Words(
            self.vocabulary, self.codes[mask], counts_to_offsets(mask)[self.offsets]
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, leaving the words unchanged."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words.of(
        lists.flatten(),
        counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms without punctuation, for content comparison."""
    data, offsets = _strings_to_bytes(texts)
    words = split_words(_bytes_to_strings(_STRIP_PUNCTUATION_TABLE[data], offsets))
    terms = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    is_term = pc.binary_length(terms).to_numpy() > 0
    return Words(terms, words.codes, words.offsets).only(is_term[words.codes])


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts losslessly before each space that follows a non-whitespace character.

    A byte-level tokenizer's pre-tokens never cross these boundaries, so each chunk can be encoded
    independently.
    """
    data, offsets = _strings_to_bytes(texts)
    return _split_at(data, offsets, _find_split_spaces(data))


def split_around_letters(texts: pa.Array) -> Words:
    """Split like :func:`split_before_spaces`, also separating words from punctuation and newlines.

    A pre-token ends after its last letter, and a newline before a letter is its own pre-token, so
    a word gives the same chunk in any position. These splits do not preserve special tokens.
    """
    data, offsets = _strings_to_bytes(texts)
    is_letter = _IS_ASCII_LETTER[data]
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) + 1
    newlines = np.flatnonzero((data[:-1] == _LINE_FEED) & is_letter[1:])
    # Skip trailing newlines, where the following letter belongs to the next text.
    newlines = np.setdiff1d(newlines, offsets - 1)
    return _split_at(
        data, offsets, _find_split_spaces(data), word_ends, newlines, newlines + 1
    )


class WordCache:
    """Memoizes a per-word function in two Arrow arrays totalling at most ``capacity`` bytes.

    Entries are never evicted, because frequent words tend to be cached early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        capacity: int = 16 << 20,
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        positions = pc.index_in(self._words, words)
        value_indices = np.full(len(words), -1)
        value_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        new_words = words.filter(value_indices < 0)
        value_indices[value_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_values = pa.array(self._compute(new_words.to_pylist()), self._values.type)
        values = pa.concat_arrays([self._values, new_values])
        if values.nbytes + self._words.nbytes + new_words.nbytes <= self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(value_indices)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh3_64_intdigest(item, seed) for item in encoded), np.uint64, len(encoded)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def extend(hashes: np.ndarray, suffix_hashes: np.ndarray, shift: int) -> np.ndarray:
    """Combine each ``hashes[i]`` with ``suffix_hashes[i + shift]``, wrapping around at the end."""
    return mix64(hashes * 0x9E3779B97F4A7C15 + np.roll(suffix_hashes, -shift))


def window_hashes(hashes: np.ndarray, length: int, span: int = 1) -> np.ndarray:
    """Extend sliding-window hashes of ``span`` words to cover ``length`` words.

    Windows may cross text boundaries; :func:`window_starts` lists those that do not.
    """
    while span < length:
        step = min(span, length - span)
        hashes = extend(hashes, hashes, step)
        span = span + step
    return hashes


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every ``length``-word window that fits within a single text."""
    last_starts = np.repeat(offsets[1:] - length, np.diff(offsets))
    return np.flatnonzero(np.arange(offsets[-1]) <= last_starts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each run. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(values, offsets[nonempty])
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_split_spaces(data: np.ndarray) -> np.ndarray:
    before_space = np.flatnonzero(data[1:] == _SPACE)
    return (
        before_space[~_MAY_END_WHITE_SPACE[data[before_space - 1], data[before_space]]]
        + 1
    )


def _split_at(data: np.ndarray, offsets: np.ndarray, *positions: np.ndarray) -> Words:
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[np.concatenate([offsets, *positions])] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        _bytes_to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
