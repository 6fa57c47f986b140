"""Word splitting and hashing of word and character n-grams, vectorised over batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tamis.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    unpack,
)

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in every text."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(
    texts: pa.StringArray,
    normalise: Callable[[pa.StringArray], pa.StringArray] | None = None,
    ascii_spaces: bool = False,
) -> EncodedWords:
    """Split on whitespace, normalise each word, and drop words that are empty afterwards."""
    split = pc.ascii_split_whitespace if ascii_spaces else pc.utf8_split_whitespace
    # Arrow reads one byte past the end of a string, so add a sentinel byte after the last one.
    padded = pa.concat_arrays([texts, pa.array(["."], texts.type)])[:-1]
    words, offsets = from_list_array(split(padded))
    encoded = words.dictionary_encode()
    vocabulary = normalise(encoded.dictionary) if normalise else encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return EncodedWords(
        vocabulary, codes[is_non_empty], lengths_to_offsets(is_non_empty)[offsets]
    )


def split_before_spaces(texts: pa.StringArray) -> EncodedWords:
    """Split texts losslessly before spaces that are followed by a non-whitespace character.

    Byte-level BPE pre-tokens never cross these boundaries, so pieces can be encoded independently.
    """
    data, text_offsets = unpack(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    after_spaces = np.flatnonzero(data[:-1] == 0x20) + 1
    can_split = ~(
        _IS_WHITESPACE_LEAD_BYTE[data[after_spaces]] | is_boundary[after_spaces]
    )
    is_boundary[after_spaces[can_split] - 1] = True
    piece_offsets = np.flatnonzero(is_boundary)
    encoded = pack(data, piece_offsets).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return EncodedWords(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


def as_strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = as_strings(values.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(
    values: np.ndarray, positions: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the values at the ascending relative ``positions`` of each complete sliding window."""
    n_windows = max(0, len(values) - positions[-1])
    state = np.full(n_windows, _HASH_MULTIPLIER ^ np.uint64(seed << 32))
    for position in positions:
        state ^= values[position : position + n_windows]
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def character_ngrams(
    words: pa.StringArray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return n-gram hashes and per-word offsets."""
    padded = "".join(f" {word} " for word in as_strings(words))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    remaining_chars = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
        len(code_points)
    )
    hashes = np.zeros((len(code_points), len(sizes)), np.uint64)
    for column, size in enumerate(sizes):
        ngram_hashes = window_hashes(code_points, range(size))
        hashes[: len(ngram_hashes), column] = ngram_hashes
    within_word = remaining_chars[:, None] >= np.array(sizes)
    return (
        hashes[within_word],
        lengths_to_offsets(within_word.ravel())[offsets * len(sizes)],
    )
