"""Word shingles of whole Arrow batches as NumPy arrays, and their MinHash values.

Words are runs of characters other than ASCII white space. A shingle is five
consecutive words, held as a 64-bit hash; a text of one to four words is one
shingle, and an empty or null text has none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5


@dataclass(frozen=True)
class Ragged:
    """Values of many texts in one array; text i has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i] : self.offsets[i + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> Ragged:
    """A 64-bit hash of every word."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashed = pd.util.hash_array(vocabulary, categorize=False) if len(vocabulary) else np.zeros(0, np.uint64)
    is_word = np.array([word != "" for word in vocabulary], bool)[codes] if len(vocabulary) else np.zeros(0, bool)
    kept = np.concatenate([[0], np.cumsum(is_word)])
    offsets = lists.offsets.to_numpy()
    return Ragged(hashed[codes][is_word], kept[offsets - offsets[0]])


def shingle_hashes(words: Ragged, size: int = WORDS) -> Ragged:
    """Hashes of the shingles in text order, repeats included."""
    lengths = words.lengths
    padded = np.where(lengths > 0, np.maximum(lengths, size), 0)
    offsets = np.concatenate([[0], np.cumsum(padded)])
    filled = np.zeros(offsets[-1], np.uint64)
    filled[np.arange(len(words.values)) + np.repeat(offsets[:-1] - words.offsets[:-1], lengths)] = words.values
    counts = np.where(lengths > 0, padded - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return Ragged(np.zeros(0, np.uint64), starts)
    rolled = np.zeros(len(filled) - size + 1, np.uint64)
    for j in range(size):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + filled[j : len(filled) - size + 1 + j]
    first = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], counts)
    return Ragged(mix(rolled[first]), starts)


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and addends of `count` random permutations of 32-bit values."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 2**32, count, np.uint32) | np.uint32(1), rng.integers(0, 2**32, count, np.uint32)


def low_bits(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit values that the permutations act on."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def minima(shingles: np.ndarray, starts: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """MinHash values, `count` rows by one column for each run of shingles that begins at `starts`."""
    small = low_bits(shingles)
    out = np.empty((count, len(starts)), np.uint32)
    for k, (factor, addend) in enumerate(zip(*permutations(count, seed), strict=True)):
        value = small * factor
        value += addend
        value ^= value >> np.uint32(15)
        np.minimum.reduceat(value, starts, out=out[k]) if len(starts) else None
    return out
