"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Arrow arrays are cut into pieces of about a megabyte, so memory is bounded by
the longest single text and not by the batch. A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"

#: ASCII without its letters.
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

_RANDOM = np.random.default_rng(20240601)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 62, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Cut a string array into runs of texts with about `limit` bytes each."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of values that doesn't depend on where it lies."""
    size = max(len(values), PIECE_BYTES * 2)
    powers, inverses = _powers(1 << (size - 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class Words:
    """The words of a list of texts: runs of bytes other than the separators, A-Z lower-cased.

    starts, ends: byte ranges within `data`. bounds: words of text i are
    bounds[i]:bounds[i + 1]. hashes(): a 64-bit hash of each word that depends
    on its lower-cased bytes only.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITESPACE):
        joined = b" " + b" ".join(texts) + b" "
        self.data = _LOWER[np.frombuffer(joined, np.uint8)]
        inside = np.ones(256, bool)
        inside[np.frombuffer(separators, np.uint8)] = False
        inside = inside[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """The position of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def hashes(self) -> np.ndarray:
        return _range_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def window_hashes(self, length: int) -> np.ndarray:
        """A hash of each run of `length` words, across the ends of texts too."""
        starts = np.arange(max(len(self) - length + 1, 0))
        return _range_hashes(self.hashes(), starts, starts + length)


def byte_ngrams(texts: list[bytes], size: int, bits: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of `size` bytes in each text, hashed to `bits` bits.

    Texts are padded, so runs at their ends count as such and an empty text has
    one run of its own. Those of text i are at bounds[i]:bounds[i + 1] of the
    first array; the second is `bounds`.
    """
    pad = b"\0" * (size - 1)
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    data = (_LOWER[data] if lower else data).astype(np.uint64)
    windows = len(data) - size + 1
    keys = np.zeros(windows, np.uint64)
    for offset in range(size):
        keys = (keys << np.uint64(8)) | data[offset : offset + windows]
    text_of = np.repeat(np.arange(len(texts)), [len(text) + size - 1 for text in texts])
    keys = (text_of << bits) | (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys >> bits, np.arange(len(texts) + 1))


def words_and_beginnings(texts: list[bytes], lengths: range, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of letters in each text and their first bytes, for each of the lengths, hashed to `bits` bits.

    Results are laid out like those of byte_ngrams.
    """
    words = Words(texts, NOT_LETTERS)
    values = _BYTE_VALUES[words.data]
    keys = [words.hashes()]
    keys += [mix(_range_hashes(values, words.starts, np.minimum(words.ends, words.starts + length)) + np.uint64(length)) for length in lengths]
    found = np.concatenate([(words.text_of << bits) | (part >> np.uint64(64 - bits)).astype(np.int64) for part in keys])
    found = np.unique(found)
    return (found & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(found >> bits, np.arange(len(texts) + 1))
