"""Vectorised words and shingles of Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Words are told apart by 64-bit polynomial
hashes, which numpy computes for a whole block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\v\f\r"
#: Texts are hashed in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Polynomials modulo 2**64 give some regular strings of 1,024 bytes or more the same hash, so words from this length have another.
LONG_WORD = 512

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A random-looking one-to-one function of 64-bit integers; another for each salt."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (2 * salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_codes = {lower: mix((_lower if lower else np.arange(256)).astype(np.uint64), 7) for lower in (False, True)}
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base, and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    out = _powers[0][:n], _powers[1][:n]
    if n > 4 * BLOCK_BYTES:  # do not keep the tables of a giant text
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (one more for the end); null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes together."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = to


@dataclass
class Words:
    """Words of a block of texts: hash, first byte and end in ``data``; text k has the words first[k] to first[k + 1]."""

    data: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Split texts (bytes, and where each begins) into words; ``lower`` folds A-Z.  Words also end before the places ``cuts``."""
    inside = ~_is_space[data]
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    if cuts is not None:
        new[cuts] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    begins = np.flatnonzero(inside & (~before | new[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | new[1:])) + 1
    power, unpower = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes[lower][data] * power[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * unpower[begins])
    for k in np.flatnonzero(ends - begins >= LONG_WORD):
        word = data[begins[k]:ends[k]]
        hashes[k] = xxhash.xxh64_intdigest((_lower[word] if lower else word).tobytes(), 1)
    return Words(data, hashes, begins, ends, np.searchsorted(begins, offsets))


_steps = mix(np.arange(64, dtype=np.uint64), 11) | np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and how many each text has.

    A text with fewer words has its whole sequence as one; a text without words has none."""
    n = words.counts()
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = len(words.hashes)
    runs = np.zeros(total, np.uint64)
    for k in range(size):
        runs += padded[k:k + total] * _steps[k]
    per_text = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    for text in np.flatnonzero((n > 0) & (n < size)):
        own = words.hashes[words.first[text]:words.first[text + 1]]
        runs[words.first[text]] = (own * _steps[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    place = np.arange(total) - np.repeat(words.first[:-1], n)
    return mix(runs[place < np.repeat(per_text, n)]), per_text


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and inverse powers from which the hash of any string of ``data`` follows."""
    power, unpower = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes[False][data] * power[:-1], out=sums[1:])
    return sums, unpower
