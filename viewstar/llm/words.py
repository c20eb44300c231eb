"""Words of whole texts as numpy arrays, a column slice at a time.

A word is a run of characters other than the ASCII blanks 0x20 and 0x09-0x0D.
UTF-8 never uses those bytes inside a longer character, so words are found on
the bytes of an Arrow string column without decoding it, many documents in one
vector operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are taken in slices of about this many bytes, so that the vectors made
# from them stay small whatever the size of an Arrow batch. One longer text is
# a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive documents: byte ranges in ``data`` and the document's row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row count, bytes, offsets) of consecutive slices; a null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield first, last - first, data[own[0] : own[-1]], own - own[0]
        first = last


def find_runs(inside: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte ranges of every run of marked bytes; a run never goes from one document into the next."""
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = ~inside
    starts = outside[:-2] & inside
    ends = outside[2:] & inside
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, side="right") - 1)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte ranges of every word."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), data, offsets)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one, differently for each seed."""
    x = values ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the first SLICE_BYTES are computed once."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= SLICE_BYTES + 1:
            _POWERS[int(base)] = known
    return known[:n]


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words at any place."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * powers(_BASE, n), out=sums[1:])
    local = (sums[words.end] - sums[words.start]) * powers(_INVERSE, n + 1)[words.start]
    return mix(local + (words.end - words.start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes (none if there are fewer)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    values, factors = mix(hashes, seed), powers(_BASE, size)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total += values[k : k + len(total)] * factors[k]
    return mix(total, seed)
