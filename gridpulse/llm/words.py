"""Words of whole text columns as 64-bit hashes, computed on the Arrow buffers.

A text is cut into words by a set of byte values; every byte of a non-ASCII
character is in such a set or none is, so UTF-8 never needs decoding. Word and
window hashes are prefix sums of a polynomial over random 64-bit symbols, so
one pass over the bytes serves words and windows of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once (one longer text is taken whole).
SLICE = 1 << 20
#: Longer words are hashed one by one: sums modulo a power of two let long made-up words collide.
LONG_WORD = 64

_BYTES = np.arange(256)
#: ASCII letters in lower case; other bytes unchanged.
FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, lower-case letters and everything outside ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.default_rng(20).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SLICE + LONG_WORD + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), SLICE + LONG_WORD + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges, and each text's first word."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (from row, to row, bytes, offsets) of a string column; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Cut the texts that lie at the offsets of data into words and hash them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(start, base + SLICE)))
        part, stop = slice(at, to), min(int(end[to - 1]), int(base) + SLICE + LONG_WORD)
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(_SYMBOLS[data[base:stop]] * _UP[: stop - base], out=sums[1:])
        left = start[part] - base
        right = np.minimum(end[part] - base, stop - base)
        hashes[part] = (sums[right] - sums[left]) * _DOWN[left]
        at = to
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]], digest_size=8).digest(), "little")
    return Words(mix(hashes), start, end, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of size consecutive values, by its first position."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + hashes[i : i + count]
        return mix(total)
    out = np.empty(count, np.uint64)
    for at in range(0, count, SLICE - size):
        part = hashes[at : at + SLICE]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        n = min(len(part) - size + 1, count - at)
        out[at : at + n] = (sums[size : size + n] - sums[:n]) * _DOWN[:n]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Positions whose run of size words stays within one text."""
    count = max(0, int(first[-1]) - size + 1)
    fits = np.ones(count, bool)
    for back in range(1, size):
        at = first[1:-1] - back
        fits[at[(at >= 0) & (at < count)]] = False
    return np.flatnonzero(fits)


def least_of(values: np.ndarray, span: int) -> np.ndarray:
    """Least of every span consecutive values, by doubling."""
    done = 1
    while 2 * done <= span:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - span + done], values[span - done :]) if span > done else values


def stretches(chosen: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring chosen windows of each run: the run, windows of it before them, and their number."""
    run = np.repeat(np.arange(len(length)), length)
    begin = np.flatnonzero(chosen & ~(np.r_[False, chosen[:-1]] & (np.diff(run, prepend=-1) == 0)))
    end = np.flatnonzero(chosen & ~(np.r_[chosen[1:], False] & (np.diff(run, append=-1) == 0)))
    return run[begin], begin - (np.cumsum(length) - length)[run[begin]], end - begin + 1
