"""Word n-grams of whole texts as sets of 64-bit hashes, computed for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LEVELS = 32
# Frequencies are counted for the upper 40 bits of a hash.
COUNTED_SHIFT = np.uint64(24)
_ROWS_AT_ONCE = 1 << 12
_BYTES_AT_ONCE = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint64) + 1
_IS_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as the longest text needs."""

    up = _powers(_BASE, 1)
    down = _powers(1, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, 2 * _BYTES_AT_ONCE)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up[:n], cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over the whole word (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ngram_hashes(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each n-gram occurrence in the texts that lie in `data` and stop at `ends`."""
    is_word = _IS_WORD[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[ends] = breaks[0] = True
    before = np.concatenate(([False], is_word))
    after = np.concatenate((is_word, [False]))
    first = np.flatnonzero(after & (~before | breaks))
    stop = np.flatnonzero(before & (~after | breaks))
    if not len(first):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _Powers.upto(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * up, dtype=np.uint64)))
    words = mixed((sums[stop] - sums[first]) * down[first])
    row_of = np.searchsorted(ends, first, side="right")
    n_words = np.bincount(row_of, minlength=len(ends))
    last_word = np.cumsum(n_words)
    # A text with fewer words than the width is one n-gram: all its words.
    length = np.minimum(width, n_words)[row_of]
    starts = np.flatnonzero(np.arange(len(words)) + length <= last_word[row_of])
    length = length[starts]
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(width):
        inside = k < length
        out = np.where(inside, out * _STEP + words[np.minimum(starts + k, len(words) - 1)], out)
    return row_of[starts], mixed(out + length.astype(np.uint64))


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a megabyte: (first row, bytes, end of each text in them)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE, side="right")) - 1
        upto = min(max(upto, at + 1), at + _ROWS_AT_ONCE, len(texts))
        yield at, data[offsets[at] : offsets[upto]], offsets[at + 1 : upto + 1] - offsets[at]
        at = upto


def hash_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bounds, hashes) of each run of texts: row i's n-grams are hashes[bounds[i]:bounds[i + 1]], distinct and ascending, in 64 bits."""
    for _, data, ends in _slices(texts):
        rows, hashes = _ngram_hashes(data, ends, width)
        order = np.argsort(hashes)
        order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
        rows, hashes = rows[order], hashes[order]
        new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))[: len(rows)]
        yield np.concatenate(([0], np.cumsum(np.bincount(rows[new], minlength=len(ends))))), hashes[new]


def leading(bounds: np.ndarray, hashes: np.ndarray, first: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first n-grams of each set, as many as `first` says, as 59 bits of hash below 5 bits of level: rare ones come first.

    `frequent` holds the counted bits of frequent n-grams, ascending, and their levels. All others have level 0.
    """
    known, levels = frequent
    level = np.zeros(len(hashes), np.uint64)
    if len(known):
        counted = hashes >> COUNTED_SHIFT
        near = np.minimum(np.searchsorted(known, counted), len(known) - 1)
        level = np.where(known[near] == counted, levels[near], level)
    row = np.repeat(np.arange(len(first)), np.diff(bounds))
    order = np.argsort(row * LEVELS + level.astype(np.int64), kind="stable")
    at = np.arange(first.sum()) + np.repeat(bounds[:-1] - np.cumsum(first) + first, first)
    return (level[order[at]] << np.uint64(59)) | (hashes[order[at]] >> np.uint64(5))
