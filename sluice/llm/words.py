"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that end a word: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that end a word when punctuation doesn't count: every ASCII byte but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; they grow with the longest text met."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (_BASE, _BASE_INVERSE)]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class TextBlock(NamedTuple):
    """Consecutive whole texts: their first row, their UTF-8 bytes, and where each text starts and ends."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into runs of whole texts of about ``block_bytes``; a longer text is a run of its own."""
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        own = offsets[row : end + 1]
        yield TextBlock(row, data[own[0] : own[-1]], own - own[0])
        row = end


def word_hashes(block: TextBlock, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word with A-Z lower-cased, first word of each text and the end).

    Words are runs of bytes outside ``separators``, by default ASCII white space.
    """
    data, offsets = block.data, block.offsets
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    cuts = offsets[1:-1][(offsets[1:-1] < n)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends = inside[:n] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    ends = np.flatnonzero(ends) + 1
    return run_hashes(prefix_sums(_LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` hashes any run of ``data`` in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, the same wherever the bytes stand."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def fixed_run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """``run_hashes`` of every run of ``length`` bytes."""
    return mix((sums[length:] - sums[:-length]) * _power_tables(len(sums))[1][: len(sums) - length])


def shingle_hashes(words: np.ndarray, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``k`` words; the caller leaves out runs that cross from one text into the next."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total *= np.uint64(_BASE)
        total += words[i : i + n]
    return mix(total)


def shingle_sets(column: pa.Array, k: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its k-word shingles.

    A text with fewer than ``k`` words has one shingle, its whole word sequence; a null text or one
    without words has none.
    """
    for block in text_blocks(column):
        words, first = word_hashes(block)
        shingles = shingle_hashes(words, k)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= k:
                found = np.sort(shingles[a : b - k + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield shingle_hashes(np.append(words[a:b], np.uint64(b - a)), b - a + 1) if b > a else words[:0]
