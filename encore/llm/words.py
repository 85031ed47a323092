"""Words of whole text columns, found and hashed in numpy over Arrow buffers.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Texts are
taken whole; a null text has no words. Batches are cut into blocks of a few hundred
kilobytes of text, so memory stays bounded however long a partition is; a
single longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_NOT_PLAIN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64, kept between calls up to a block's length."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every span: a difference of two prefix sums, shifted to the start."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(base, n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(pow(base, -1, 1 << 64), n + 1)[start])


@dataclass
class Words:
    """The words of a block of texts, in order."""

    rows: slice  #: the block's rows in its batch
    data: np.ndarray  #: the block's bytes
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    bounds: np.ndarray  #: words of row i are bounds[i]:bounds[i + 1]
    text: np.ndarray  #: bytes of row i are text[i]:text[i + 1]

    def row(self) -> np.ndarray:
        """The row of each word, counted from the block's first."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)

    def windows(self, n: int) -> np.ndarray:
        """First words of all windows of n consecutive words of one text."""
        size = np.diff(self.bounds)
        last = np.repeat(self.bounds[1:], size) - n
        at = np.arange(len(self.start))
        return at[at <= last]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes data[start:end] for every span."""
    return _span_hash(data.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)


def window_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the n words from each position in ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    return _span_hash(hashes, at, at + n, _WORD_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and row offsets; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of rows that hold at most ``most`` bytes together; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield slice(first, last)
        first = last


def word_blocks(texts: pa.Array, most: int = BLOCK_BYTES, plain: bool = False) -> Iterator[Words]:
    """The words of a text column, block by block.

    With ``plain``, ASCII letters count as lower case and every ASCII character
    but letters and digits separates words.
    """
    breaks = _NOT_PLAIN if plain else _IS_SPACE
    data, offsets = text_bytes(texts)
    for rows in row_blocks(offsets, most):
        text = offsets[rows.start : rows.stop + 1]
        block = data[text[0] : text[-1]]
        if plain:
            block = _LOWER[block]
        text = text - text[0]
        # One more byte at each end stands for the break there; texts also break at their first byte.
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~breaks[block]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        joint = text[1:-1]
        joint = joint[inside[joint] & inside[joint + 1]]
        starts[joint] = True
        ends[joint] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        yield Words(rows, block, start, end, np.searchsorted(start, text), text)
