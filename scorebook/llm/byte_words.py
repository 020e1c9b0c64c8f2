"""Words and rolling hashes of whole texts, as numpy arrays over the UTF-8 bytes of Arrow columns.

The helpers run inside Spark tasks (``mapInArrow``). They never build a Python string for a
word: a byte table says which bytes belong to words, and a word is known by a 64-bit hash.
Hashes depend on the text alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words when white space alone separates them: all but 0x20 and 0x09 to 0x0D.
NOT_SPACE = np.array([b not in (0x20, *range(0x09, 0x0E)) for b in range(256)])
#: Bytes of words made of digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
#: ASCII upper case letters to lower case, other bytes unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Texts(NamedTuple):
    """Bytes of some texts end to end; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of some texts; those of text i are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a batch into runs of rows with about ``max_bytes`` of text (one row at least), so
    that temporary arrays stay small. A null text is empty."""
    row = 0
    for texts in runs_of_texts(as_bytes(batch.column(column)), max_bytes):
        count = len(texts.bounds) - 1
        yield batch.slice(row, count), texts
        row += count


def runs_of_texts(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    row, rows = 0, len(texts.bounds) - 1
    while row < rows:
        last = int(np.searchsorted(texts.bounds, texts.bounds[row] + max_bytes, side="right")) - 1
        last = min(rows, max(last, row + 1))
        bounds = texts.bounds[row : last + 1]
        yield Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = last


def as_bytes(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**n, modulo 2**64."""
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Rolling:
    """Hashes of any stretches of a sequence of 64-bit codes, in constant time for each."""

    _up = _powers(_BASE, SLICE_BYTES)
    _down = _powers(_BASE_INVERSE, SLICE_BYTES)

    def __init__(self, codes: np.ndarray) -> None:
        if len(codes) >= len(Rolling._up):
            Rolling._up = _powers(_BASE, 2 * len(codes))
            Rolling._down = _powers(_BASE_INVERSE, 2 * len(codes))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * Rolling._up[: len(codes)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * Rolling._down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the window of ``size`` codes that starts at each position."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * Rolling._down[:n]) if n else np.empty(0, dtype=np.uint64)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words(texts: Texts, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` in each text; a run ends where its text ends."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[texts.data]
    edge = inside[1:] != inside[:-1]  # position p: p - 1 and p differ
    starts, ends = edge & inside[1:], edge & inside[:-1]
    joints = texts.bounds[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]  # a word on either side of a joint of two texts
    starts[joints] = ends[joints] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    data = LOWER[texts.data] if lower else texts.data
    return Words(start, end, Rolling(byte_codes(data))(start, end), np.searchsorted(start, texts.bounds))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the text each belongs to. A text
    with fewer words, but not none, has its whole sequence as one shingle."""
    counts = np.diff(w.first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    start = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + w.first[text]
    return Rolling(w.hash)(start, np.minimum(start + size, w.first[text + 1])), text
