"""Vectorised text measures over Arrow string columns, used inside Spark's Arrow batches.

A batch is held as the UTF-8 bytes of its texts end to end.  Words, lines and n-grams are spans of
those bytes; a running polynomial sum gives the hash of any span without touching its bytes again.
Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's step and of its inverse, for positions 0 to n."""
    up, down = np.full(n + 1, _STEP), np.full(n + 1, _UNSTEP)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Texts:
    """The texts of one slice of a batch: ``data`` bytes and the ``offsets`` between texts."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes, cut between texts, and each text's first run."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        first[edges] = inside[edges]
        edges = edges[edges > 0]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts, word ends, and the number of words before each text (one entry more than texts)."""
        return self.spans(~IS_SEPARATOR[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes in every batch."""
        if self._sums is None:
            n = max(SLICE_BYTES * 2, 1 << int(len(self.data)).bit_length())
            terms = _BYTE_VALUES[self.data] * _powers(n)[0][: len(self.data)]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            self._down = _powers(n)[1]
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of about ``size`` bytes, whole texts each: (first, last + 1, texts)."""
    import pyarrow.compute as pc

    lengths = np.asarray(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    piece = (np.cumsum(lengths) - 1) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, b, Texts(column.slice(a, b - a))
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, as idle workers share their executor's memory with later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: (position of the run's first word, hash).

    ``words`` are word hashes and ``first`` the number of words before each text.  A text with fewer
    words has one run, of all its words.
    """
    end = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        ahead = words[j:] * factor
        ahead[at[: len(ahead)] + j >= end[: len(ahead)]] = 0
        total[: len(ahead)] += ahead
    start = np.repeat(first[:-1], np.diff(first))
    keep = np.flatnonzero((at + size <= end) | (at == start))
    return keep, mix(total[keep])


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each text, where text i holds the values first[i] to first[i + 1]."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
