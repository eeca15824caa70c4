"""Split batches of texts into words and hash them, on whole Arrow buffers.

A word is a maximal run of bytes from a fixed set. Every byte of a non-ASCII UTF-8
character is 0x80 or above, so a set that holds all of those bytes splits texts
exactly as the same set of characters would, without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Everything but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Bytes of text handled at a time, which bounds the memory of a task.
CHUNK = 1 << 20

_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: Powers of the base and of its inverse, made at first use in each process.
_TABLES: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[starts[i]:ends[i]]``; runs may overlap."""
    if not _TABLES:
        _TABLES.update(up=_powers(_BASE, CHUNK), down=_powers(_BASE_INVERSE, CHUNK))
    n = len(values)
    up, down = _TABLES["up"], _TABLES["down"]
    if n > CHUNK:
        up, down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, n - 1)]) if n else sums[:0]


@dataclass
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    lower: bool

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int, j: int) -> str:
        """Words i to j - 1 of one text, joined by single spaces."""
        data = LOWER[self.data[self.starts[i] : self.ends[j - 1]]] if self.lower else self.data
        at = self.starts[i] if self.lower else 0
        return b" ".join(
            data[a - at : b - at].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j], strict=True)
        ).decode("utf-8", "replace")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes in every batch."""
        values = _RANDOM[LOWER] if self.lower else _RANDOM
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            start = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, start + CHUNK, "right")))
            data = values[self.data[start : self.ends[j - 1]]]
            out[i:j] = run_hashes(data, self.starts[i:j] - start, self.ends[i:j] - start)
            i = j
        return out


def split(texts: pa.Array, letters: np.ndarray, lower: bool) -> Words:
    """Split texts (null: no words) into runs of ``letters``; ``lower`` ignores the case of A-Z."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets), lower)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive words, across text borders too."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[i : i + size]
    return mix(out)


def sliding(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (like np.minimum) over every n consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the word positions at which n consecutive words of one text start."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= n)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``size`` bytes of text; a longer text is a part of its own."""
    lengths = np.cumsum(np.asarray(pa.compute.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    i = 0
    while i < batch.num_rows:
        before = lengths[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(lengths, before + size, "right")))
        yield batch.slice(i, j - i)
        i = j
