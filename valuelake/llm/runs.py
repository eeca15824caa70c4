"""Find runs in texts: stretches of words that repeat with a fixed period.

Periods below eight words are found by comparing each word with the one so many words on.

Longer periods come from string synchronising sets, one for each power of two. Such a set holds
positions that a hash of the words right after them selects, so wherever the same words
stand, the same positions are selected. Two selected positions next to each other with the same
context propose their distance as a period. Text with a period far shorter than the scale would
select every position or none. It has no positions in the set: shorter scales have found it.

With m the scale, q a period from m to 2m, and a run of at least 4q words: a selected position and
the one q further on both have their context inside the run. Therefore no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from valuelake.llm.words import NOT_SPACE, run_hashes, sliding, slices, split

#: Least number of periods in a run, and least number of words.
REPEATS, SHORTEST = 4, 6

#: Periods from here on are found by synchronising sets.
SMALL = 8

_NONE = np.uint64(2**64 - 1)


class _Text:
    """Words of several texts as hashes; ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        self.words, self.first = words, first
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.begin, self.end = first[owner], first[owner + 1]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words in a row from ``a`` and ``b`` on (or before them) are equal, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            # Prefix hashes tell whether the next half is equal too.
            half = (low + high + 1) // 2
            shift = half if back else 0
            same = run_hashes(self.words, a - shift, a - shift + half) == run_hashes(self.words, b - shift, b - shift + half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def small_runs(self) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Starts and ends of runs for each period below SMALL."""
        found, equal = [], {}
        for q in range(1, min(SMALL, len(self.words))):
            same = (self.words[q:] == self.words[:-q]) & (self.end[:-q] - q > np.arange(len(self.words) - q))
            equal[q] = np.append(0, np.cumsum(same))
            change = np.diff(same.astype(np.int8), prepend=0, append=0)
            starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + q
            long = ends - starts >= REPEATS * q
            for shorter in (d for d in range(1, q) if q % d == 0):
                inside = equal[shorter][ends - shorter] - equal[shorter][starts]
                long &= inside < ends - starts - shorter
            found.append((starts[long], ends[long], q))
        return found

    def synchronising(self, scale: int, runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Selected positions for a scale; ``runs`` holds those with shorter periods."""
        n, gram = len(self.words), scale // 4
        at = np.arange(n - gram + 1)
        hashes = run_hashes(self.words, at, at + gram)
        periodic = np.zeros(n + 1, np.int64)
        for starts, ends, periods in runs:
            whole = (periods <= gram // REPEATS) & (ends - starts >= gram)
            np.add.at(periodic, starts[whole], 1)
            np.add.at(periodic, ends[whole] - gram + 1, -1)
        hashes[np.cumsum(periodic)[: len(hashes)] > 0] = _NONE
        least = sliding(np.minimum, hashes, gram + 1)
        chosen = ((least == hashes[: len(least)]) | (least == hashes[gram:])) & (least != _NONE)
        chosen = np.flatnonzero(chosen)
        return chosen[chosen + 2 * gram <= self.end[chosen]]

    def proposed(self, chosen: np.ndarray, context: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
        """Selected positions and their distance to the next with an equal context, if not below ``shortest``."""
        chosen = chosen[chosen + context <= self.end[chosen]]
        hashes = run_hashes(self.words, chosen, chosen + context)
        order = np.lexsort((chosen, hashes))
        at, hashes = chosen[order], hashes[order]
        distance = np.diff(at)
        near = (np.diff(hashes) == 0) & (distance >= shortest) & (distance < context)
        near &= self.end[at[:-1]] == self.end[at[1:]]
        return at[:-1][near], distance[near]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, period) of all runs, sorted by start and period."""
        found = [(a, b, np.full(len(a), q)) for a, b, q in self.small_runs()]
        longest = int(np.diff(self.first).max(initial=0))
        scale = SMALL
        while REPEATS * scale <= longest:
            chosen = self.synchronising(scale, found)
            # A context has to be as long as the periods, and two of them have to fit into a run.
            halves = [self.proposed(chosen, 3 * scale // 2, scale), self.proposed(chosen, 2 * scale, 3 * scale // 2)]
            at, period = (np.concatenate(both) for both in zip(*halves, strict=True))
            ahead = self.common(at, at + period, self.end[at] - at - period, back=False) if len(at) else at
            behind = self.common(at, at + period, at - self.begin[at], back=True) if len(at) else at
            start, end = at - behind, at + period + ahead
            long = end - start >= REPEATS * period
            new = np.unique(np.stack([start[long], end[long], period[long]]), axis=1)
            found.append(tuple(new))
            scale *= 2
        if not found:
            return (np.zeros(0, np.int64),) * 3
        start, end, period = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((period, start))
        order = order[(end - start)[order] >= SHORTEST]
        return start[order], end[order], period[order]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch)):
        words = split(part["text"], NOT_SPACE, lower=False)
        first = words.first
        start, end, period = _Text(words.hashes(), first).runs()
        owner = np.searchsorted(first, start, "right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        keep = np.cumsum(change[:-1]) == 0
        collapsed = [
            b" ".join(compress((text.as_py() or b"").split(), keep[a:b].tolist()))
            for text, a, b in zip(part["text"].cast(pa.binary()), first[:-1], first[1:], strict=True)
        ]
        columns = [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)]
        runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        offsets = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
        columns = {
            "doc_id": part["doc_id"],
            "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs, collapsed.

    Words are runs of anything but ASCII white space. A run is a stretch of words in which each
    word equals the one ``period`` words on, for at least four periods and six words, with
    no shorter period; it is as long as it can be. ``runs`` lists (start, length, period) by start
    and period; runs may overlap. ``collapsed`` is the text, joined by single spaces, without
    the words that a run repeats: its first period stays, unless another run covers that.

    A null or empty text has no runs and an empty ``collapsed``. Rows with a null or repeated
    doc_id are treated like any other. Other columns are ignored.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(_found, schema)
