"""Remove passages that stand in an earlier document already.

The words of a corpus form a De Bruijn graph: every run of SPAN words is an edge, and a
repeated edge means a repeated passage. Most repeats are long paths without a branch, so
they are compacted first: documents are cut into paths at places that their words choose,
and one join finds the paths that an earlier document has too, with all their edges.

Edges are looked up one by one only where that leaves a doubt. An edge can only be repeated
if a fingerprint inside it is (see ``decontamination.winnowed``), which rules out almost all
text that is new. The rest are joined by their hash to the first document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.llm.decontamination import winnowed
from valuelake.sources.staging import staged
from valuelake.llm.words import NOT_SPACE, grams, run_hashes, slices, sliding, split, whole

#: Words in a row that count as a repeated passage.
SPAN = 13

#: Words in a fingerprint.
GRAM = 5

#: One word in so many starts a new path.
PATH = 32

#: Sets apart equal hashes of different texts.
_APART = np.uint64(0x9E3779B97F4A7C15)


class _Part:
    """Edges, paths and fingerprints of a few texts."""

    def __init__(self, texts: pa.Array):
        self.words = split(texts, NOT_SPACE, lower=False)
        self.hashes, self.first = self.words.hashes(), self.words.first
        self.at = whole(self.first, SPAN)  # where edges start
        self.owner = self.words.rows()

    def edges(self) -> np.ndarray:
        return grams(self.hashes, SPAN)[self.at]

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The start of each path, and a hash of its words up to the end of its last edge."""
        cut = grams(self.hashes, 3) % np.uint64(PATH) == 0
        begins = np.zeros(len(self.hashes) + 1, bool)
        begins[: len(cut)] = cut
        begins[self.first] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(self.hashes)) + SPAN - 1
        ends = np.minimum(ends, self.first[self.owner[starts] + 1])
        long_enough = ends - starts >= SPAN
        starts, ends = starts[long_enough], ends[long_enough]
        return starts, run_hashes(self.hashes, starts, ends) + (ends - starts).astype(np.uint64)

    def fingerprints(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of all hashes of GRAM words that are kept: word positions and hashes."""
        at = winnowed(found, self.at, SPAN - GRAM + 1)
        return at, found[at]

    def listed(self, lists: pa.Array, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which of the ``hashes``, found at words ``at``, are in the list of their own text."""
        sizes = np.asarray(pa.compute.list_value_length(lists).fill_null(0))
        own = np.repeat(np.arange(len(lists)), sizes).astype(np.uint64) * _APART
        known = np.sort(np.asarray(lists.flatten()).view(np.uint64) + own)
        if not len(known):
            return np.zeros(len(at), bool)
        sought = hashes + self.owner[at].astype(np.uint64) * _APART
        # Most are not listed, and their first 20 bits rule them out.
        heads = np.zeros(1 << 20, bool)
        heads[known >> np.uint64(44)] = True
        found = np.flatnonzero(heads[sought >> np.uint64(44)])
        sought = sought[found]
        out = np.zeros(len(at), bool)
        out[found[known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought]] = True
        return out

    def on_paths(self, known: pa.Array) -> np.ndarray:
        """Which edges lie on paths that an earlier document has."""
        starts, hashes = self.paths()
        if not len(starts):
            return np.zeros(len(self.at), bool)
        return self.listed(known, starts, hashes)[np.searchsorted(starts, self.at, "right") - 1]

    def in_doubt(self, paths: pa.Array, fingerprints: pa.Array) -> np.ndarray:
        """Which edges may be repeated, but are not on repeated paths."""
        if not len(self.at):
            return np.zeros(0, bool)
        window = SPAN - GRAM + 1
        found = grams(self.hashes, GRAM)
        at, hashes = self.fingerprints(found)
        at = at[self.listed(fingerprints, at, hashes)]
        shared = np.full(len(found), 2**64 - 1, np.uint64)
        shared[at] = found[at]
        # An edge's own fingerprint is the smallest in it.
        doubt = sliding(np.minimum, shared, window) == sliding(np.minimum, found, window)
        return doubt[self.at] & ~self.on_paths(paths)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Part]]:
    for part in (part for batch in batches for part in slices(batch)):
        yield part, _Part(part["text"])


def _pairs(batch: pa.RecordBatch, texts: _Part, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    ids = batch["doc_id"].take(pa.array(texts.owner[at]))
    return pa.record_batch([pa.array(hashes.view(np.int64)), ids], ["hash", "doc_id"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _parts(batches):
        yield _pairs(part, texts, *texts.paths())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _parts(batches):
        yield _pairs(part, texts, *texts.fingerprints(grams(texts.hashes, GRAM)))


def _doubtful_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _parts(batches):
        doubt = texts.in_doubt(part["paths"], part["fingerprints"])
        yield _pairs(part, texts, texts.at[doubt], texts.edges()[doubt])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash several documents have.

    The first and last hash of a batch always count as shared: their rows may go on in
    another batch or partition. That only saves a little less.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, docs = np.asarray(batch["hash"]), np.asarray(batch["doc_id"])
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        several[[0, -1]] = True
        yield batch.filter(pa.array(np.repeat(several, np.diff(np.append(starts, len(hashes))))))


def _by_document(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("doc_id").agg(F.collect_set("hash").alias(name))


def _in_earlier(pairs: DataFrame) -> DataFrame:
    """Those pairs of hash and doc_id whose hash a document with a smaller id has too."""
    first = pairs.groupBy("hash").agg(F.min("doc_id").alias("source"))
    return pairs.join(first, "hash").where("source < doc_id").select("hash", "doc_id")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _parts(batches):
        repeated = texts.on_paths(part["paths"]) | texts.listed(part["edges"], texts.at, texts.edges())
        change = np.zeros(len(texts.hashes) + 1, np.int64)
        change[texts.at[repeated]] += 1
        change[texts.at[repeated] + SPAN] -= 1
        keep = np.cumsum(change[:-1]) == 0
        kept = []
        for text, a, b in zip(part["text"].cast(pa.binary()), texts.first[:-1], texts.first[1:], strict=True):
            kept.append(b" ".join(compress((text.as_py() or b"").split(), keep[a:b].tolist())))
        total = np.append(0, np.cumsum(keep))[texts.first]
        n_words = np.diff(texts.first)
        columns = {
            "doc_id": part["doc_id"],
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_words - np.diff(total), pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def remove_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the ``kept`` words, joined by spaces.

    A word is a run of anything but ASCII white space. It goes if it lies in SPAN words in a
    row that also stand in a document with a smaller doc_id, whatever is removed there. A
    null text has no words. Documents without a doc_id have no place in the order: they stay
    whole and remove nothing. Rows that share a doc_id remove nothing from each other. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = "hash long, doc_id long"
    paths = staged(known.mapInArrow(_paths, pair), "paths")
    paths = staged(_by_document(_in_earlier(paths), "paths"), "repeated-paths")
    # Ranges split a hash that very many documents have over several tasks.
    shared = (
        known.mapInArrow(_fingerprints, pair)
        .repartitionByRange(parts, "hash", "doc_id")
        .sortWithinPartitions("hash", "doc_id")
        .mapInArrow(_shared, pair)
    )
    fingerprints = staged(_by_document(shared, "fingerprints"), "shared-fingerprints")
    # All joins to the texts are on doc_id, so that Spark can use one shuffle of them for all.
    with_paths = texts.join(paths, "doc_id", "left")
    edges = with_paths.join(fingerprints, "doc_id", "left").mapInArrow(_doubtful_edges, pair)
    return with_paths.join(_by_document(_in_earlier(edges), "edges"), "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string"
    )
