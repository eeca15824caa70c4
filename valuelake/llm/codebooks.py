"""Compress vectors to short codes, with codebooks fitted by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. All arithmetic is on whole numbers, so results are
the same on every cluster, whatever the partitioning.

The parts that last had the same entry form a ball around it, whose radius is the distance of
its farthest part. Only entries that are at most twice the radius away are its neighbours.
Parts in the ball's stable core lie nearer to the entry than half the way to its first
neighbour and need no comparison; the others lie in rings, and each ring is compared with the
neighbours that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.sources.staging import staged

#: Steps that a component is rounded down to, for each unit.
SCALE = 4096

#: Components from this size on are left out, as non-finite ones are: their squares may overflow.
LARGEST = 16384

#: Labels whose totals are sent to every task; more are joined by a shuffle.
FEW_LABELS = 1_000_000


@dataclass
class Codebooks:
    """``entries[part, entry]`` holds the components of one entry."""

    entries: np.ndarray

    def digest(self) -> str:
        """A SHA-256 of all components as decimal numbers, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as [part, vector, component]."""
        parts, _, width = self.entries.shape
        rows = np.asarray(vectors.flatten(), np.int64).reshape(-1, parts, width)
        return np.ascontiguousarray(rows.transpose(1, 0, 2))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(-1)


def nearest(parts: np.ndarray, entries: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (of equally near ones the first) and its squared distance.

    ``last`` names any entry for each part. The result doesn't depend on it, but the nearer
    it is, the less there is to compare.
    """
    gaps = _distances(entries[:, None], entries)
    own = _distances(parts, entries[last])
    found, distance = last.copy(), own.copy()
    for entry in np.unique(last):
        ball = np.flatnonzero(last == entry)
        others = np.argsort(gaps[entry], kind="stable")
        others = others[others != entry]
        # Squared: an entry more than twice as far from this one as the part is can't be nearer.
        neighbours = others[gaps[entry, others] <= 4 * own[ball].max()]
        ring = np.searchsorted(gaps[entry, neighbours], 4 * own[ball], "right")
        for i, other in enumerate(neighbours):
            ball, ring = ball[ring > i], ring[ring > i]
            there = _distances(parts[ball], entries[other])
            here = distance[ball]
            nearer = (there < here) | ((there == here) & (other < found[ball]))
            found[ball[nearer]], distance[ball[nearer]] = other, there[nearer]
    return found, distance


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, their entries and squared distances; ``code`` holds the entries to start from."""
    parts = books.cut(batch["vector"])
    last = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, len(parts)).T
    each = zip(parts, books.entries, last.astype(np.int64), strict=True)
    pairs = [nearest(part, entries, start) for part, entries, start in each]
    return parts, np.array([found for found, _ in pairs]), np.array([distance for _, distance in pairs])


def _next(points: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to the given ones."""
    count, size, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each entry: the sum of each component, then the number of parts.
        sums = np.zeros((count, size, width + 1), np.int64)
        for batch in batches:
            parts, found, _ = _assigned(batch, books)
            for total, part, entry in zip(sums, parts, found, strict=True):
                np.add.at(total[:, :width], entry, part)
                total[:, width] += np.bincount(entry, minlength=size)
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    # One row for each place, however many vectors there are.
    rows = points.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(count * size * (width + 1), np.int64)
    totals[[row["place"] for row in rows]] = [row["total"] for row in rows]
    totals = totals.reshape(count, size, width + 1)
    used = totals[..., width:]
    return Codebooks(np.where(used > 0, totals[..., :width] // np.maximum(used, 1), books.entries))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks] | None:
    """Codes of all vectors, and the codebooks; None where there is no vector to learn from.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. The codes have vec_id,
    label, code (an entry number of one byte for each part) and error (the squared distance to
    the entries, in steps of 1 / SCALE). Codebooks start from the vectors with the smallest ids.

    Vectors are left out if they are null, hold null, non-finite or very large components, or
    differ in length from the one with the smallest id. Repeated rows count as often as they
    occur. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", "label", whole.alias("vector"))
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(1).collect()
    if not first:
        return None
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = [row["vector"] for row in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    books = Codebooks(np.array(start, np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2))

    def assigned(rows: DataFrame, books: Codebooks, keep: list[str]) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, found, distance = _assigned(batch, books)
                code = pa.array([row.tobytes() for row in found.T.astype(np.uint8)], pa.binary())
                columns = [*(batch[name] for name in keep), code, pa.array(distance.sum(0))]
                yield pa.record_batch(columns, [*keep, "code", "error"])

        kept = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep]
        return rows.mapInArrow(assign, ", ".join([*kept, "code binary", "error long"]))

    # The first codes are written: every later search starts from them.
    begin = rows.withColumn("code", F.lit(bytes(parts)))
    points = staged(assigned(begin, books, ["vec_id", "label", "vector"]), "vectors")
    for _ in range(rounds):
        books = _next(points, books)
    return assigned(points, books, ["vec_id", "label"]), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add label_error, the sum of ``error`` over all rows with the same label; nulls are one label."""
    codes = staged(codes, "codes")
    totals = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= FEW_LABELS:
        totals = F.broadcast(totals)
    same = codes["label"].eqNullSafe(totals["label"])
    return codes.join(totals, same, "left").select(codes["*"], "label_error")
