"""Pack documents into token sequences of a fixed length, cutting only longer ones.

How many pieces there are of each length says all that packing needs, and that table has
at most ``capacity`` rows at any corpus size. The plan is made on it: pieces above a third
of the capacity fit twice into a sequence at most, so the longest is matched with the
longest that fits beside it; smaller pieces then go, longest first, into the smallest gap
that takes them. The plan speaks of runs of equal pieces ("the next 5,000 of length 700"),
and every piece finds its own place by its number among those of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valuelake.llm.numbering import row_numbers
from valuelake.sources.staging import staged

CAPACITY = 2048

#: Ends every document.
END_ID = 0

#: Buckets in which pieces of one length are numbered.
BUCKETS = 256

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the byte strings and of the added tokens in a byte-level BPE vocabulary file (``tokenizer.json``).

    The file writes printable Latin-1 bytes as themselves and the others, in order, as the
    characters from U+0100. Added tokens, such as ``<|endoftext|>``, are written as they are.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocab = content["model"]["vocab"]
    return {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in added}, added


class Encoder:
    """Token ids of texts, as the tokenizers library gives them for the ``tokenizer.json`` in ``file``.

    tiktoken is several times as fast, but its pattern search gives up on about a million
    white-space characters in a row. The tokenizers library reads such texts itself.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int], file: str):
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._file = file
        self._slow: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._slow = self._slow or Tokenizer.from_str(self._file)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of documents: doc_id, piece, start, length, ids_crc32 and, if wanted, ``ids``.

    A document's ids end with ``END_ID``; a null text has that one only. Of a document
    longer than ``capacity``, the first piece takes what the full ones leave.
    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that the driver reads.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast((*read_ranks(tokenizer), f.read()))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    part = ids[a:b]
                    rows.append((doc_id, i, a, b - a, zlib.crc32(part.tobytes()), *([part.astype("i4")] * with_ids)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [()] * (5 + with_ids)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


@dataclass(frozen=True)
class Run:
    """Pieces of one length, from the ``first``-th on: ``each`` in every sequence from ``sequence``, at ``offset``."""

    length: int
    first: int
    sequence: int
    offset: int
    each: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.placed = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.runs: list[Run] = []
        self.gaps: list[tuple[int, int, int]] = []  # gap, first sequence, how many sequences

    def put(self, length: int, sequence: int, n: int, offset: int, each: int = 1) -> None:
        self.runs.append(Run(length, self.placed[length], sequence, offset, each))
        self.placed[length] += n * each
        self.left[length] -= n * each

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def match_large(self) -> None:
        large = sorted(x for x in self.left if x > self.capacity // 3)
        while large:
            length = large[-1]
            if not self.left[length]:
                large.pop()
                continue
            fits = bisect_left(large, self.capacity - length + 1) - 1
            while fits >= 0 and self.left[large[fits]] < 1 + (large[fits] == length):
                fits -= 1
            other = large[fits] if fits >= 0 else None
            if other is None:
                n = self.left[length]
            elif other == length:
                n = self.left[length] // 2
            else:
                n = min(self.left[length], self.left[other])
            at = self.open(n)
            self.put(length, at, n, 0)
            if other is not None:
                self.put(other, at, n, length)
            insort(self.gaps, (self.capacity - length - (other or 0), at, n))

    def fill_gaps(self) -> None:
        for length in sorted((x for x in self.left if x <= self.capacity // 3), reverse=True):
            while n := self.left[length]:
                i = bisect_left(self.gaps, (length, -1, -1))
                if i == len(self.gaps):
                    many = -(-n // (self.capacity // length))
                    self.gaps.append((self.capacity, self.open(many), many))
                gap, at, many = self.gaps.pop(i)
                each = min(gap // length, n)
                full = min(many, n // each)
                self.put(length, at, full, self.capacity - gap, each)
                insort(self.gaps, (gap - each * length, at, full))
                if many > full:
                    insort(self.gaps, (gap, at + full, many - full))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, by length and number."""
    plan = _Plan(counts, capacity)
    plan.match_large()
    plan.fill_gaps()
    return sorted(plan.runs, key=lambda run: (run.length, run.first))


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``key`` tells pieces apart. ``pieces`` is read more than once: give a written table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(counts, capacity)
    table = np.array([(r.length, r.first, r.sequence, r.offset, r.each) for r in runs] or np.zeros((0, 5)), np.int64)
    # Runs: some tens for each length at most.
    plan = pieces.sparkSession.sparkContext.broadcast((table, (table[:, 0] << 48) + table[:, 1]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table, starts = plan.value
        length, number = length.to_numpy("int64"), number.to_numpy("int64")
        _, first, sequence, offset, each = table[np.searchsorted(starts, (length << 48) + number, "right") - 1].T
        return pd.DataFrame(
            {"sequence_id": sequence + (number - first) // each, "offset": offset + (number - first) % each * length}
        )

    numbered = row_numbers(pieces, key, BUCKETS, ["length"])
    return numbered.withColumn("place", place("length", "row_number")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack them into as few sequences as the plan finds.

    One row per piece: those of ``token_pieces``, sequence_id and offset. Documents with a
    null or repeated doc_id are packed like any other; other columns are ignored.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity, with_ids), "token-pieces")
    return pack(pieces, ["doc_id", "piece", "start", "ids_crc32"], capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: sequence_id and ``ids``, from pieces packed with ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(pieces.getField("ids")).alias("ids"))
