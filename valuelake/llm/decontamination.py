"""Find benchmark passages in training documents by winnowed fingerprints.

From every run of words, the k-word hashes that are smallest within some window of w of
them are kept. Two texts that share w + k - 1 words in a row therefore keep the same hash
inside that span, wherever it lies. Such a hash in a document and in a benchmark item is
extended to both sides, word by word; a common run as long as the window sought is a hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelake.llm import bloom
from valuelake.sources.staging import staged
from valuelake.llm.words import ALPHANUMERIC, grams, slices, sliding, split, whole

#: Words in a row that count as contamination.
SPAN = 10

#: Words in a fingerprint.
GRAM = 5

_MARKS = "array<struct<span int, hash long, at int, gram string, before array<string>, after array<string>>>"


def winnowed(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Indexes of hashes that are the smallest in some window of ``window`` hashes.

    ``starts`` lists where windows start that lie within one text. Ties are all kept, so
    the choice depends on the window's content alone.
    """
    if window == 1 or not len(starts):
        return starts
    least = np.zeros(len(hashes) + window - 1, np.uint64)
    least[starts + window - 1] = sliding(np.minimum, hashes, window)[starts]
    return np.flatnonzero(sliding(np.maximum, least, window) == hashes)


def _marked(texts: DataFrame, key: str, spans: list[int], bits=None) -> DataFrame:
    """key, text_key, n_words and fingerprints (``marks``) with the words around them, for each text.

    ``bits`` is a broadcast Bloom filter: fingerprints that it does not hold are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            words = split(part["text"], ALPHANUMERIC, lower=True)
            hashes, first = words.hashes(), words.first
            marks: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for span in spans:
                gram = min(GRAM, span) if span == SPAN else span
                found = grams(hashes, gram)
                at = winnowed(found, whole(first, span), span - gram + 1)
                if bits is not None:
                    at = at[bloom.may_hold(bits.value, found[at])]
                rows = np.searchsorted(first, at, "right") - 1
                for i, row, value in zip(at.tolist(), rows.tolist(), found[at].view(np.int64).tolist(), strict=True):
                    low, high = max(int(first[row]), i - span + gram), min(int(first[row + 1]), i + span)
                    around = words.text(low, high).split(" ")
                    marks[row].append(
                        {
                            "span": span,
                            "hash": value,
                            "at": i - int(first[row]),
                            "gram": " ".join(around[i - low : i - low + gram]),
                            "before": around[: i - low][::-1],
                            "after": around[i - low + gram :],
                        }
                    )
            n_words = pa.array(np.diff(first), pa.int64())
            yield pa.record_batch([part[key], part["text_key"], n_words, pa.array(marks, pa.list_(mark))], names)

    mark = pa.struct(
        [
            ("span", pa.int32()),
            ("hash", pa.int64()),
            ("at", pa.int32()),
            ("gram", pa.string()),
            ("before", pa.list_(pa.string())),
            ("after", pa.list_(pa.string())),
        ]
    )
    names = ["key", "text_key", "n_words", "marks"]
    plain = texts.select(F.col(key).cast("long").alias(key), "text", F.xxhash64("text").alias("text_key"))
    return plain.mapInArrow(read, f"key long, text_key long, n_words long, marks {_MARKS}")


def _shared(a: str, b: str) -> Column:
    """How many words two lists have in common at their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1


def _item_lengths(items: DataFrame) -> list[int]:
    """Word counts of the items that are shorter than a span: SPAN - 1 values at most."""
    rows = _marked(items, "item_id", []).where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct()
    return sorted(row["n_words"] for row in rows.collect())


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents (row, doc_id, text_key, n_words) and passages (row, item_id, start, end).

    A passage is a run of words, from ``start`` to before ``end``, that stands in the
    document and in the item: SPAN words or more, or the whole of a shorter item.
    """
    items = items.where(F.col("item_id").isNotNull())
    short = _item_lengths(items)
    marked = _marked(items, "item_id", [SPAN]).select(F.col("key").alias("item_id"), F.inline("marks"))
    for n in short:  # only items of exactly n words are looked for whole
        whole_items = _marked(items, "item_id", [n]).where(F.col("n_words") == n)
        marked = marked.unionByName(whole_items.select(F.col("key").alias("item_id"), F.inline("marks")))
    sought = staged(marked.drop("at").distinct(), "benchmark-marks")
    bits = docs.sparkSession.sparkContext.broadcast(bloom.build(sought, "hash"))

    # A written row keeps its number, which tells apart rows with a null or repeated doc_id.
    read = staged(
        _marked(docs, "doc_id", [SPAN, *short], bits).withColumn("row", F.monotonically_increasing_id()),
        "document-marks",
    )
    theirs = sought.select("item_id", "span", "hash", "gram", F.col("before").alias("b"), F.col("after").alias("a"))
    left, right = _shared("before", "b"), _shared("after", "a")
    gram = F.when(F.col("span") == SPAN, GRAM).otherwise(F.col("span"))
    passages = (
        read.select("row", F.inline("marks"))
        .join(theirs, ["hash", "span", "gram"])
        .select("row", "item_id", "span", (F.col("at") - left).alias("start"), (F.col("at") + gram + right).alias("end"))
        .where(F.col("end") - F.col("start") >= F.col("span"))
        .drop("span")
        .distinct()
    )
    return read.select("row", F.col("key").alias("doc_id"), "text_key", "n_words"), passages


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, text_key.

    ``n_hit`` counts words inside any shared passage. ``items_sha256`` is of the ids of the
    items found, sorted as strings and joined by commas. A null text has no words, and an
    empty or null item no passages; items without an id are ignored; texts of an item_id
    listed twice both count. Other columns are ignored.
    """
    rows, passages = find_benchmark_passages(docs, items)
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = (
        passages.withColumn("new", F.greatest(F.lit(0), F.col("end") - reached))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), ids.alias("ids"))
    )
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("ids", F.array().cast("array<string>"))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "text_key",
    )
