"""Deal documents into shards by a pseudo-random permutation of their global row numbers.

Every row has a number from 0 to N - 1: documents are numbered bucket by bucket, where
a bucket is a hash of ``doc_id``, and by ``doc_id`` within it. A keyed permutation
moves number r to place p; the document goes to shard ``p % shards``, slot
``p // shards``. Shard sizes therefore differ by one row at most, slots have no gaps,
and anyone who knows N, the seed and a row number can compute its shard and slot.

The permutation is a Feistel network over pairs (x, y) with x < a and y < b, where
a * b is N or slightly more. Results beyond N - 1 are permuted again until they fall
below N ("cycle walking"), which keeps the mapping one-to-one.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelake.llm.numbering import row_numbers

#: Buckets for numbering. A bucket is sorted by one task, so this bounds a task's share.
BUCKETS = 1 << 14

#: Feistel rounds; an even number leaves both halves on their own side.
ROUNDS = 6

#: Further steps of a cycle walk. A step leaves the range with a chance of about
#: 1 / sqrt(N), and at most sqrt(N) + 1 values lie outside.
WALK = 24


def permuted(number: Column, n: int, seed: int) -> Column:
    """Where a keyed permutation of 0 .. n - 1 puts ``number``."""
    if n < 2:
        return number
    a = isqrt(n - 1) + 1
    b = -(-n // a)
    rounds = F.array(
        *(
            F.struct(F.lit(seed * ROUNDS + i).alias("key"), F.lit((a, b)[i % 2]).cast("long").alias("size"))
            for i in range(ROUNDS)
        )
    )

    def step(halves: Column, one: Column) -> Column:
        moved = F.pmod(halves["x"] + F.pmod(F.xxhash64(halves["y"], one["key"]), one["size"]), one["size"])
        return F.struct(halves["y"].alias("x"), moved.alias("y"))

    def network(value: Column) -> Column:
        start = F.struct((value % a).alias("x"), F.floor(value / a).cast("long").alias("y"))
        return F.aggregate(rounds, start, step, lambda halves: halves["x"] + halves["y"] * a)

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        network(number),
        lambda value, _: F.when(value < n, value).otherwise(network(value)),
    )
    failed = F.raise_error(F.lit("cycle walk too long: choose another seed")).cast("long")
    return F.when(walked < n, walked).otherwise(failed)


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8. Row counts of shards differ by one at most
    (law ``rows``), so ``grown_shard``, which belongs to another law, is null. A null or
    empty text has size 8; documents with a null or repeated ``doc_id`` are dealt like any
    other; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    n = docs.count()
    place = permuted(F.col("row_number"), n, seed)
    return row_numbers(rows, ["doc_id", "text_crc32", "size"], BUCKETS).withColumn("place", place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
