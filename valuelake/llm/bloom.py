"""A blocked Bloom filter: all bits of a key lie in one block of 256 bits.

Keys are 64-bit hashes. The low 24 bits choose the block; the high 40 bits choose one bit
in each of its eight words. A filter answers "perhaps" for every key put in and for few
others. Its size is fixed beforehand, so it can be sent to every task at any input size;
with more keys than it is made for, it lets more through, and the exact join behind it
does more work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 8

#: 4 MB: 16 bits a key for two million keys.
BLOCKS = 1 << 17


def build(keys: DataFrame, column: str, blocks: int = BLOCKS) -> np.ndarray:
    """The filter of a column of hashes: ``blocks`` rows of eight 32-bit words.

    ``blocks`` is a power of two, 2**24 at most. Spark combines the keys of each block, so
    the driver gets one row a block at most. Null keys are left out.
    """
    key = F.col(column)
    words = [
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright({column}, {24 + 5 * i}) & 31 AS INT))")).alias(f"w{i}")
        for i in range(WORDS)
    ]
    rows = keys.where(key.isNotNull()).groupBy(key.bitwiseAND(blocks - 1).alias("block")).agg(*words).toPandas()
    bits = np.zeros((blocks, WORDS), np.uint32)
    bits[rows["block"].to_numpy(np.int64)] = rows.iloc[:, 1:].to_numpy(np.int64).astype(np.uint32)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may have been put in."""
    hashes = hashes.view(np.uint64)
    block = (hashes & np.uint64(len(bits) - 1)).astype(np.int64)
    found = np.ones(len(hashes), bool)
    for i in range(WORDS):
        bit = (hashes >> np.uint64(24 + 5 * i)).astype(np.uint32) & np.uint32(31)
        found &= (bits[block, i] >> bit) & np.uint32(1) == 1
    return found


def perhaps(spark: SparkSession, hashes: Column, bits: np.ndarray) -> Column:
    """Whether a 64-bit hash, which is not null, may have been put in."""
    sent = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def held(values: pa.Array) -> pa.Array:
        return pa.array(may_hold(sent.value, np.asarray(values)))

    return held(hashes)


def screened(df: DataFrame, hashes: Column, bits: np.ndarray) -> DataFrame:
    """Rows whose 64-bit hash, which is not null, may have been put in."""
    return df.where(perhaps(df.sparkSession, hashes, bits))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that are not among ``rejected`` (doc_id and text_key, the xxhash64 of the text).

    Only documents that the filter takes for rejected are joined; the others stay where
    they are. ``rejected`` is read twice: give a written table. Null ids are equal here.
    """
    hashes = F.xxhash64("doc_id")
    bits = build(rejected.select(hashes.alias("hash")), "hash")
    doubtful = perhaps(docs.sparkSession, hashes, bits)
    some = docs.where(doubtful).alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    same &= F.xxhash64("docs.text") == F.col("rejected.text_key")
    return docs.where(~doubtful).unionByName(some.join(rejected.alias("rejected"), same, "left_anti"))
