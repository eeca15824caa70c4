"""Fingerprints of texts that estimate how much of one text another contains.

A text's shingles are its runs of a few words. Its fingerprint keeps the hash of every shingle
that falls below a fixed fraction of all hashes. So the same shingles are kept in every text,
however long it is: a short text can be compared with a very long one, and the fingerprint of
several texts together is the union of theirs. A text none of whose hashes are that small
keeps its smallest.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a row that make up a shingle.
SHINGLE = 5

#: One in so many shingles is kept.
KEPT = 8

_THRESHOLD = -(2**63) + 2**64 // KEPT


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the sorted distinct hashes kept of the column ``text``.

    Words are runs of anything but ASCII white space. Fewer words than a shingle has are one
    shingle. A null text, or one without words, has an empty sketch.
    """
    words, shingles = f"_words_of_{name}", f"_shingles_of_{name}"
    spaced = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5))
    hashed = F.transform(F.split(spaced, " +"), lambda word: F.xxhash64(word))
    run = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))),
        lambda first, i: F.xxhash64(first, *(F.get(words, i + k) for k in range(1, SHINGLE))),
    )
    none = F.array().cast("array<bigint>")
    small = F.sort_array(F.array_distinct(F.filter(shingles, lambda h: h < _THRESHOLD)))
    sketch = F.when(spaced == "", none).otherwise(F.coalesce(F.nullif(small, none), F.array(F.array_min(shingles))))
    # Each step is read several times by the next, so Spark keeps them apart.
    return rows.withColumn(words, hashed).withColumn(shingles, run).withColumn(name, sketch).drop(words, shingles)


def merged(one: Column, other: Column) -> Column:
    """The sketch of two texts together, as a set of shingles."""
    both = F.sort_array(F.array_union(one, other))
    small = F.filter(both, lambda h: h < _THRESHOLD)
    return F.when(F.size(small) > 0, small).otherwise(F.slice(both, 1, 1))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of the shorter text's shingles that the longer one has too, from 0 to 1.

    Two empty sketches are alike; an empty one is unlike all others.
    """
    shared = F.size(F.array_intersect(one, other))
    fewer = F.least(F.size(one), F.size(other))
    return F.when(fewer > 0, shared / fewer).otherwise((F.size(one) == F.size(other)).cast("double"))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
