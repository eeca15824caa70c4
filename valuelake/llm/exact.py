"""Find documents with equal texts, in a published snapshot and in a batch that arrives.

The snapshot never changes, so each bucket of its text digests has a static binary fuse
filter. Digests of the batch are grouped among themselves and screened by the filters.
Only those that pass are joined to the snapshot's buckets, and there the texts themselves
are compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelake.llm import bloom, fuse
from valuelake.sources.staging import staged

#: Digests in a bucket, about: one task builds or reads the filter of one bucket at a time.
BUCKET = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, the SHA-256 ``digest`` of the normalised text, and a hash of the text as it is."""
    digest = F.unhex(F.sha2(normalized(F.col("text")), 256))
    return docs.select("doc_id", digest.alias("digest"), F.xxhash64("text").alias("text_key"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _screened(arriving: DataFrame, published: DataFrame, buckets: int) -> DataFrame:
    """Groups that arrive and whose digest is perhaps published."""
    hashed = F.xxhash64("digest")
    bucket = F.pmod(hashed, F.lit(buckets)).alias("bucket")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [fuse.build(rows["hash"].to_numpy())]})

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows[["digest"]][:0]
        return rows.loc[fuse.may_hold(filters["filter"].iloc[0], rows["hash"].to_numpy()), ["digest"]]

    filters = (
        published.select(bucket, hashed.alias("hash"))
        .groupBy("bucket")
        .applyInPandas(build, "bucket long, filter binary")
    )
    rows = arriving.select(bucket, hashed.alias("hash"), "digest")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(screen, "digest binary")


def _equal_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` (digest, keep_id, published_id) whose two texts are the same."""
    ids = F.explode(F.array("keep_id", "published_id")).alias("doc_id")
    wanted = pairs.select("digest", ids).distinct()
    bits = bloom.build(wanted.select(F.xxhash64("doc_id").alias("hash")), "hash")
    texts = (
        bloom.screened(docs, F.xxhash64("doc_id"), bits)
        .select("doc_id", normalized(F.col("text")).alias("text"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    same = F.min("text") == F.max("text")
    met = texts.join(wanted, (texts["digest"] == wanted["digest"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"]))
    return met.groupBy(wanted["digest"]).agg(same.alias("same")).where("same").select("digest")


def deduplicate(published: DataFrame, arriving: DataFrame) -> DataFrame:
    """One row per document of both: doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest doc_id stays. Rows without a doc_id form groups like any
    other and stay only where no row of the group has one. Other columns are ignored.
    """
    parts = [side.select("doc_id", "text") for side in (published, arriving)]
    rows = staged(
        text_digests(parts[0])
        .withColumn("new", F.lit(False))
        .unionByName(text_digests(parts[1]).withColumn("new", F.lit(True))),
        "digests",
    )
    old, new = _groups(rows.where(~F.col("new"))), _groups(rows.where("new"))
    known = old.select("digest", F.col("keep_id").alias("published_id"), F.col("group_size").alias("published_size"))
    candidates = _screened(new, old, rows.count() // BUCKET + 1)
    pairs = staged(candidates.join(new, "digest").join(known, "digest"), "perhaps-published")
    merged = pairs.join(_equal_texts(pairs, parts[0].unionByName(parts[1])), "digest").select(
        "digest",
        F.greatest("keep_id", "published_id").alias("joint_id"),
        (F.col("group_size") + F.col("published_size")).alias("joint_size"),
    )
    groups = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    keep_id = F.coalesce("joint_id", "keep_id")
    return rows.join(groups.join(merged, "digest", "left"), ["digest", "new"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("joint_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def deduplicate_table(docs: DataFrame) -> DataFrame:
    """``deduplicate`` for one table: the upper half of the range of ids arrives, the rest is published."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    arrives = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(True))
    return deduplicate(docs.where(~arrives), docs.where(arrives))
