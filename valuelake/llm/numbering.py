"""Gapless row numbers without sorting a table, or a large group, in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_numbers(df: DataFrame, key: list[str], buckets: int, group: list[str] | None = None) -> DataFrame:
    """Add ``row_number``, from 0 without gaps in each ``group`` (default: the whole table).

    Rows are numbered bucket by bucket, where a bucket is a hash of ``key``,
    and by ``key`` within it, so numbers do not depend on partitioning. Rows that
    agree on ``key`` are alike to this function and take their numbers in any order.

    The start of each bucket is broadcast: a row for each group and bucket at most. Give
    few groups, whose number does not grow with the data.
    """
    group = group or []
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*group, "_bucket")
        .count()
        .select(*group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*group, "_bucket").orderBy(*key)
    return (
        keyed.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(starts), [*group, "_bucket"])
        .withColumn("row_number", F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_before")
    )
