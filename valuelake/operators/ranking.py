"""Rank rows within a key without sending a whole key to one task.

``row_number().over(Window.partitionBy(key))`` sorts each key inside a single
task, so one hot key (a ticker drawing a third of all posts) becomes one
straggler. ``rank_within`` instead sorts globally with range partitioning, which
splits a hot key across partitions, and then adds to each row the number of rows
of its key held by earlier partitions:

1. range-partition and sort by (key, order), then checkpoint, so the partition
   contents are fixed for both reads below;
2. per (partition, key): the first row id and the row count (small: at most one
   row per key per partition);
3. a running sum of those counts over partitions, per key (each key has as many
   rows here as partitions it spans);
4. rank = rows of the key in earlier partitions + position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelake.session import shared_dir


def rank_within(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``rank_col``: 1 + rows of the same key ordered before it.

    ``order`` must make the order total within a key for the rank to be unique.
    The checkpoint goes to the session's shared checkpoint folder.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k) for k in key]
    ordered = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    fixed = ordered.checkpoint(eager=True)
    with_id = (fixed.withColumn("_pid", F.spark_partition_id())
               .withColumn("_rid", F.monotonically_increasing_id()))
    stats = with_id.groupBy("_pid", *key).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = with_id.join(stats.drop("_n"), ["_pid", *key])
    rank = (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("int")
    return out.withColumn(rank_col, rank).drop("_pid", "_rid", "_first", "_before")
