"""Connected components of a graph, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.sources.staging import staged


def _followed(hung: DataFrame) -> DataFrame:
    """(node, low) with ``low`` followed to the end of its chain, twice as far each time.

    Only the distinct ends are looked up, so a node that very many hang on is one row there.
    """
    while True:
        ends = hung.select("low").distinct().join(hung.selectExpr("node AS low", "low AS next"), "low")
        ends = staged(ends, "ends")
        if ends.isEmpty():
            return hung
        hung = staged(hung.join(ends, "low", "left").select("node", F.coalesce("next", "low").alias("low")), "hung")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has two columns of one type that can be ordered. In each pass, every node hangs on its smallest
    neighbour if that is smaller, and edges then join the ends of these chains. Edges inside
    a finished component vanish. Each pass leaves half of the nodes at most.
    """
    a, b = edges.columns
    left = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    left, roots = staged(left, "edges"), None
    while True:
        hung = _followed(staged(left.groupBy("node").agg(F.min("low").alias("low")), "hung"))
        if roots is None:
            roots = hung
        else:
            # Nodes hang on ends of the pass before, which hang on these now.
            moved = roots.join(hung.selectExpr("node AS low", "low AS next"), "low", "left")
            roots = moved.select("node", F.coalesce("next", "low").alias("low")).unionByName(hung)
            roots = staged(roots, "roots")
        for column in ("node", "low"):
            ends = hung.selectExpr(f"node AS {column}", "low AS next")
            left = left.join(ends, column, "left").withColumn(column, F.coalesce("next", column)).drop("next")
        left = left.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
        left = staged(left.where("node > low").distinct(), "edges")
        if left.isEmpty():
            return roots.withColumnRenamed("low", "root")
