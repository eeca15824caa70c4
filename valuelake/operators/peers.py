"""The companies most like a company, by the places of its measures among all companies.

Places span a space of as many dimensions as there are measures. It is cut into cells, and each
place is compared with those in its own and the adjoining cells. Where these hold too few
companies within a cell's width, the search goes on with wider cells. So places in crowded
parts of the space see few others, and only remote ones look far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelake.operators.ranking import rank_within
from valuelake.sources.staging import staged

#: How much wider the cells are each time the search goes on.
WIDER = 3


def places(companies: DataFrame, measures: Sequence[str]) -> DataFrame:
    """cik and ``place``: for each measure, how many companies have a smaller value."""
    long = companies.unpivot(["cik"], list(measures), "measure", "value")
    ranked = rank_within(long, ["measure"], [F.col("value"), F.col("cik")])
    first = ranked.groupBy("measure", "value").agg((F.min("rank") - 1).cast("long").alias("smaller"))
    found = long.join(first, ["measure", "value"])
    each = [F.max(F.when(F.col("measure") == m, F.col("smaller"))).alias(m) for m in measures]
    return found.groupBy("cik").agg(*each).select("cik", F.array(*measures).alias("place"))


def _cells(spots: DataFrame, width: int, dimensions: int, around: bool) -> DataFrame:
    """``spots`` with the cell of their place, or once for each cell ``around`` it."""
    cell = F.transform("place", lambda x: F.floor(x / width))
    if not around:
        return spots.withColumn("cell", cell)
    out = spots.withColumn("cell", F.array().cast("array<bigint>"))
    for i in range(dimensions):
        steps = F.explode(F.array(*[F.lit(step).cast("long") for step in (-1, 0, 1)])).alias("step")
        out = out.select("*", steps).withColumn(
            "cell", F.concat("cell", F.array(F.floor(F.col("place")[i] / width) + F.col("step")))).drop("step")
    return out


def closest_peers(companies: DataFrame, measures: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` nearest other companies of each company: cik, rank, peer_cik, distance.

    Distance is Euclidean over the places of ``measures``; ties go to the smaller cik.
    """
    placed = staged(places(companies, measures), "places")
    # Of companies with the same place, one more than asked for can be anyone's peers.
    order = Window.partitionBy("place").orderBy("cik")
    spots = (placed.withColumn("i", F.row_number().over(order)).filter(F.col("i") <= n + 1)
             .groupBy("place").agg(F.collect_list("cik").alias("ciks")))
    spots = staged(spots, "spots")
    total = placed.count()
    left, found, width = spots.select("place"), None, max(1, round(total ** (1 / 3)))
    while True:
        there = _cells(spots.withColumnRenamed("place", "other").withColumn("place", F.col("other")),
                       width, len(measures), around=False).select("cell", "other", "ciks")
        squares = F.zip_with("place", "other", lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squares, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
        near = _cells(left, width, len(measures), around=True).join(there, "cell").select(
            "place", distance.alias("square"), F.explode("ciks").alias("peer_cik"))
        nearest = Window.partitionBy("place").orderBy("square", "peer_cik")
        lists = (near.withColumn("i", F.row_number().over(nearest)).filter(F.col("i") <= n + 1)
                 .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("square", "peer_cik"))).alias("near")))
        lists = staged(lists, "near-places")
        # Whatever lies outside the cells is farther away than their width.
        settled = (F.size("near") > n) & (F.element_at("near", -1)["square"] <= width * width) | F.lit(width >= total)
        done = lists.filter(settled)
        found = done if found is None else found.unionByName(done)
        left = lists.filter(~settled).select("place")
        if width >= total or left.isEmpty():
            break
        width *= WIDER
    peers = F.slice(F.filter("near", lambda peer: peer["peer_cik"] != F.col("cik")), 1, n)
    return (placed.join(found, "place").select("cik", F.posexplode(peers).alias("i", "peer"))
            .select("cik", (F.col("i") + 1).alias("rank"), "peer.peer_cik", F.sqrt("peer.square").alias("distance")))
