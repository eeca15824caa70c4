"""Estimate how far the news feeds of tickers overlap, from a small summary of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.functions import clean_ticker

#: A summary keeps up to 2 ** SIZE hashes of links (128 KB). Estimates are then off by 0.8% of
#: the links in either feed, as a standard deviation; smaller feeds are counted exactly.
SIZE = 14


def feed_summaries(items: DataFrame) -> DataFrame:
    """One row per ticker: ``links``, a theta sketch of the distinct links in its feed.

    Summaries of later items can be merged into these.
    """
    feed = items.select(clean_ticker("ticker").alias("ticker"), "link").filter(F.col("ticker") != "")
    # A sketch leaves out empty strings, but not their hashes.
    return feed.groupBy("ticker").agg(F.theta_sketch_agg(F.xxhash64("link"), SIZE).alias("links"))


def related_tickers(items: DataFrame) -> DataFrame:
    """Pairs of tickers that an item names, as its own or a related one: ticker_a < ticker_b."""
    named = F.concat(F.array("ticker"), F.coalesce("relatedTickers", F.array().cast("array<string>")))
    known = F.filter(F.transform(named, clean_ticker), lambda t: t != "")
    names = items.select(F.array_sort(F.array_distinct(known)).alias("names")).filter(F.size("names") > 1).distinct()
    first = names.select("names", F.posexplode("names").alias("i", "ticker_a"))
    later = F.slice("names", F.col("i") + 2, F.size("names"))
    return first.select("ticker_a", F.explode(later).alias("ticker_b")).distinct()


def shared_audience(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Links in either feed and in both, estimated for the ``pairs`` whose tickers both have a summary."""
    for side in ("a", "b"):
        pairs = pairs.join(summaries.select(F.col("ticker").alias(f"ticker_{side}"), F.col("links").alias(side)),
                           f"ticker_{side}")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SIZE))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select("ticker_a", "ticker_b", either.alias("n_either_approx"),
                        F.least(both, either).alias("n_both_approx"))
