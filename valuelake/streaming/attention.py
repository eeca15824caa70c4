"""Hourly counts of news and forum posts per ticker, kept current while feed files land.

An item counts for the hour in which it appeared if it was fetched soon enough after that;
rows fetched later are kept in a table of their own. Whether a row is late follows from its
own times, not from what else has arrived, so the counts don't depend on the order in which
files land. A batch stores its items, then counts anew only the hours that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.functions import clean_ticker
from valuelake.operators.posts import tokens
from valuelake.sources.batches import BatchTable
from valuelake.streaming.runner import file_stream, run_available

#: Hours after its appearance within which an item has to be fetched.
IN_TIME = 48

_HOUR = 3_600_000_000

ITEMS = schemas.struct(("ticker", schemas.S), ("hour", schemas.TS), ("source", schemas.S), ("item", schemas.S))
COUNTS = schemas.struct(("ticker", schemas.S), ("hour", schemas.TS), ("n_links", schemas.L), ("n_posts", schemas.L))


def _items(spark: SparkSession, root: str, name: str) -> BatchTable:
    return BatchTable(spark, f"{root}/{name}", ITEMS, ITEMS.fieldNames(), [], progress=root)


def late_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that a row came too late for. Another row may have brought them in time."""
    return _items(spark, root, "late").rows().distinct()


def hourly_counts(spark: SparkSession, root: str) -> BatchTable:
    """Counts per ticker and hour. They only grow, so the greatest are the latest."""
    return BatchTable(spark, f"{root}/hourly", COUNTS, ["ticker", "hour"], ["n_links", "n_posts"], progress=root)


def _appearances(rows: DataFrame, source: str, item: str, tickers: Column, appeared: Column) -> DataFrame:
    """Feed rows of one shape: source, item, tickers, hour and late. Times are in microseconds."""
    late = F.unix_micros("fetched_at") - appeared > IN_TIME * _HOUR
    return rows.select(F.lit(source).alias("source"), F.col(item).alias("item"), tickers.alias("tickers"),
                       F.timestamp_micros(appeared - F.pmod(appeared, F.lit(_HOUR))).alias("hour"), late.alias("late"))


def ingest_attention(spark: SparkSession, items_landing: str, posts_landing: str, tracked: DataFrame,
                     root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count landed news rows and posts per tracked ticker and UTC hour; returns the counts.

    A post counts for every ticker that its title or text mentions. Items, late rows, counts and
    the load's progress are kept under ``root``.
    """
    news = file_stream(spark, items_landing, schemas.NEWS_ITEMS, max_files_per_trigger=max_files_per_trigger)
    posts = file_stream(spark, posts_landing, schemas.FORUM_POSTS, max_files_per_trigger=max_files_per_trigger)
    published = F.try_multiply(F.col("providerPublishTime"), F.lit(1_000_000))
    stream = _appearances(news, "link", "link", F.array(clean_ticker("ticker")), published).unionByName(
        _appearances(posts, "post", "id", tokens("title", "selftext"), F.unix_micros("created")))
    stored, late, hourly = _items(spark, root, "items"), _items(spark, root, "late"), hourly_counts(spark, root)

    def load_batch(batch: DataFrame, number: int) -> None:
        each = batch.filter(F.col("hour").isNotNull()).withColumn("ticker", F.explode("tickers"))
        found = each.join(tracked.select("ticker"), "ticker", "left_semi").select(*ITEMS.fieldNames(), "late").distinct()
        found = found.persist()
        try:
            late.write(found.filter("late"), number)
            fresh = found.filter("NOT late").drop("late")
            stored.write(fresh, number)
            first, last = fresh.agg(F.min("hour"), F.max("hour")).first()
            if first is None:
                return
            # Only files with hours of this batch are read again.
            near = stored.rows(but_batch=number).filter(F.col("hour").between(first, last))
            known = near.join(fresh.select("ticker", "hour"), ["ticker", "hour"], "left_semi").unionByName(fresh).distinct()
            hourly.write(known.groupBy("ticker", "hour").agg(
                F.count_if(F.col("source") == "link").alias("n_links"),
                F.count_if(F.col("source") == "post").alias("n_posts")), number)
        finally:
            found.unpersist()

    run_available(stream, load_batch, f"{root}/progress")
    return hourly.resolved()
