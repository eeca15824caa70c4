"""Daily news and forum attention of tickers, rated against the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelake.functions import clean_ticker, epoch_to_utc_date, utc_date
from valuelake.operators.posts import latest_fetch, mentions

#: Days that a day is compared with.
BEFORE = 28


def attention_items(items: DataFrame, headlines: DataFrame, posts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Distinct links of both feeds and posts that mention the ticker: ticker, day, item, source."""
    links = (items.select(clean_ticker("ticker").alias("ticker"),
                          epoch_to_utc_date("providerPublishTime").alias("day"), F.col("link").alias("item"))
             .unionByName(headlines.select(clean_ticker("ticker").alias("ticker"), F.to_date("Date").alias("day"),
                                           F.col("Link").alias("item")))
             .join(tickers, "ticker", "left_semi").withColumn("source", F.lit("link")))
    mentioned = (mentions(latest_fetch(posts, ["title", "selftext", "created"]), tickers)
                 .select("ticker", utc_date("created").alias("day"), F.col("id").alias("item"),
                         F.lit("post").alias("source")))
    known = links.unionByName(mentioned).filter(F.col("item").isNotNull() & F.col("day").isNotNull())
    return known.distinct()


def daily_attention(items: DataFrame, headlines: DataFrame, posts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Number of links and posts per ticker and day."""
    found = attention_items(items, headlines, posts, tickers)
    return found.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("attention"))


#: Days in a bucket by which filings meet the links and posts before them.
BUCKET = 32


def attention_before_filing(items: DataFrame, filings: DataFrame) -> DataFrame:
    """Links and posts between the end of a filing's period and its filing, neither day included.

    ``items`` are those of ``attention_items``; ``filings`` has one row per filing and ticker
    of its company. An item counts once per filing, under however many tickers and days.
    """
    begin, end = F.date_add("period_of_report", 1), F.date_sub("filed", 1)
    spans = filings.filter(begin <= end).withColumn("bucket", F.explode(F.sequence(
        F.floor(F.unix_date(begin) / BUCKET), F.floor(F.unix_date(end) / BUCKET))))
    dated = items.withColumn("bucket", F.floor(F.unix_date("day") / BUCKET))
    filing = ["accession", "cik", "form", "period_of_report", "filed"]
    inside = (F.col("day") > F.col("period_of_report")) & (F.col("day") < F.col("filed"))
    found = spans.join(dated, ["ticker", "bucket"]).filter(inside).select(*filing, "source", "item").distinct()
    return found.groupBy(*filing).agg(
        F.count_if(F.col("source") == "link").alias("n_links"), F.count_if(F.col("source") == "post").alias("n_posts")
    ).withColumn("n_days", F.datediff("filed", "period_of_report") - 1)


def attention_bursts(mentioned: DataFrame, pause_hours: int = 6) -> DataFrame:
    """Spells of posts on a ticker in which no two neighbours are more than ``pause_hours`` apart.

    ``mentioned`` has ticker, created and score. Posts of one stretch of ``pause_hours``
    always belong together, so they are added up first, and a much discussed ticker is a few
    rows a day from there on.
    """
    pause = pause_hours * 3_600_000_000
    at = F.unix_micros("created")
    stretches = mentioned.groupBy("ticker", F.floor(at / pause).alias("stretch")).agg(
        F.min("created").alias("started"), F.max("created").alias("ended"),
        F.count(F.lit(1)).alias("n_posts"), F.sum("score").alias("total_upvotes"))
    order = Window.partitionBy("ticker").orderBy("stretch")
    gap = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    begins = F.coalesce((gap > pause).cast("int"), F.lit(1))
    spells = stretches.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(order))
    return spells.groupBy("ticker", "spell").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("n_posts").alias("n_posts"), F.sum("total_upvotes").alias("total_upvotes")).drop("spell")


def unusual_attention(attention: DataFrame, before: int = BEFORE) -> DataFrame:
    """Each day's attention against the mean and spread of the ``before`` days ahead of it.

    Days without attention count as 0. ``surprise`` is the distance from the mean in
    spreads, null where all those days are alike. The first ``before`` days of the input
    have too little ahead of them and are only compared with.
    """
    day = F.unix_date("day")
    ahead = Window.partitionBy("ticker").orderBy(day).rangeBetween(-before, -1)
    total = F.coalesce(F.sum("attention").over(ahead), F.lit(0))
    squares = F.coalesce(F.sum(F.col("attention") * F.col("attention")).over(ahead), F.lit(0))
    # In whole numbers, so that equal counts give exactly no spread.
    spread = F.sqrt(before * squares - total * total) / before
    first = attention.agg(F.min("day").alias("first"))
    return (attention.select("ticker", "day", "attention", (total / before).alias("usual"), spread.alias("spread"))
            .join(F.broadcast(first), F.col("day") >= F.date_add("first", before))
            .select("ticker", "day", "attention", "usual", "spread",
                    F.try_divide(F.col("attention") - F.col("usual"), F.col("spread")).alias("surprise")))
