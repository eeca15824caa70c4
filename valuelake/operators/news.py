"""Cleaning and combining the two news feeds, and attaching article bodies.

Keys are (ticker, link): a hot ticker spreads over many links, and every
deduplication is an aggregate with map-side combining rather than a window over
the ticker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.functions import clean_ticker, epoch_to_utc_date, stable_id, week_start

NEWS_COLUMNS = schemas.NEWS.fieldNames()
LINK_PREFIX = "https://finance.newswire.example/news/"


def clean_news_items(raw: DataFrame, require_thumbnail: bool = True) -> DataFrame:
    """Feed items with a thumbnail, ticker cleaned, publish time as a UTC date.

    Repeated and refetched rows stay; ``type``, ``relatedTickers``, ``thumbnail``
    and ``fetched_at`` are dropped (missing values there are not errors).
    """
    items = raw.filter(F.col("thumbnail").isNotNull()) if require_thumbnail else raw
    return items.select(
        "uuid", "title", "publisher", "link",
        epoch_to_utc_date("providerPublishTime").alias("providerPublishTime"),
        clean_ticker("ticker").alias("ticker"))


def clean_headlines(raw: DataFrame, as_of: _dt.date, back_days: int = 7,
                    link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Recent headlines with usable article links, one per (ticker, link), stable ids.

    Keeps headlines dated on or after ``as_of - back_days`` (no upper bound) whose
    link starts with ``link_prefix``; per (ticker, link) the smallest ``seq`` wins.
    """
    since = F.date_sub(F.lit(as_of), back_days)
    h = (raw.filter((F.to_date("Date") >= since) & F.col("Link").startswith(link_prefix))
         .withColumn("ticker", clean_ticker("ticker")))
    first = (h.groupBy("ticker", "Link")
             .agg(F.min_by(F.struct("Title", "Date"), "seq").alias("h")))
    return first.select(
        stable_id("ticker", "Link").alias("uuid"), F.col("h.Title").alias("title"),
        F.lit(None).cast("string").alias("publisher"), F.col("Link").alias("link"),
        F.to_date("h.Date").alias("providerPublishTime"), "ticker")


def union_news(items: DataFrame, headlines: DataFrame) -> DataFrame:
    """Both cleaned feeds in one table; headline rows have a null publisher."""
    return items.select(*NEWS_COLUMNS).unionByName(headlines.select(*NEWS_COLUMNS))


def attach_bodies(news: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds ``newsBody``: the article text whose url equals the link, else ''."""
    t = texts.select(F.col("url").alias("link"), F.col("text").alias("newsBody"))
    return (news.join(t, "link", "left")
            .select(*NEWS_COLUMNS, F.coalesce("newsBody", F.lit("")).alias("newsBody")))


def daily_counts(raw: DataFrame) -> DataFrame:
    """Items, links and rows per ticker and UTC publication day, from all feed rows."""
    d = raw.select(clean_ticker("ticker").alias("ticker"),
                   epoch_to_utc_date("providerPublishTime").alias("publish_date"), "uuid", "link")
    return d.groupBy("ticker", "publish_date").agg(
        F.count_distinct("uuid").alias("n_items"),
        F.count_distinct("link").alias("n_links"),
        F.count(F.lit(1)).alias("n_rows"))


def ticker_reach(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct links per ticker from mergeable HLL sketches.

    Sketches combine map-side, so a hot ticker never gathers its links in one
    task. With ``lg_config_k`` 14 the relative standard error is about 0.8%;
    small sets stay in the sketch's exact list mode.
    """
    d = raw.select(clean_ticker("ticker").alias("ticker"), "link")
    est = F.hll_sketch_estimate(F.hll_sketch_agg("link", lg_config_k))
    return d.groupBy("ticker").agg(est.cast("long").alias("n_links_approx"))


def empty_body_reasons(collected: DataFrame, pages_text: DataFrame) -> DataFrame:
    """Why a collected (ticker, link) has an empty body: no_page, bad_status or no_text."""
    empty = collected.filter(F.col("newsBody") == "").select("ticker", "link").distinct()
    p = pages_text.select(F.col("url").alias("link"), "usable")
    joined = empty.join(p, "link", "left")
    reason = (F.when(F.col("usable").isNull(), F.lit("no_page"))
              .when(~F.col("usable"), F.lit("bad_status"))
              .otherwise(F.lit("no_text")))
    return joined.select("ticker", "link", reason.alias("reason"))


def weekly_feed_counts(items: DataFrame, headlines: DataFrame) -> DataFrame:
    """Distinct feed items and headline links per ticker and UTC week (Monday)."""
    i = (items.select(clean_ticker("ticker").alias("ticker"),
                      week_start(epoch_to_utc_date("providerPublishTime")).alias("week_start"), "uuid")
         .groupBy("ticker", "week_start").agg(F.count_distinct("uuid").alias("n_news_items")))
    h = (headlines.select(clean_ticker("ticker").alias("ticker"),
                          week_start(F.to_date("Date")).alias("week_start"), "Link")
         .groupBy("ticker", "week_start").agg(F.count_distinct("Link").alias("n_headlines")))
    return i.join(h, ["ticker", "week_start"], "full")
