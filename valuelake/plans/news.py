"""News and forum jobs for all tracked tickers at once.

Tracked tickers are those on the income statements. Feeds are read with
explicit schemas; article HTML is parsed only for pages of wanted links; the
news and post tables are append-only with fixed schemas.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.functions import clean_ticker, pad_cik
from valuelake.operators import articles as ar
from valuelake.operators import attention as at
from valuelake.operators import audience as au
from valuelake.operators import keywords as kw
from valuelake.operators import news as nw
from valuelake.operators import posts as ps
from valuelake.operators import sentiment as st
from valuelake.plans.fundamentals import normalized_company_keys, tracked_tickers
from valuelake.session import run_dir
from valuelake.sources import sinks
from valuelake.sources.tables import read_table

AS_OF_HEADLINES = _dt.date(2024, 12, 31)
AS_OF_POSTS = "2025-01-01T00:00:00Z"


def clean_news_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items with a thumbnail, ticker cleaned, publish time as a UTC date."""
    return nw.clean_news_items(read_table(spark, data_dir, "news_items"))


def clean_headlines(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF_HEADLINES) -> DataFrame:
    """Last week's headlines with usable article links, one per link and ticker."""
    return nw.clean_headlines(read_table(spark, data_dir, "headlines"), as_of)


def unified_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed items and cleaned headlines in one news-shaped table."""
    return nw.union_news(clean_news_items(spark, data_dir), clean_headlines(spark, data_dir))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article body text of every stored page (newest fetch per URL)."""
    return ar.article_text(read_table(spark, data_dir, "article_pages")).select("url", "text")


def news_with_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news row with its article body ('' when there is none)."""
    news = unified_news(spark, data_dir)
    return nw.attach_bodies(news, _wanted_texts(spark, data_dir, news))


def _wanted_texts(spark: SparkSession, data_dir: str, news: DataFrame) -> DataFrame:
    """Article texts for the pages whose URL is one of ``news``'s links."""
    pages = read_table(spark, data_dir, "article_pages")
    wanted = news.select(F.col("link").alias("url")).distinct()
    return ar.article_text(pages.join(wanted, "url", "left_semi"))


def tracked_news(spark: SparkSession, data_dir: str, distinct: Sequence[str] = ()) -> DataFrame:
    """Unified news of tracked tickers only.

    With ``distinct``, which has to name the ticker, only those columns, and equal rows once.
    """
    news, tickers = unified_news(spark, data_dir), tracked_tickers(spark, data_dir)
    if distinct:
        # Spark would move a semi-join below the distinct, and so shuffle every repeated row by ticker.
        return news.select(*distinct).distinct().join(tickers, "ticker").select(*distinct)
    return news.join(tickers, "ticker", "left_semi")


def collect_news(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean both feeds for tracked tickers, add bodies and append to the news table.

    Returns the rows as stored. Without ``target`` the table is a new folder in
    the session's shared folder.
    """
    news = tracked_news(spark, data_dir)
    rows = nw.attach_bodies(news, _wanted_texts(spark, data_dir, news))
    target = target or run_dir(spark, "news-table")
    sinks.append_news(rows, target)
    return sinks.read_sink(spark, target, schemas.NEWS_TABLE)


def news_without_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected (ticker, link) pairs whose body came out empty, with the reason."""
    collected = collect_news(spark, data_dir)
    pages = read_table(spark, data_dir, "article_pages")
    return nw.empty_body_reasons(collected, ar.article_text(pages))


def daily_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """News volume per ticker and UTC publication day from the raw item feed."""
    return nw.daily_counts(read_table(spark, data_dir, "news_items"))


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct article links per ticker's news feed."""
    return nw.ticker_reach(read_table(spark, data_dir, "news_items"))


def ticker_post_mentions(spark: SparkSession, data_dir: str, as_of: str = AS_OF_POSTS) -> DataFrame:
    """Last week's finance-forum posts that mention each tracked ticker."""
    m = ps.recent_mentions(read_table(spark, data_dir, "forum_posts"),
                           tracked_tickers(spark, data_dir), as_of, columns=[])
    return m.select("ticker", "id", "subreddit", "created")


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.recent_mentions(read_table(spark, data_dir, "forum_posts"),
                              tracked_tickers(spark, data_dir), AS_OF_POSTS, columns=["score", "url"])


def shape_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched posts in the post table's columns; posts without a body dropped."""
    return ps.shape_posts(_matched(spark, data_dir))


def ranked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's matched posts ranked by upvotes."""
    return ps.rank_posts(shape_posts(spark, data_dir)).select(
        "ticker", "title", "upvotes", "link", "textBody", "rank")


def collect_posts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every tracked ticker's matched posts to the post table; returns the rows stored.

    A table keeps no row order, so the rank (see ``ranked_posts``) is not stored
    and not computed here.
    """
    shaped = shape_posts(spark, data_dir)
    target = target or run_dir(spark, "post-table")
    sinks.append_posts(shaped, target)
    return sinks.read_sink(spark, target, schemas.POSTS_TABLE)


def weekly_post_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning each tracked ticker and their upvotes, per week, all forums."""
    return ps.weekly_attention(read_table(spark, data_dir, "forum_posts"),
                               tracked_tickers(spark, data_dir))


def unusual_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's news and posts on a tracked ticker, rated against the four weeks before."""
    feeds = [read_table(spark, data_dir, name) for name in ("news_items", "headlines", "forum_posts")]
    return at.unusual_attention(at.daily_attention(*feeds, tracked_tickers(spark, data_dir)))


def attention_before_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """News and posts on a company between the end of a reporting period and its filing."""
    owned = normalized_company_keys(spark, data_dir).select("cik", "ticker").filter(F.col("ticker") != "").distinct()
    filings = read_table(spark, data_dir, "filings").filter(F.col("period_of_report").isNotNull())
    filings = filings.select("accession", "cik", "form", "period_of_report", "filed").distinct()
    feeds = [read_table(spark, data_dir, name) for name in ("news_items", "headlines", "forum_posts")]
    items = at.attention_items(*feeds, owned.select("ticker").distinct())
    return at.attention_before_filing(items, filings.join(owned, "cik")).select(
        "accession", "cik", "form", "period_of_report", "filed", "n_days", "n_links", "n_posts")


def attention_bursts(spark: SparkSession, data_dir: str, pause_hours: int = 6) -> DataFrame:
    """Spells of forum posts on each tracked ticker without a long pause."""
    posts = ps.latest_fetch(read_table(spark, data_dir, "forum_posts"), ["title", "selftext", "created", "score"])
    return at.attention_bursts(ps.mentions(posts, tracked_tickers(spark, data_dir)), pause_hours)


def tickers_together(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Tracked tickers that posts often mention together, and how that compares with chance."""
    posts = ps.latest_fetch(read_table(spark, data_dir, "forum_posts"), ["title", "selftext"])
    return ps.tickers_together(ps.mentions(posts, tracked_tickers(spark, data_dir)), least)


def ticker_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set a ticker's collected articles apart from all others."""
    return kw.ticker_keywords(collect_news(spark, data_dir))


def shared_audience(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How far the news feeds of related tickers overlap, estimated from a stored summary of each feed.

    The summaries are written as a table to ``target`` (default: a new folder in the session's
    shared folder), so further pairs can be answered from them.
    """
    items = read_table(spark, data_dir, "news_items")
    summaries = au.feed_summaries(items)
    target = target or run_dir(spark, "feed-summaries")
    summaries.write.parquet(target)
    stored = spark.read.schema(summaries.schema).parquet(target)
    return au.shared_audience(au.related_tickers(items), stored)


def scored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected headlines (titles of tracked tickers' news) and last week's matched posts."""
    heads = (tracked_news(spark, data_dir)
             .groupBy("ticker", F.col("uuid").alias("item_id"))
             .agg(F.min("title").alias("text"))
             .withColumn("source", F.lit("news")))
    posts = (_matched(spark, data_dir)
             .select("ticker", F.col("id").alias("item_id"),
                     F.concat_ws(" ", "title", "selftext").alias("text"))
             .withColumn("source", F.lit("post")))
    items = heads.unionByName(posts)
    return st.score_texts(items, F.col("text"), read_table(spark, data_dir, "sentiment_lexicon"))


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every collected headline and matched post, per ticker."""
    return scored_items(spark, data_dir).select(
        "ticker", "source", "item_id", "positive", "negative", "compound", "label")


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and source: item count, mean sentiment, positive and negative counts."""
    return st.ticker_summary(scored_items(spark, data_dir))


def company_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly news items, headlines and forum posts per company of the company table.

    Joins the company universe (cik, cleaned ticker) to per-ticker weekly counts
    of both news feeds and of posts mentioning the ticker (any forum, each post
    once as of its latest fetch). Weeks start on Monday (UTC).
    """
    companies = (read_table(spark, data_dir, "companies")
                 .select(pad_cik("cik").alias("cik"), clean_ticker("ticker").alias("ticker"))
                 .filter(F.col("ticker").isNotNull() & (F.col("ticker") != "")))
    feeds = nw.weekly_feed_counts(read_table(spark, data_dir, "news_items"),
                                  read_table(spark, data_dir, "headlines"))
    posts = ps.weekly_attention(read_table(spark, data_dir, "forum_posts"),
                                companies.select("ticker").distinct()).select("ticker", "week_start", "n_posts")
    weekly = feeds.join(posts, ["ticker", "week_start"], "full")
    return (companies.join(weekly, "ticker")
            .select("cik", "ticker", "week_start",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_news_items", "n_headlines", "n_posts")]))
