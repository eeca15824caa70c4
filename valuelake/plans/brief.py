"""The company table of a research desk: valuation, news, posts and their sentiment side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake.operators import history as hs
from valuelake.operators import valuation as va
from valuelake.plans.fundamentals import normalized_company_keys
from valuelake.plans.news import headline_sentiment, shape_posts, tracked_news
from valuelake.plans.valuation import company_profiles, valuation_history
from valuelake.session import run_dir


def _side_by_side(valued: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` with the price of each scenario."""
    prices = [F.max(F.when(F.col("scenario") == name, F.col("price"))).alias(name.lower())
              for name in ("Pessimistic", "Average", "Optimistic")]
    return valued.groupBy(*keys).agg(*prices)


def _top_title(rank: Column) -> Column:
    """The title with the greatest ``rank``, of equal ones the smallest."""
    return F.min(F.when(F.col("title").isNotNull() & rank.isNotNull(), F.struct(-rank, "title")))["title"]


def company_brief(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per company: status and prices, tickers, news and posts with their sentiment.

    The rows are written as a table to ``target`` (default: a new folder in the
    session's shared folder) and read back. Companies that share a ticker share its news.
    """
    keys = (normalized_company_keys(spark, data_dir).select("cik", "ticker").distinct()
            .filter(F.col("ticker") != ""))
    tickers = keys.groupBy("cik").agg(F.array_sort(F.collect_list("ticker")).alias("tickers"))
    scored = headline_sentiment(spark, data_dir).join(keys, "ticker")

    def of(source: str, value: str) -> Column:
        return F.when(F.col("source") == source, F.col(value))

    mood = scored.groupBy("cik").agg(
        F.count_distinct(of("news", "item_id")).alias("n_news"), F.avg(of("news", "compound")).alias("news_sentiment"),
        F.count_distinct(of("post", "item_id")).alias("n_posts"), F.avg(of("post", "compound")).alias("post_sentiment"))
    headline = (tracked_news(spark, data_dir).join(keys, "ticker").groupBy("cik")
                .agg(_top_title(F.unix_date("providerPublishTime")).alias("latest_headline")))
    post = (shape_posts(spark, data_dir).join(keys, "ticker").groupBy("cik")
            .agg(_top_title(F.col("upvotes")).alias("top_post")))
    rows = _side_by_side(va.value_companies(company_profiles(spark, data_dir)), "cik", "status", "business_model")
    for part in (tickers, mood, headline, post):
        rows = rows.join(part, "cik", "left")
    rows = rows.select(
        "cik", "status", "business_model", F.coalesce("tickers", F.array().cast("array<string>")).alias("tickers"),
        "pessimistic", "average", "optimistic", F.coalesce("n_news", F.lit(0)).alias("n_news"), "news_sentiment",
        "latest_headline", F.coalesce("n_posts", F.lit(0)).alias("n_posts"), "post_sentiment", "top_post")
    target = target or run_dir(spark, "company-brief")
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def news_with_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collected news item beside the company's prices as known on the day it was published.

    Prices are looked up once for each ticker and day, so a ticker with very much news is
    spread over its days.
    """
    item = ["ticker", "link", "providerPublishTime"]
    news = tracked_news(spark, data_dir, distinct=item)
    keys = normalized_company_keys(spark, data_dir).select("cik", "ticker").filter(F.col("ticker") != "").distinct()
    days = news.select("ticker", F.col("providerPublishTime").alias("day")).distinct().join(keys, "ticker")
    versions = _side_by_side(valuation_history(spark, data_dir), "cik", "accession", "filed", "status")
    known = hs.known_on(days, versions).drop("ticker").distinct()
    placed = news.join(keys, "ticker", "left")
    found = known.withColumnRenamed("day", "providerPublishTime")
    return placed.join(found, ["cik", "providerPublishTime"], "left").select(
        *item, "cik", "accession", "filed", "status", "pessimistic", "average", "optimistic")
