"""Find the words that set a ticker's articles apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelake.sources.staging import staged

#: Least score of a word: by chance alone, one word in a thousand scores that much.
SIGNIFICANT = 10.83

_NO_WORD = r"[^\p{L}\p{Nd}]+"


def article_words(news: DataFrame) -> DataFrame:
    """(link, word): the distinct words in all titles and bodies of an article, in lower case.

    Words are runs of letters and decimal digits. Texts that several rows repeat are split once.
    """
    texts = news.select("link", F.explode(F.array("title", "newsBody")).alias("text")).distinct()
    split = F.array_distinct(F.transform(F.split("text", _NO_WORD), F.lower))
    return texts.select("link", F.explode(split).alias("word")).filter(F.col("word") != "").distinct()


def _surplus(found: Column, rows: Column, columns: Column, total: Column) -> Column:
    """A table cell's part of the likelihood ratio: its count against the one expected by chance."""
    return F.when(found > 0, found * F.log(found / (rows * columns / total))).otherwise(F.lit(0.0))


def ticker_keywords(news: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """Words that are more frequent in a ticker's articles than in all other articles.

    ``news`` has ticker, link, title and newsBody; an article is a distinct link and belongs to
    every ticker it has. ``score`` is the log-likelihood ratio of the word's counts, which also
    holds for rare words; rows have at least ``least``. ``n_articles`` of the ticker's articles
    and ``n_others`` of all other articles have the word. Null and empty texts have no words.
    """
    words = staged(article_words(news), "article-words")
    owned = staged(news.select("ticker", "link").distinct(), "ticker-articles")
    articles = owned.select(F.count_distinct("link").alias("total"))
    tickers = owned.groupBy("ticker").agg(F.count(F.lit(1)).alias("own"))
    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    counts = (words.join(owned, "link").groupBy("ticker", "word").agg(F.count(F.lit(1)).alias("n_articles"))
              .join(tickers, "ticker").join(everywhere, "word").join(F.broadcast(articles)))
    a, own, having, total = (F.col(c).cast("double") for c in ("n_articles", "own", "having", "total"))
    others, lacking = total - own, total - having
    score = 2 * (_surplus(a, own, having, total) + _surplus(own - a, own, lacking, total)
                 + _surplus(having - a, others, having, total) + _surplus(others - having + a, others, lacking, total))
    # Shares are compared without a division, as there may be no other articles.
    return (counts.filter(a * others > (having - a) * own)
            .select("ticker", "word", "n_articles", (F.col("having") - F.col("n_articles")).alias("n_others"),
                    score.alias("score"))
            .filter(F.col("score") >= least))
