"""Sentiment of headlines and forum posts by a word list, scored row by row in the JVM.

The list gives words a valence from -4 (very negative) to 4 (very positive) and marks
negators such as "not", which turn and weaken the words soon after them. It becomes one map
that every task holds: scoring needs no join and no shuffle, and a hot ticker costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a negator reaches, and what it multiplies their valence by.
REACH, TURNED = 3, -0.74

#: Total valence, squared, at which a text is about 0.7 of the way to the end of the scale.
SOFTENING = 15.0

#: Texts nearer to 0 than this are neutral.
NEUTRAL = 0.05

_SPLIT = r"[^\p{L}\p{Nd}']+"


def lexicon_map(lexicon: DataFrame) -> Column:
    """A word list (word, valence, negates) as one map; a repeated word counts once."""
    words = (lexicon.filter(F.col("word").isNotNull()).groupBy("word")
             .agg(F.max(F.struct("valence", "negates")).alias("entry")))
    return words.agg(F.map_from_entries(F.collect_list(F.struct("word", "entry")))).scalar()


def score_texts(df: DataFrame, text: Column, lexicon: DataFrame) -> DataFrame:
    """Adds positive and negative (words of each kind), compound in (-1, 1) and a label to every row."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "’", "'")
    found = df.withColumn("_lexicon", lexicon_map(lexicon)).withColumn(
        "_hits", F.transform(F.split(plain, _SPLIT), lambda w: F.try_element_at("_lexicon", w)))

    def valence(hit: Column, i: Column) -> Column:
        before = F.slice("_hits", F.greatest(i - (REACH - 1), F.lit(1)), F.least(i, F.lit(REACH)))
        turned = F.exists(before, lambda h: F.coalesce(h["negates"], F.lit(False)))
        return F.coalesce(hit["valence"], F.lit(0)) * F.when(turned, F.lit(TURNED)).otherwise(F.lit(1.0))

    scored = found.withColumn("_values", F.filter(F.transform("_hits", valence), lambda v: v != 0))
    total = F.aggregate("_values", F.lit(0.0), lambda acc, v: acc + v)
    scored = scored.select(
        *df.columns, F.size(F.filter("_values", lambda v: v > 0)).alias("positive"),
        F.size(F.filter("_values", lambda v: v < 0)).alias("negative"),
        (total / F.sqrt(total * total + SOFTENING)).alias("compound"))
    label = (F.when(F.col("compound") >= NEUTRAL, F.lit("positive"))
             .when(F.col("compound") <= -NEUTRAL, F.lit("negative")).otherwise(F.lit("neutral")))
    return scored.withColumn("label", label)


def ticker_summary(scored: DataFrame) -> DataFrame:
    """Per ticker and source: items, mean sentiment and label counts."""
    return scored.groupBy("ticker", "source").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("compound").alias("avg_sentiment"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative"))
