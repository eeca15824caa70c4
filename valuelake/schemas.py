"""Explicit schemas of the landed tables and of every table this library writes.

Readers never infer types: a file whose columns drift fails loudly or reads as
null instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.DateType()
TS, NTZ, B = T.TimestampType(), T.TimestampNTZType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- landed inputs -------------------------------------------------------

COMPANIES = struct(
    ("cik", S), ("ticker", S), ("name", S), ("exchange", S),
    ("fiscal_year_end", S), ("sic", I),
)

FILINGS = struct(
    ("accession", S), ("cik", S), ("form", S), ("filed", DT), ("period_of_report", DT),
)

# Leading columns of a wide statement; every other column holds cell text.
STATEMENT_ID_FIELDS = [
    ("cik", S), ("ticker", S), ("accession", S), ("form", S),
    ("statement_type", S), ("line_no", I), ("label", S), ("concept", S),
]
STATEMENT_ID_COLUMNS = [n for n, _ in STATEMENT_ID_FIELDS]

NEWS_ITEMS = struct(
    ("uuid", S), ("title", S), ("publisher", S), ("link", S),
    ("providerPublishTime", L), ("type", S), ("relatedTickers", T.ArrayType(S)),
    ("thumbnail", S), ("ticker", S), ("fetched_at", TS),
)

HEADLINES = struct(
    ("Date", NTZ), ("Title", S), ("Link", S), ("ticker", S), ("seq", L),
)

FORUM_POSTS = struct(
    ("id", S), ("subreddit", S), ("title", S), ("score", L), ("url", S),
    ("selftext", S), ("created", TS), ("fetched_at", TS),
)

ARTICLE_PAGES = struct(
    ("url", S), ("fetched_at", TS), ("status", I), ("html", S),
)

SCENARIO_GRID = struct(
    ("scenario", S), ("wacc", D), ("growth_start", D), ("margin_start", D),
    ("margin_end", D), ("terminal_growth", D),
)

SENTIMENT_LEXICON = struct(("word", S), ("valence", L), ("negates", B))

INPUTS = {
    "companies": COMPANIES,
    "filings": FILINGS,
    "news_items": NEWS_ITEMS,
    "headlines": HEADLINES,
    "forum_posts": FORUM_POSTS,
    "article_pages": ARTICLE_PAGES,
    "scenario_grid": SCENARIO_GRID,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# ---- tables this library produces ---------------------------------------

FACTS = struct(
    ("cik", S), ("form", S), ("statement_type", S), ("concept_id", S),
    ("end_date", DT), ("value", D), ("line_no", I),
)
FACT_KEY = ["cik", "form", "statement_type", "concept_id", "end_date"]
FACT_KEY_FOUR = ["cik", "concept_id", "end_date", "form"]

MATCHES = struct(
    ("cik", S), ("form", S), ("metric", S), ("end_date", DT), ("value", D),
    ("concept_id", S), ("statement_type", S), ("priority", I), ("line_no", I),
    ("match_kind", S),
)

SERIES = struct(
    ("cik", S), ("form", S), ("metric", S), ("end_date", DT), ("value", D),
    ("pos", I), ("concept_id", S), ("match_kind", S),
)

NEWS = struct(
    ("uuid", S), ("title", S), ("publisher", S), ("link", S),
    ("providerPublishTime", DT), ("ticker", S),
)
NEWS_TABLE = struct(*[(f.name, f.dataType) for f in NEWS.fields], ("newsBody", S))

POSTS_TABLE = struct(
    ("ticker", S), ("title", S), ("upvotes", L), ("link", S), ("textBody", S),
)

PROFILE = struct(
    ("cik", S), ("form", S), ("valid", B), ("status", S), ("business_model", S),
    ("last_revenue", D), ("cagr", D), ("avg_margin", D), ("latest_margin", D),
    ("cash", D), ("debt", D), ("shares", D), ("capex_to_rev", D),
)
