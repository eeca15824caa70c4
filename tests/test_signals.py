"""Keywords of tickers, overlap of feeds, missing aliases and live attention, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from conftest import data_dir, duck, normed, rows_of
from valuelake import rules, schemas
from valuelake.operators.aliases import missing_aliases
from valuelake.operators.audience import feed_summaries, related_tickers, shared_audience
from valuelake.operators.keywords import ticker_keywords
from valuelake.plans import metrics, news
from valuelake.plans.fundamentals import tracked_tickers
from valuelake.streaming.attention import ingest_attention, late_items

UTC = dt.timezone.utc


def plain_keywords(rows, least):
    """{(ticker, word): (n_articles, n_others, score)} of (ticker, link, title, body) rows."""
    words, owned = defaultdict(set), defaultdict(set)
    for ticker, link, title, body in rows:
        owned[ticker].add(link)
        for text in (title, body):
            words[link] |= {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text or "")}
    out = {}
    for ticker, own in owned.items():
        rest = words.keys() - own
        for word in set().union(*(words[link] for link in own)):
            a, c = (sum(word in words[link] for link in links) for links in (own, rest))
            b, d = len(own) - a, len(rest) - c
            if not rest or a * (c + d) <= c * (a + b):
                continue
            n = a + b + c + d
            cells = [(a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)]
            score = 2 * sum(x * math.log(x * n / (row * column)) for x, row, column in cells if x)
            if score >= least:
                out[ticker, word] = (a, c, pytest.approx(score))
    return out


def keywords_of(df):
    return {(r.ticker, r.word): (r.n_articles, r.n_others, r.score) for r in df.collect()}


def test_keywords_of_collected_articles(spark):
    d = data_dir("sf0.001")
    rows = [(r.ticker, r.link, r.title, r.newsBody) for r in news.collect_news(spark, d).collect()]
    want = plain_keywords(rows, 10.83)
    assert want and keywords_of(news.ticker_keywords(spark, d)) == want


def test_keywords_of_odd_rows(spark):
    # Made-up articles: repeated rows, an article of two tickers, missing texts, other alphabets.
    rows = [("A", f"a{i}", "Chips, CHIPS & wafers", "the Straße 7nm") for i in range(6)] * 2
    rows += [("B", f"b{i}", "the oil", None if i % 2 else "") for i in range(6)]
    rows += [("B", "a0", "chips", "the"), ("C", "c", None, None), ("D", "d", "İ x́y ٣٤", "—")]
    columns = "ticker string, link string, title string, newsBody string"
    got = keywords_of(ticker_keywords(spark.createDataFrame(rows, columns), 0.5))
    assert got == plain_keywords(rows, 0.5)
    assert ("A", "chips") in got and ("A", "straße") in got and ("C", "the") not in got
    assert keywords_of(ticker_keywords(spark.createDataFrame(rows[:12], columns), 0)) == {}
    assert keywords_of(ticker_keywords(spark.createDataFrame([], columns))) == {}


def plain_overlap(rows):
    """{(a, b): (links in either, in both)} of (ticker, related tickers, link) rows."""
    feeds, pairs = defaultdict(set), set()
    for ticker, related, link in rows:
        names = {n.strip().upper() for n in [ticker, *(related or [])] if n and n.strip()}
        pairs |= set(combinations(sorted(names), 2))
        if ticker and ticker.strip():
            feeds[ticker.strip().upper()].add(link)
    return {(a, b): (len(feeds[a] | feeds[b]), len(feeds[a] & feeds[b])) for a, b in pairs if a in feeds and b in feeds}


def overlap_of(df):
    return {(r.ticker_a, r.ticker_b): (r.n_either_approx, r.n_both_approx) for r in df.collect()}


def test_overlap_of_small_feeds_is_exact(spark):
    d = data_dir("sf0.01")
    rows = duck(d).execute("SELECT ticker, relatedTickers, link FROM news_items").fetchall()
    assert overlap_of(news.shared_audience(spark, d)) == plain_overlap(rows)


def test_overlap_of_large_and_odd_feeds(spark):
    rows = [("a ", ["B", None, ""], f"x{i}") for i in range(60_000)] + [("B", None, f"x{i}") for i in range(45_000, 90_000)]
    rows += [("C", ["b", "c", "none"], ""), (None, ["C", "A"], "y"), (" ", ["A"], "z")]
    items = spark.createDataFrame(rows, "ticker string, relatedTickers array<string>, link string")
    got = overlap_of(shared_audience(related_tickers(items), feed_summaries(items)))
    want = plain_overlap(rows)
    assert got.keys() == want.keys() == {("A", "B"), ("B", "C"), ("A", "C")}
    for pair, (either, both) in want.items():
        assert abs(got[pair][0] - either) <= 0.05 * either and abs(got[pair][1] - both) <= 0.05 * either


def plain_missing(lines, exact):
    """{(metric, key): (companies, of them gained)} of (cik, statement, label, concept) rows."""
    def key(text):
        return regex.sub("['’-]", "", text.strip())
    aliases = {m: {key(a) for a in names} for m, names in rules.METRIC_ALIASES.items()}
    users, holders = defaultdict(set), defaultdict(set)
    for cik, statement, label, concept in lines:
        holders[statement, key(label)].add(cik)
        for metric, names in aliases.items():
            if concept and rules.METRIC_STATEMENT[metric] == statement and key(label) in names:
                users[statement, concept, metric].add(cik)
    meaning = {}
    for (statement, concept, metric), ciks in sorted(users.items(), key=lambda u: (-len(u[1]), u[0][2])):
        meaning.setdefault((statement, concept), metric)
    out = {}
    for _, statement, label, concept in lines:
        metric = meaning.get((statement, concept))
        if metric and key(label) not in aliases[metric]:
            ciks = holders[statement, key(label)]
            out[metric, key(label)] = (len(ciks), sum((c, metric) not in exact for c in ciks))
    return out


def missing_of(df):
    return {(r.metric, r.match_key): (r.n_companies, r.n_gained) for r in df.collect()}


def test_missing_aliases(spark):
    d = data_dir("sf0.01")
    lines = duck(d).execute("""
        SELECT cik, statement_type, label, concept FROM statement_lines WHERE accession IN (
          SELECT accession FROM (SELECT DISTINCT accession, cik, form, filed FROM filings WHERE form = '10-K')
          QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filed DESC, accession DESC) <= 5)""").fetchall()
    audit = metrics.metric_resolution_audit(spark, d).filter("match_kind = 'exact'").collect()
    want = plain_missing(lines, {(r.cik, r.metric) for r in audit})
    assert want and missing_of(metrics.missing_aliases(spark, d)) == want


def test_missing_aliases_of_odd_lines(spark):
    # Made-up lines. The tag "both" is used as often for net income as for revenue.
    income = rules.INCOME
    lines = [("1", income, "Revenue", "rev"), ("1", income, "Revenue", "rev"), ("2", income, " Takings ", "rev"),
             ("3", income, "Takings", None), ("4", rules.BALANCE, "Takings", "rev"), ("5", income, "Fees", ""),
             ("1", income, "Net income", "both"), ("2", income, "Net sales", "both"), ("3", income, "Gains", "both")]
    frame = spark.createDataFrame(lines, "cik string, statement_type string, label string, concept string")
    resolved = spark.createDataFrame([("3", "revenue")], "cik string, metric string")
    want = {("revenue", "Takings"): (2, 1), ("net_income", "Gains"): (1, 1), ("net_income", "Net sales"): (1, 1)}
    assert missing_of(missing_aliases(frame, resolved, metrics.rules_for())) == want
    assert plain_missing(lines, {("3", "revenue")}) == want
    assert missing_of(missing_aliases(frame.limit(0), resolved, metrics.rules_for())) == {}


def plain_attention(items, posts, tracked):
    """(counts per ticker and hour, late items) of (ticker, link, appeared, fetched) and (text, id, ...) rows."""
    found, late = defaultdict(set), set()
    for source, rows in (("link", items), ("post", posts)):
        for text, item, appeared, fetched in rows:
            names = {text.strip().upper()} if source == "link" else {
                t.strip(".-").upper() for t in regex.split(r"[^\p{L}\p{Nd}.\-]+", text)}
            hour = appeared.replace(minute=0, second=0, microsecond=0)
            for ticker in names & tracked:
                if fetched - appeared > dt.timedelta(hours=48):
                    late.add((ticker, hour, source, item))
                else:
                    found[ticker, hour].add((source, item))
    counts = [(t, h, sum(s == "link" for s, _ in x), sum(s == "post" for s, _ in x)) for (t, h), x in found.items()]
    return normed(counts), normed(late)


def test_late_rows_of_live_attention(spark):
    # Made-up rows on both sides of the limit, and one whose time is out of range.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hour = dt.datetime(2024, 5, 1, 13, tzinfo=UTC)
    day = dt.timedelta(days=1)
    at = int(hour.timestamp())
    none = [None] * 3
    items = [("u", "t", None, "in time", at, *none, " zqx", hour + 2 * day),
             ("u", "t", None, "late", at, *none, "ZQX", hour + 2 * day + dt.timedelta(microseconds=1)),
             ("u", "t", None, "far", 2**62, *none, "ZQX", hour)]
    posts = [("p", "any", "$zqx", 1, "u", None, hour + day / 24 - dt.timedelta(microseconds=1), hour + day)] * 2
    spark.createDataFrame(items, schemas.NEWS_ITEMS).write.parquet(f"{work}/items")
    spark.createDataFrame(posts, schemas.FORUM_POSTS).write.parquet(f"{work}/posts")
    tracked = spark.createDataFrame([("ZQX",)], "ticker string")
    got = ingest_attention(spark, f"{work}/items", f"{work}/posts", tracked, f"{work}/attention")
    start = hour.replace(tzinfo=None)
    assert rows_of(got) == [("ZQX", start, 1, 1)]
    assert rows_of(late_items(spark, f"{work}/attention")) == [("ZQX", start, "link", "late")]
