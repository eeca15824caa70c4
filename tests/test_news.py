"""News, article text, forum posts and ranking."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of
from valuelake import schemas
from valuelake.operators import articles as ar
from valuelake.operators import news as nw
from valuelake.operators.ranking import rank_within
from valuelake.operators.sentiment import score_texts
from valuelake.plans import brief, news, valuation

# Made-up HTML fragments for the parser cases below.
CASES = [
    ('<div class="x caas-body"><p>A <b>b</b></p><div><p>C&amp;D</p></div></div><p>E</p>', "A bC&D"),
    ('<div class="caas-body"><p>one<p>two<div>x</div><p>three</div><p>four', "onetwothree"),
    ('<div class="caas-body"><script>var s="<p>no</p>";</script><p>yes &quot;q&quot;</p></div>'
     '<div class="caas-body"><p>second</p></div>', 'yes "q"'),
    ('<div class="caas-bodyx"><p>no</p></div>', ""),
    ('<div class="caas-body"><div class="caas-body"><p>in</p></div><p>out</p></div>', "inout"),
    ('<div class="caas-body">loose<p>  Zürich  <a href="#">link</a></p></div>', "  Zürich  link"),
    ("", ""),
]


@pytest.mark.parametrize("html,text", CASES)
def test_extract_body(html, text):
    assert ar.extract_body(html) == text


def test_article_text_picks_latest_fetch_and_status(spark):
    t0 = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    rows = [("u1", t0, 200, '<div class="caas-body"><p>old</p></div>'),
            ("u1", t0 + dt.timedelta(days=1), 200, '<div class="caas-body"><p>new</p></div>'),
            ("u2", t0, 404, ""), ("u3", t0, 503, None),
            ("u4", t0, 500, '<div class="caas-body"><p>err</p></div>'),
            ("u5", t0, 200, "<p>no container</p>")]
    pages = spark.createDataFrame(rows, schemas.ARTICLE_PAGES)
    got = {r.url: r.text for r in ar.article_text(pages).collect()}
    assert got == {"u1": "new", "u2": "", "u3": "", "u4": "", "u5": ""}


def test_news_with_bodies_keeps_every_row(spark):
    d = data_dir("sf0.01")
    unified = news.unified_news(spark, d)
    bodies = news.news_with_bodies(spark, d)
    assert bodies.count() == unified.count()
    texts = {r.url: r.text for r in news.article_text(spark, d).collect()}
    for r in bodies.select("link", "newsBody").distinct().collect():
        assert r.newsBody == texts.get(r.link, "")


def test_collect_news_keeps_tracked_tickers(spark):
    d = data_dir("odd")
    tracked = {r.ticker for r in news.tracked_tickers(spark, d).collect()}
    rows = news.collect_news(spark, d)
    assert rows.schema == schemas.NEWS_TABLE
    assert {r.ticker for r in rows.select("ticker").distinct().collect()} <= tracked
    assert rows.count() == news.news_with_bodies(spark, d).join(
        news.tracked_tickers(spark, d), "ticker", "left_semi").count()


def test_news_without_body_reasons(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    pages = {}
    for url, fetched, status, html in con.execute(
            "SELECT url, fetched_at, status, html FROM article_pages").fetchall():
        if url not in pages or (fetched, html or "") > (pages[url][0], pages[url][2] or ""):
            pages[url] = (fetched, status, html)
    got = {(r.ticker, r.link): r.reason for r in news.news_without_body(spark, d).collect()}
    assert got
    for (ticker, link), reason in got.items():
        if link not in pages:
            assert reason == "no_page"
        else:
            _, status, html = pages[link]
            usable = status == 200 and bool(html)
            assert reason == ("no_text" if usable else "bad_status")
            if usable:
                assert ar.extract_body(html) == ""


def test_approx_reach_within_bounds(spark):
    d = data_dir("sf0.1")
    exact = defaultdict(set)
    for t, link in duck(d).execute("SELECT ticker, link FROM news_items").fetchall():
        exact[t.strip().upper()].add(link)
    got = {r.ticker: r.n_links_approx for r in news.approx_ticker_reach(spark, d).collect()}
    assert set(got) == set(exact)
    for t, links in exact.items():
        n = len(links)
        if n <= 100:
            assert got[t] == n
        else:
            assert abs(got[t] - n) <= 0.05 * n


def _brute_ranks(rows):
    by = defaultdict(list)
    for r in rows:
        by[r["ticker"]].append(r)
    out = {}
    for t, rs in by.items():
        rs.sort(key=lambda r: (-r["upvotes"], r["link"], r["title"]))
        for i, r in enumerate(rs, start=1):
            out[(t, r["link"], r["title"], r["upvotes"])] = i
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_posts_match_sorting(spark, folder):
    d = data_dir(folder)
    ranked = news.ranked_posts(spark, d).collect()
    want = _brute_ranks([r.asDict() for r in ranked])
    got = {(r.ticker, r.link, r.title, r.upvotes): r.rank for r in ranked}
    assert got == want


def test_rank_within_splits_a_hot_key(spark):
    # One hot key with most rows, spread over several range partitions.
    rows = [("HOT", i % 97, f"l{i:05d}") for i in range(3000)] + [("A", 1, "x"), ("B", 2, "y")]
    df = spark.createDataFrame(rows, "k string, v int, link string")
    ranked = rank_within(df, ["k"], [F.col("v").desc(), F.col("link")], num_partitions=6)
    got = {(r.k, r.link): r["rank"] for r in ranked.collect()}
    want = {}
    for k in ("HOT", "A", "B"):
        rs = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[1], r[2]))
        want.update({(k, r[2]): i for i, r in enumerate(rs, start=1)})
    assert got == want


def test_clean_headlines_window_and_ids(spark):
    rows = [(dt.datetime(2024, 1, 22, 9), "old", "https://n.example/news/a", "T", 1),
            (dt.datetime(2024, 1, 23, 9), "t1", "https://n.example/news/b", "t", 2),
            (dt.datetime(2024, 1, 31, 9), "t2", "https://n.example/news/b", "T", 3),
            (dt.datetime(2024, 1, 31, 9), "video", "https://n.example/video/c", "T", 4)]
    raw = spark.createDataFrame(rows, schemas.HEADLINES)
    got = nw.clean_headlines(raw, dt.date(2024, 1, 30), 7, "https://n.example/news/").collect()
    assert [(r.title, r.ticker, str(r.providerPublishTime)) for r in got] == [("t1", "T", "2024-01-23")]
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", got[0].uuid)


def test_publish_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1704153599,)], "s long")
        assert str(df.select(nw.epoch_to_utc_date("s")).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_peer_percentiles_within_rank_error(spark):
    d = data_dir("sf0.1")
    ok = [r.asDict() for r in valuation.company_profiles(spark, d).filter("status = 'ok'").collect()]
    got = valuation.peer_percentiles_approx(spark, d).collect()
    assert got
    for r in got:
        vals = sorted(p[r.measure] for p in ok if p["business_model"] == r.business_model)
        n = len(vals)
        assert r.n_companies == n
        for p, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            lo = min(max(int(-(-(p - 0.01) * n // 1)), 1), n)
            hi = min(max(int(-(-(p + 0.01) * n // 1)), 1), n)
            assert vals[lo - 1] <= v <= vals[hi - 1]


def _brute_sentiment(text, lexicon):
    values, reach = [], 0
    for word in regex.split(r"[^\p{L}\p{Nd}']+", (text or "").lower().replace("\u2019", "'")):
        valence, negates = lexicon.get(word, (0, False))
        values.append(valence * (-0.74 if reach > 0 else 1))
        reach = 3 if negates else reach - 1
    total = sum(values)
    return sum(v > 0 for v in values), sum(v < 0 for v in values), pytest.approx(total / (total**2 + 15) ** 0.5)


def test_sentiment_matches_word_counts(spark):
    d = data_dir("sf0.01")
    lexicon = {r["word"]: (r["valence"], r["negates"])
               for r in pq.read_table(f"{d}/sentiment_lexicon.parquet").to_pylist()}
    items = news.scored_items(spark, d).collect()
    assert {r.source for r in items} == {"news", "post"}
    for r in items:
        assert (r.positive, r.negative, r.compound) == _brute_sentiment(r.text, lexicon)


def test_negated_words_turn(spark):
    lexicon = spark.createDataFrame([("good", 3, False), ("bad", -3, False), ("don't", 0, True)],
                                    "word string, valence long, negates boolean")
    texts = ["Good!", "I don\u2019t call it good", "Don't, I really say, good", "bad good", "", None]
    rows = score_texts(spark.createDataFrame([(t,) for t in texts], "text string"), F.col("text"), lexicon).collect()
    assert [(r.positive, r.negative, r.label) for r in rows] == [
        (1, 0, "positive"), (0, 1, "negative"), (1, 0, "positive"), (1, 1, "neutral"), (0, 0, "neutral"), (0, 0, "neutral")]


def test_company_brief(spark):
    """Counts and tops equal those taken from the news and post jobs' own rows."""
    d = data_dir("sf0.01")
    rows = {r.cik: r for r in brief.company_brief(spark, d).collect()}
    profiles = {r.cik: r.status for r in valuation.company_profiles(spark, d).collect()}
    assert {cik: r.status for cik, r in rows.items()} == profiles
    prices = {r.cik: (r.pessimistic, r.average, r.optimistic) for r in valuation.scenario_price_spread(spark, d).collect()}
    scored = news.headline_sentiment(spark, d).collect()
    heads = news.collect_news(spark, d).collect()
    posts = news.ranked_posts(spark, d).collect()
    assert any(r.n_news for r in rows.values()) and any(r.n_posts for r in rows.values())
    for cik, r in rows.items():
        assert (r.pessimistic, r.average, r.optimistic) == prices.get(cik, (None,) * 3)
        for source, n, mean in (("news", r.n_news, r.news_sentiment), ("post", r.n_posts, r.post_sentiment)):
            own = [s for s in scored if s.ticker in r.tickers and s.source == source]
            assert n == len({s.item_id for s in own})
            assert mean == (pytest.approx(sum(s.compound for s in own) / len(own)) if own else None)
        own = sorted((-h.providerPublishTime.toordinal(), h.title) for h in heads if h.ticker in r.tickers)
        assert r.latest_headline == (own[0][1] if own else None)
        own = sorted((-p.upvotes, p.title) for p in posts if p.ticker in r.tickers)
        assert r.top_post == (own[0][1] if own else None)


def _random_tree(rnd, depth=0):
    """A made-up well-formed HTML fragment and the text its <p> elements hold."""
    words = ["alpha", "beta", "Zürich", "a&b", "x<y", "  ", "\n", "q\"r"]
    parts, text = [], []
    for _ in range(rnd.randint(1, 4)):
        kind = rnd.choice(["text", "p", "div", "b"] if depth < 3 else ["text", "p"])
        if kind == "text":
            w = rnd.choice(words)
            parts.append(w.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;"))
        elif kind == "p":
            inner = [rnd.choice(words) for _ in range(rnd.randint(0, 3))]
            html = "".join("<b>" + w.replace("&", "&amp;").replace("<", "&lt;") + "</b>"
                           if rnd.random() < 0.3 else
                           w.replace("&", "&amp;").replace("<", "&lt;") for w in inner)
            parts.append(f"<p>{html}</p>")
            text.append("".join(inner))
        else:
            h, t = _random_tree(rnd, depth + 1)
            parts.append(f"<{kind}>{h}</{kind}>")
            text.append(t)
    return "".join(parts), "".join(text)


@pytest.mark.parametrize("inside,text", [
    # Made-up fragments of badly nested markup.
    ("<ul><li><p>one<li>two</ul>", "one"),
    ("<b><p>one</b>two</p>", "onetwo"),
    ("<p>one</span>two</p><p>three</p>", "onetwothree"),
    ("<p/>text", "text"),
    ("<p>a</p><![x[ y]]><p>b</p>", "ab"),
    ("<table><tr><td><p>one<td>two</table><p>three", "onethree"),
    ("<p>a<iframe><p>z</p></iframe>b</p>", "a<p>z</p>b"),
    ("<p>a<iframe/><b>z</b></iframe>b</p>", "a<b>z</b>b"),
    ("<p>a<textarea></p>&lt;p&gt;</textarea>b</p>", "a</p><p>b"),
    ("<p>a<title><b>x</b> &amp; y</title>b</p>", "a<b>x</b> & yb"),
    ("<p>a<noembed><p>&amp;</noembed>b</p>", "a<p>&amp;b"),
    ("<p>a<xmp><p>z</p></xmp>b</p><p>c</p>", "ac"),
    ("<p>a<style><p>z</p></style>b</p>", "ab"),
])
def test_extract_body_follows_html_nesting(inside, text):
    assert ar.extract_body(f'<span><div class="caas-body">{inside}</div>') == text


def test_extract_body_on_random_well_formed_pages():
    import random
    rnd = random.Random(5)
    for _ in range(300):
        body, want = _random_tree(rnd)
        before, _ = _random_tree(rnd)
        page = f"<html><body><p>{before}</p><div class=\"top caas-body\">{body}</div><p>tail</p></body></html>"
        assert ar.extract_body(page) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tracked_news(spark, folder):
    """Repeated news go before they are matched with tickers, and no other row is lost."""
    columns = ["ticker", "link", "providerPublishTime"]
    found = news.tracked_news(spark, data_dir(folder), distinct=columns)
    assert found.columns == columns
    assert rows_of(found) == rows_of(news.tracked_news(spark, data_dir(folder)).select(*columns).distinct())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan
    assert plan.index("Join Inner") < plan.index("Aggregate [ticker")
