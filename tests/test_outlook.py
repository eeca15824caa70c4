"""Horizons, simulated prices, valuations over time, trends and attention."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from valuelake import schemas
from valuelake.operators import attention as at
from valuelake.operators import history as hs
from valuelake.plans import metrics, news, valuation

FOLDER = "sf0.01"


def priced(rows):
    return {(r.cik, r.scenario): (r.status, None if r.price is None else pytest.approx(r.price)) for r in rows}


def test_ten_years_are_the_usual_horizon(spark):
    rows = valuation.horizon_sensitivity(spark, data_dir(FOLDER)).collect()
    usual = {(r.cik, r.scenario): r.price for r in valuation.value_custom_scenarios(spark, data_dir(FOLDER)).collect()}
    assert {(r.cik, r.scenario): r.price for r in rows if r.years == 10} == usual
    assert len(rows) == 4 * len(usual) > 0
    assert all((r.price is None) == (r.terminal_share is None) for r in rows)


def test_history_repeats_what_was_valued_then(spark):
    """A company's history equals its valuation from tables that end with the filing."""
    history = defaultdict(list)
    for r in valuation.valuation_history(spark, data_dir(FOLDER)).collect():
        history[r.cik, r.accession].append(r)
    filings = pq.read_table(f"{data_dir(FOLDER)}/filings.parquet")
    annual = defaultdict(set)
    for f in filings.to_pylist():
        if f["form"] == "10-K":
            annual[f["cik"]].add((f["filed"], f["accession"]))
    assert set(history) == {(cik, a) for cik, own in annual.items() for _, a in own}
    for back in (0, 3):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name in ("companies", "statement_lines"):
            os.symlink(f"{data_dir(FOLDER)}/{name}.parquet", f"{folder}/{name}.parquet")
        unseen = [a for own in annual.values() for _, a in sorted(own)[len(own) - back:]]
        seen = pc.invert(pc.is_in(filings["accession"], pc.cast(unseen, "string") if unseen else filings["accession"][:0]))
        pq.write_table(filings.filter(seen), f"{folder}/filings.parquet")
        then = priced(valuation.value_companies(spark, folder).collect())
        last = {cik: sorted(own)[-1 - back][1] for cik, own in annual.items() if len(own) > back}
        assert last
        for cik, accession in last.items():
            assert priced(history[cik, accession]) == {k: v for k, v in then.items() if k[0] == cik}


def test_facts_as_known(spark):
    """Each filing's view holds the newest of equal facts of five filings, found by a plain search."""
    pick = random.Random(3)
    filings = [("c", f"a{n}", dt.date(2010 + n // 2 * 2, 2, 1)) for n in range(9)] + [("d", "b0", dt.date(2012, 2, 1))]
    lines = [(cik, a, "s", i, pick.choice("xyz"), pick.choice([None, str(pick.randrange(50))]), pick.choice([None, "7"]))
             for cik, a, _ in filings for i in range(3)]
    wide = spark.createDataFrame(lines, "cik string, accession string, statement_type string, line_no int, label string, "
                                        "p_2010_12_31 string, p_2011_12_31 string").withColumn("form", F.lit("10-K"))
    index = hs.annual_filings(spark.createDataFrame(filings, "cik string, accession string, filed date")
                              .withColumn("form", F.lit("10-K")))
    want = {}
    for cik in "cd":
        own = [a for c, a, _ in filings if c == cik]
        for k, view in enumerate(own):
            for _, a, _, i, label, *cells in sorted(x for x in lines if x[1] in own[max(0, k - 4):k + 1]):
                want |= {(view, label, 2010 + y): (float(cell), i) for y, cell in enumerate(cells) if cell}
    found = hs.facts_as_known(wide, index).collect()
    assert {(r.cik, r.concept_id, r.end_date.year): (r.value, r.line_no) for r in found} == want
    assert len(found) == len(want)


def test_history_reads_statements_once(spark):
    files = valuation.valuation_history(spark, data_dir(FOLDER)).inputFiles()
    assert files and not any("statement_lines" in f for f in files)


def test_history_stores_no_facts_that_no_metric_can_use(spark):
    files = valuation.valuation_history(spark, data_dir(FOLDER)).inputFiles()
    facts = spark.read.parquet(*[f for f in files if "facts-as-known" in f])
    labels = {r.concept_id for r in facts.select("concept_id").distinct().collect()}
    assert labels and "Gross profit" not in labels


def test_backtest_values_filings_once(spark):
    files = valuation.projection_backtest(spark, data_dir(FOLDER)).inputFiles()
    assert len({os.path.dirname(f) for f in files}) == 1


def test_projection_errors(spark):
    def filing(accession, year, revenue, status="ok", month=12):
        return (accession, "10-K", status, "Fabless", revenue, 0.13, 0.2, 0.0, 0.0, 1.0, "company",
                dt.date(year + 1, 2, 1), revenue, dt.date(year, month, 28))

    # Made-up filings: the last restates 2021, one year ends in another month, one lost its revenue.
    rows = [filing("a", 2020, 100.0), filing("b", 2021, 112.0, "missing_capex"), filing("c", 2022, 100.0, "missing_capex"),
            filing("d", 2023, -5.0, "bad_revenue"), filing("e", 2024, 300.0, "missing_capex", 11)]
    again = (*filing("f", 2021, 999.0, "missing_capex")[:11], dt.date(2026, 1, 1), 999.0, dt.date(2021, 12, 28))
    profiles = spark.createDataFrame(
        [*rows, again], "cik string, form string, status string, business_model string, last_revenue double, cagr double,"
        "avg_margin double, cash double, debt double, shares double, company string, filed date, latest_revenue double,"
        "revenue_date date")
    errors = {(r.scenario, r.years_ahead): r.error for r in hs.projection_errors(profiles).collect()}
    first = 100 * (1 + 0.13 - 0.1 * 0.1)
    assert errors["Average", 1] == pytest.approx(first / 112 - 1)
    assert errors["Average", 2] == pytest.approx(first * (1 + 0.13 - 0.2 * 0.1) / 100 - 1)
    assert {year for _, year in errors} == {1, 2}


def test_error_summary(spark):
    errors = [-0.5, 0.1, 0.2, 0.4]
    row = hs.error_summary(spark.createDataFrame([("x", 1, e) for e in errors],
                                                 "scenario string, years_ahead int, error double")).first()
    assert row.asDict() == {
        "scenario": "x", "years_ahead": 1, "n_projections": 4, "mean_error": pytest.approx(0.05),
        "mean_abs_error": pytest.approx(0.3), "median_abs_error": pytest.approx(0.3), "share_above": 0.75}


def series(spark, rows):
    """Series rows from (cik, metric, end_date, value)."""
    rows = [(cik, "10-K", metric, dt.date.fromisoformat(day), float(value), 1, metric, "exact")
            for cik, metric, day, value in rows]
    return spark.createDataFrame(rows, schemas.SERIES)


def test_thresholds(spark):
    rows = {(r.metric, r.threshold): r for r in metrics.match_threshold_report(spark, data_dir(FOLDER)).collect()}
    assert len(rows) == 60
    for r in metrics.metric_coverage_summary(spark, data_dir(FOLDER)).collect():
        usual = rows[r.metric, 0.6]
        assert (usual.n_exact, usual.n_fuzzy, usual.n_none, usual.n_changed) == (r.n_exact, r.n_fuzzy, r.n_none, 0)
    newest = [defaultdict(float, {(r.metric, r.cik): r.value for r in metrics.metric_series(
        spark, data_dir(FOLDER), threshold=t).collect() if r.pos == 1}) for t in (0.6, 0.9)]
    changed = defaultdict(int)
    for key in set(newest[0]) | set(newest[1]):
        changed[key[0]] += newest[0][key] != newest[1][key]
    assert {m: r.n_changed for (m, t), r in rows.items() if t == 0.9} == {m: changed[m] for m, t in rows if t == 0.9}


def test_unusual_attention(spark):
    start = dt.date(2024, 1, 1)
    counts = {("A", 0): 3, ("A", 10): 5, ("A", 28): 9, ("A", 29): 2, ("B", 40): 4, ("A", 70): 1}
    days = [(ticker, start + dt.timedelta(day), n) for (ticker, day), n in counts.items()]
    rows = at.unusual_attention(spark.createDataFrame(days, "ticker string, day date, attention long")).collect()
    found = {(r.ticker, (r.day - start).days): r for r in rows}
    assert set(found) == {k for k in counts if k[1] >= 28}
    for (ticker, day), r in found.items():
        before = [counts.get((ticker, d), 0) for d in range(day - 28, day)]
        spread = statistics.pstdev(before)
        assert (r.attention, r.usual, r.spread) == (
            counts[ticker, day], pytest.approx(statistics.mean(before)), pytest.approx(spread))
        assert r.surprise == (pytest.approx((r.attention - r.usual) / spread) if spread else None)


def test_attention_counts_links_and_posts_once(spark):
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    day = int(noon.timestamp())
    # Made-up feeds: a link in both of them, an untracked ticker, and a post fetched twice.
    items = spark.createDataFrame([(" zq ", day, "x"), ("ZQ", day, "y"), ("NO", day, "x")],
                                  "ticker string, providerPublishTime long, link string")
    headlines = spark.createDataFrame([("ZQ", noon.replace(tzinfo=None), "x"), ("ZQ", noon.replace(tzinfo=None), None)],
                                      "ticker string, Date timestamp_ntz, Link string")
    posts = spark.createDataFrame([("p", "Why $zq?", "", noon, noon), ("p", "Why not", "", noon, noon + dt.timedelta(1)),
                                   ("q", "ZQ.", None, noon, noon)],
                                  "id string, title string, selftext string, created timestamp, fetched_at timestamp")
    tickers = spark.createDataFrame([("ZQ",)], "ticker string")
    found = at.daily_attention(items, headlines, posts, tickers).collect()
    assert [tuple(r) for r in found] == [("ZQ", noon.date(), 3)]
    assert news.unusual_attention(spark, data_dir(FOLDER)).count() > 0
