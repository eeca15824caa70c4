"""Metric resolution: Spark plans against the plain-Python statement, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from conftest import data_dir, rows_of
from valuelake import rules as R
from valuelake import schemas
from valuelake.operators import matching as mt
from valuelake.plans import metrics

IS, BS, CF = R.INCOME, R.BALANCE, R.CASH_FLOW


def _facts_dicts(df):
    return [r.asDict() for r in df.collect()]


def _facts(spark, rows):
    """Facts for one made-up company: (statement, label, year, value[, line_no])."""
    out = []
    for i, r in enumerate(rows):
        stmt, label, year, value = r[:4]
        line = r[4] if len(r) > 4 else i + 1
        out.append(("0000123456", "10-K", stmt, label, dt.date(year, 12, 31), float(value), line))
    return spark.createDataFrame(out, schemas.FACTS)


def _series(spark, rows, metric, rules=None, periods=5):
    res = mt.Resolution(_facts(spark, rows), rules or R.MetricRules([metric]), periods=periods)
    return [(r.end_date.year, r.value, r.match_kind)
            for r in res.series.filter(f"metric = '{metric}'").orderBy("pos").collect()]


def test_exact_match_and_equity_fuzzy_match(spark):
    assert _series(spark, [(IS, "Revenue", 2025, 10000)], "revenue") == [(2025, 10000.0, "exact")]
    got = _series(spark, [(BS, "Total Shareholders Equity (Deficit)", 2025, 5000)], "equity")
    assert got == [(2025, 5000.0, "fuzzy")]


def test_exclusions_statement_filter_and_bounds(spark):
    assert _series(spark, [(IS, "Net income per share", 2025, 4.5)], "net_income") == []
    assert _series(spark, [(BS, "Property, plant and equipment, net", 2025, 50000)], "capex") == []
    assert _series(spark, [(BS, "Capital expenditures", 2025, -50)], "capex") == []
    assert _series(spark, [(CF, "Purchases of network property and equipment", 2025, -5)], "capex") == []
    got = _series(spark, [(IS, "CommonStockSharesOutstanding", 2025, 50),
                          (IS, "Weighted average shares outstanding - diluted", 2025, 5e8)],
                  "shares_outstanding")
    assert got == [(2025, 5e8, "exact")]


def test_priority_per_date_and_no_gap_filling(spark):
    got = _series(spark, [(IS, "Revenue", 2025, 100), (IS, "Net sales", 2025, 98),
                          (IS, "Net sales", 2024, 90)], "revenue")
    assert got == [(2025, 100.0, "exact"), (2024, 90.0, "exact")]
    got = _series(spark, [(IS, "Revenue", 2025, 100), (IS, "Revenue, total", 2024, 90)], "revenue")
    assert got == [(2025, 100.0, "exact")]


def test_bounds_drop_a_date_without_promoting_a_runner_up(spark):
    got = _series(spark, [(IS, "Diluted (in shares)", 2025, 99999),
                          (IS, "Diluted (in shares)", 2024, 100000)], "shares_outstanding")
    assert got == [(2024, 100000.0, "exact")]
    rows = [(IS, "Diluted (in shares)", 2025, 50), (IS, "CommonStockSharesOutstanding", 2025, 5e8)]
    assert _series(spark, rows, "shares_outstanding") == []
    res = mt.Resolution(_facts(spark, rows), R.MetricRules(["shares_outstanding"]))
    latest = metrics.latest_values(res.series, mt.companies_of(res.facts), ["shares_outstanding"])
    assert [(r.value, r.end_date) for r in latest.collect()] == [(0.0, None)]
    drops = mt.lower_bound_drops(res.best, res.rules).collect()
    assert [(r.metric, r.n_dropped) for r in drops] == [("shares_outstanding", 1)]


def test_fuzzy_scores_containment_threshold_and_loose_match(spark):
    facts = _facts(spark, [(IS, "Revenues", 2025, 10), (CF, "Net cash from investing activities", 2025, 3),
                           (BS, "Short-term debt", 2025, 7)])
    res = mt.Resolution(facts, R.MetricRules())
    best = {(r.metric, r.concept_id): r.score for r in
            res.scores.groupBy("metric", "concept_id").agg({"score": "max"})
            .withColumnRenamed("max(score)", "score").collect()}
    assert best[("revenue", "Revenues")] == 0.85
    assert best[("operating_cash_flow", "Net cash from investing activities")] == 0.60
    assert abs(best[("long_term_debt", "Short-term debt")] - 2 / 3) < 1e-12
    kinds = {r.metric: r.match_kind for r in res.series.collect()}
    assert kinds["short_term_debt"] == "exact" and kinds["long_term_debt"] == "fuzzy"


def test_greedy_assignment_claims_second_label(spark):
    rules = R.MetricRules([R.MetricRequest("m", aliases=["a b", "a b c"], statement_type="")])
    got = _series(spark, [(IS, "a b x", 2025, 1), (IS, "b c y", 2024, 2)], "m", rules)
    assert got == [(2025, 1.0, "fuzzy"), (2024, 2.0, "fuzzy")]


def test_candidate_cap_limits_dates(spark):
    rows = [(IS, "Revenue", 2025, 100 + i, i + 1) for i in range(10)] + [(IS, "Revenue", 2024, 5, 99)]
    assert _series(spark, rows, "revenue", periods=2) == [(2025, 100.0, "exact")]
    assert _series(spark, rows, "revenue", periods=5) == [(2025, 100.0, "exact"), (2024, 5.0, "exact")]


def test_empty_normal_forms_never_match(spark):
    rules = R.MetricRules([R.MetricRequest("m", aliases=["x"], statement_type="")])
    assert _series(spark, [(IS, "(--)", 2025, 1)], "m", rules) == []


def test_metric_requests_expand_every_alias(spark):
    d = data_dir("odd")
    got = metrics.metric_requests(spark, d)
    companies = metrics.fact_store(spark, d).select("cik", "form").distinct().count()
    per_company = sum(len(v) for v in R.METRIC_ALIASES.values())
    assert got.count() == companies * per_company
    dup = got.filter("metric = 'short_term_debt' AND alias = 'Short-term debt'").select("priority")
    assert sorted({r.priority for r in dup.collect()}) == [1, 2]
    keys = {r.alias: r.match_key for r in got.select("alias", "match_key").distinct().collect()}
    assert keys["Long-Term Debt"] == "LongTerm Debt"
    assert keys["Total stockholders’ equity"] == "Total stockholders equity"


def test_alias_keys_agree_with_column_function(spark):
    from valuelake.functions import match_key
    aliases = [a for v in R.METRIC_ALIASES.values() for a in v]
    df = spark.createDataFrame([(a,) for a in aliases], "a string")
    got = [r[0] for r in df.select(match_key("a")).collect()]
    assert got == [R.alias_key(a) for a in aliases]


def _random_facts(seed: int, n_companies: int = 40):
    """Made-up facts: random labels built from metric-like words and punctuation."""
    import random
    rnd = random.Random(seed)
    words = ["net", "Net", "revenue", "Revenue", "sales", "total", "Total", "cash", "operating",
             "Operating", "income", "Income", "debt", "Long", "long", "term", "Short", "per",
             "share", "diluted", "shares", "capital", "expenditures", "equity", "stockholders’",
             "(loss)", "provided", "by", "activities", "tax", "interest", "expense", "-", ",",
             "a", "b", "c"]
    stmts = [IS, BS, CF]
    rows = []
    for c in range(n_companies):
        cik = f"{c:010d}"
        labels = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 5))) for _ in range(12)]
        labels += rnd.sample([a for v in R.METRIC_ALIASES.values() for a in v], 4)
        for line, label in enumerate(labels, start=1):
            stmt = rnd.choice(stmts)
            for year in rnd.sample(range(2015, 2026), rnd.randint(1, 6)):
                value = rnd.choice([rnd.uniform(-1e6, 1e9), 50.0, 100000.0, 0.0])
                rows.append((cik, "10-K", stmt, label, dt.date(year, 12, 31), float(value), line))
    return rows


@pytest.mark.parametrize("scoped", [True, False])
def test_usable_lines_resolve_like_all_lines(spark, scoped):
    """Made-up facts with lost, blank and repeated ones: fewer are kept, and no metric changes."""
    rows = _random_facts(4)
    rows += rows[:50]
    rows += [(*r[:2], *odd, *r[4:]) for r in rows[:9] for odd in ((None, "Revenue"), (IS, None), (IS, ""), (BS, "-"))]
    custom = R.MetricRequest("custom_ab", aliases=["a b", "a b c", "b"], statement_type="")
    rules = R.MetricRules(["revenue", "capex", "cash", *([] if scoped else [custom])])
    facts = spark.createDataFrame(rows, schemas.FACTS)
    usable = mt.usable_lines(facts.withColumn("label", F.concat(F.lit("\u00a0"), "concept_id")), rules).drop("label")
    assert 0 < usable.count() < len(rows)
    want, got = mt.Resolution(facts, rules), mt.Resolution(usable, rules)
    assert rows_of(got.series) == rows_of(want.series)
    assert rows_of(got.assignment) == rows_of(want.assignment)
