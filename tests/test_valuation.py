"""Profiles, scenarios and DCF prices: fixed cases and the plain-Python statement."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from valuelake import schemas
from valuelake.operators import profile as pf
from valuelake.operators import valuation as va
from valuelake.plans import valuation


def _series_rows(cik, rev, ocf, capex, cash, ltd, shares):
    rows = []
    for m, vals in [("revenue", rev), ("operating_cash_flow", ocf), ("capex", capex)]:
        for i, v in enumerate(vals):
            rows.append((cik, "10-K", m, dt.date(2025 - i, 12, 31), float(v), i + 1, m, "exact"))
    for m, v in [("cash", cash), ("long_term_debt", ltd), ("shares_outstanding", shares)]:
        rows.append((cik, "10-K", m, dt.date(2025, 12, 31), float(v), 1, m, "exact"))
    return rows


# Made-up companies: (revenue, operating cash flow, capex, cash, long-term debt, shares),
# newest first, including ones that cannot be valued.
CASES = {
    "A": ([10000, 8000, 6000, 5000], [4000, 3000, 2000, 1500], [-200, -150, -100, -100], 10000, 4000, 1000),
    "B": ([10000, 10500, 11000, 12000], [2000, 3000, 4000, 5000], [-3000, -4000, -3500, -3000], 10000, 4000, 1000),
    "C": ([20000, 18000, 15000], [-1000, -500, 1000], [-500, -400, -300], 10000, 4000, 1000),
    "D": ([50000, 60000, 70000], [5000, 15000, 25000], [-20000, -25000, -20000], 10000, 4000, 1000),
    "F": ([100, 90], [30, 25], [-10, -10], 100, 50, 10),
    "NOCAPEX": ([100, 90], [30, 25], [], 0, 0, 1),
    "NEGROOT": ([-10, 50, 100], [5, 5, 5], [-1, -1, -1], 0, 0, 1),
    "ZEROREV": ([0, 50], [5, 5], [-1, -1], 0, 0, 1),
}
# Prices (Average, Optimistic, Pessimistic) stated for the fixed cases.
EXPECTED = {
    "A": ("Fabless", 109.079780, 218.349668, 48.024275),
    "B": ("IDM/Foundry", 40.837465, 73.184756, 24.778495),
    "C": ("Fabless", 108.795645, 197.632217, 55.530346),
    "D": ("IDM/Foundry", 180.187324, 341.923781, 99.892477),
    "F": ("Fabless", 48.923002, 82.925053, 27.908166),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [r for k, v in CASES.items() for r in _series_rows(k, *v)]
    series = spark.createDataFrame(rows, schemas.SERIES)
    companies = spark.createDataFrame([(k, "10-K") for k in [*CASES, "E"]], "cik string, form string")
    return pf.company_profiles(pf.with_measures(pf.valuation_inputs(series)), companies).cache()


def test_fixed_case_prices(profiles):
    got = {(r.cik, r.scenario): (r.business_model, r.price)
           for r in va.value_companies(profiles).collect()}
    for cik, (model, avg, opt, pes) in EXPECTED.items():
        for name, want in [("Average", avg), ("Optimistic", opt), ("Pessimistic", pes)]:
            m, p = got[(cik, name)]
            assert m == model
            assert p == pytest.approx(want, abs=1e-6)


def test_statuses(profiles):
    status = {r.cik: r.status for r in profiles.collect()}
    assert status == {"A": "ok", "B": "ok", "C": "ok", "D": "ok", "F": "ok", "E": "insufficient_data",
                      "NOCAPEX": "missing_capex", "NEGROOT": "bad_revenue", "ZEROREV": "bad_revenue"}
    rows = va.value_companies(profiles).filter("cik = 'E'").collect()
    assert len(rows) == 1 and rows[0].price is None and rows[0].scenario is None


def test_five_year_custom_scenario_breakdown(spark, profiles):
    grid = spark.createDataFrame([("five", 0.10, 0.10, 0.20, 0.20, 0.03)], schemas.SCENARIO_GRID)
    ok = profiles.filter("cik = 'F'").crossJoin(grid)
    r = va.price_breakdown(ok, years=5).collect()[0]
    assert r.sum_pv_fcf == pytest.approx(91.510354, abs=1e-6)
    assert r.pv_terminal == pytest.approx(242.021393, abs=1e-6)
    assert r.price == pytest.approx(38.353175, abs=1e-6)


def test_equal_wacc_and_growth_gives_null_price(spark, profiles):
    grid = spark.createDataFrame([("flat", 0.03, 0.05, 0.2, 0.2, 0.03), ("low", 0.02, 0.05, 0.2, 0.2, 0.03)],
                                 schemas.SCENARIO_GRID)
    got = {r.scenario: r.price for r in va.value_scenarios(profiles.filter("cik = 'A'"), grid).collect()}
    assert got["flat"] is None
    assert got["low"] is not None


def test_schedule_agrees_with_price(spark, profiles):
    sc = va.generate_scenarios(profiles)
    sched = va.cash_flow_schedule(sc).groupBy("cik", "scenario").sum("pv_fcf")
    parts = va.price_breakdown(sc).select("cik", "scenario", "sum_pv_fcf")
    for r in sched.join(parts, ["cik", "scenario"]).collect():
        assert r["sum(pv_fcf)"] == pytest.approx(r.sum_pv_fcf, rel=1e-12)
    assert sc.count() == 15


# Worked out by hand: revenue, operating cash flow and capex, newest first, then growth, mean
# and newest margin, and capital intensity.
MEASURES = {
    "steady": ([121, 110, 100], [40, 30, 25], [-3.7, -8, -5], (0.1, (0.3 + 0.2 + 0.2) / 3, 0.3, 3.7 / 121)),
    "tenfold": ([1000, 100], [300, 20], [100, 10], (0.6, 0.15, 0.2, 0.1)),
    "collapse": ([50, 100], [20, 50], [-10, -50], (-0.1, 0.1, 0.2, 0.2)),
    "from loss": ([50, -100], [20, 50], [-10, -50], (0, 0.1, 0.2, 0.2)),
    "short": ([144, 120, 100], [72], [-36], (0.2, 0.25, 0.25, 0.25)),
}


def test_measures_worked_out_by_hand(spark):
    rows = [r for name, case in MEASURES.items() for r in _series_rows(name, *case[:3], 1, 2, 3)]
    companies = spark.createDataFrame([(name, "10-K") for name in MEASURES], "cik string, form string")
    series = spark.createDataFrame(rows, schemas.SERIES)
    found = {r.cik: r for r in pf.company_profiles(pf.with_measures(pf.valuation_inputs(series)), companies).collect()}
    for name, (*_, want) in MEASURES.items():
        r = found[name]
        assert (r.cagr, r.avg_margin, r.latest_margin, r.capex_to_rev) == pytest.approx(want)
        assert (r.status, r.cash, r.debt, r.shares) == ("ok", 1, 2, 3)
        assert r.business_model == ("IDM/Foundry" if want[3] > 0.1 else "Fabless")


def test_assumptions_worked_out_by_hand(spark):
    profiles = spark.createDataFrame(
        [("light", "ok", "Fabless", 0.1, 0.1), ("heavy", "ok", "IDM/Foundry", 0.01, 0.3), ("none", "bad_revenue", None, None, None)],
        "cik string, status string, business_model string, cagr double, avg_margin double")
    found = {(r.cik, r.scenario): tuple(r[c] for c in va.SCENARIO_COLUMNS) for r in va.generate_scenarios(profiles).collect()}
    want = {  # wacc, growth_start, margin_start, margin_end, terminal_growth
        ("light", "Average"): (0.105, 0.1, 0.2, 0.25, 0.03), ("light", "Optimistic"): (0.095, 0.13, 0.24, 0.2875, 0.04),
        ("light", "Pessimistic"): (0.115, 0.05, 0.16, 0.2, 0.02), ("heavy", "Average"): (0.085, 0.03, 0.3, 0.22, 0.03),
        ("heavy", "Optimistic"): (0.075, 0.039, 0.36, 0.253, 0.04), ("heavy", "Pessimistic"): (0.095, 0.015, 0.24, 0.176, 0.02)}
    assert set(found) == set(want)
    for key, values in want.items():
        assert found[key] == pytest.approx(values)
