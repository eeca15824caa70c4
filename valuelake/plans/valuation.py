"""Valuation jobs: profiles, scenarios and discounted-cash-flow prices for all companies.

Profiles come from the resolved metric series of the annual fact store (newest
four periods of revenue, operating cash flow and capex; latest cash, long-term
debt and share count). Every company of the company table gets a status, and
companies that cannot be valued never stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake.operators import history as hs
from valuelake.operators import matching as mt
from valuelake.operators import peers as pr
from valuelake.operators import profile as pf
from valuelake.operators import simulation as sm
from valuelake.operators import valuation as va
from valuelake.plans.metrics import resolution, rules_for
from valuelake.sources.staging import staged
from valuelake.sources.tables import read_table

PROFILE_METRICS = ["revenue", "operating_cash_flow", "capex", "cash", "long_term_debt",
                   "shares_outstanding"]


def valuation_series(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Resolved series of the six metrics a valuation reads (periods 5 requested)."""
    return resolution(spark, data_dir, periods=5, rules=rules_for(PROFILE_METRICS), store_root=store_root).series


def measures(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Growth, margins and capital intensity of every company, with the series beneath them."""
    return pf.with_measures(pf.valuation_inputs(valuation_series(spark, data_dir, store_root)))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound revenue growth over each company's newest four annual periods."""
    return pf.revenue_growth(measures(spark, data_dir))


def fcf_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-cash-flow margins of revenue, cash flow and capex paired by recency rank."""
    return pf.fcf_margins(measures(spark, data_dir))


def fcf_margins_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-cash-flow margins of revenue, cash flow and capex paired on equal dates."""
    return pf.fcf_margins_by_date(valuation_series(spark, data_dir))


def misaligned_cash_flow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-rank pairs that mix years: their three dates differ."""
    return pf.misaligned_pairs(measures(spark, data_dir))


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and newest free-cash-flow margin per company."""
    return pf.margin_summary(measures(spark, data_dir))


def business_model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fabless or IDM/Foundry by newest capex-to-revenue ratio."""
    return pf.business_model_classes(measures(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Valuation profile and status of every company in the company table."""
    companies = pf.universe(read_table(spark, data_dir, "companies"))
    return pf.company_profiles(measures(spark, data_dir, store_root), companies)


def scenario_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, optimistic and pessimistic assumptions of every valid company."""
    return va.generate_scenarios(company_profiles(spark, data_dir)).select(
        "cik", "form", "scenario", *va.SCENARIO_COLUMNS)


def value_companies(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Share price of every company under three generated scenarios, or its status."""
    return va.value_companies(company_profiles(spark, data_dir, store_root))


def value_custom_scenarios(spark: SparkSession, data_dir: str, years: int = va.YEARS,
                           store_root: str | None = None) -> DataFrame:
    """Price of every valid company under each scenario of the grid, projected over ``years``."""
    grid = read_table(spark, data_dir, "scenario_grid")
    return va.value_scenarios(company_profiles(spark, data_dir, store_root), grid, years)


def horizon_sensitivity(spark: SparkSession, data_dir: str,
                        horizons: tuple[int, ...] = (5, 10, 15, 20)) -> DataFrame:
    """Prices under each scenario of the grid for several horizons, and the terminal value's share."""
    grid = read_table(spark, data_dir, "scenario_grid")
    return va.horizon_sensitivity(company_profiles(spark, data_dir), grid, horizons)


def simulate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of each valid company's price when all assumptions vary between the scenarios."""
    return sm.simulate_prices(company_profiles(spark, data_dir))


def _profiles_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per annual filing, from what was known when it was filed."""
    filings = hs.annual_filings(read_table(spark, data_dir, "filings"))
    rules = rules_for(PROFILE_METRICS)
    lines = mt.usable_lines(read_table(spark, data_dir, "statement_lines"), rules)
    series = mt.Resolution(hs.facts_as_known(lines, filings), rules).series
    known = pf.with_measures(pf.valuation_inputs(series)).withColumn("revenue_date", pf.newest_revenue_date())
    views = filings.select(F.col("accession").alias("cik"), "form", F.col("cik").alias("company"), "filed")
    return pf.company_profiles(known, views, ["latest_revenue", "revenue_date"])


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario prices of every company as of each of its annual filings."""
    kept = ["company", "filed", "latest_revenue", "revenue_date"]
    return va.value_companies(_profiles_as_known(spark, data_dir), keep=kept).select(
        F.col("company").alias("cik"), F.col("cik").alias("accession"), "filed", "status", "business_model",
        F.col("latest_revenue").alias("last_revenue"), "revenue_date", "scenario", "price")


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each scenario's projected revenue missed what companies later reported."""
    profiles = staged(_profiles_as_known(spark, data_dir), "profiles")
    return hs.error_summary(hs.projection_errors(profiles))


def cash_flow_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year projected revenue, margin and discounted cash flow per generated scenario."""
    sc = va.generate_scenarios(company_profiles(spark, data_dir))
    return va.cash_flow_schedule(sc).select(
        "cik", "form", "scenario", "year", "growth", "margin", "revenue", "fcf", "pv_fcf")


def dcf_price_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each generated scenario price split into flows, terminal value and equity value."""
    sc = va.generate_scenarios(company_profiles(spark, data_dir))
    return va.price_breakdown(sc).select(
        "cik", "form", "scenario", "sum_pv_fcf", "terminal_value", "pv_terminal",
        "enterprise_value", "equity_value", "shares", "price")


def scenario_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pessimistic, average and optimistic prices side by side, with the spread."""
    return va.price_spread(company_profiles(spark, data_dir))


def valuation_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per valuation status and business model."""
    return (company_profiles(spark, data_dir).groupBy("status", "business_model")
            .agg(F.count(F.lit(1)).alias("n_companies")))


PEER_MEASURES = ["cagr", "avg_margin", "capex_to_rev"]


def peer_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of growth, margin and capex intensity.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    partial summaries, so a large peer group never gathers into one list; with
    accuracy 10000 the rank error is at most 1/10000 of the group.
    """
    ok = company_profiles(spark, data_dir).filter(F.col("status") == "ok")
    long = ok.unpivot(["business_model"], PEER_MEASURES, "measure", "value")
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = long.groupBy("business_model", "measure").agg(
        F.count(F.lit(1)).alias("n_companies"), q.alias("q"))
    return out.select("business_model", "measure", "n_companies",
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def closest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five companies most like each valid company in growth, margin and capital spending."""
    ok = company_profiles(spark, data_dir).filter(F.col("status") == "ok")
    return pr.closest_peers(ok.select("cik", *PEER_MEASURES), PEER_MEASURES)
