"""Scenario generation and discounted-cash-flow pricing as row-local expressions.

Scenarios are generated inside each profile row (an array of three structs), and
the ten-year projection is an ``aggregate`` over ``sequence(1, years)``: pricing
adds no shuffle after the profile aggregate, and every company is priced in the
same job. Arithmetic follows the sequential definition step by step (revenue
compounds year by year, discounted flows are summed in year order), so prices
are reproducible to the last bit across partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelake.functions import fade, present_value, share_price, terminal_value

YEARS = 10
SCENARIO_COLUMNS = ["wacc", "growth_start", "margin_start", "margin_end", "terminal_growth"]
SCENARIO_NAMES = ["Average", "Optimistic", "Pessimistic"]

# Floors and discount rate per business model: (start-margin floor, end margin rule, wacc).
FABLESS_MARGIN_FLOOR, FABLESS_END_FLOOR, FABLESS_WACC = 0.20, 0.25, 0.105
IDM_MARGIN_FLOOR, IDM_END_MARGIN, IDM_WACC = 0.05, 0.22, 0.085
GROWTH_FLOOR = 0.03

_YEAR = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("growth", T.DoubleType()),
    T.StructField("margin", T.DoubleType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("fcf", T.DoubleType()), T.StructField("pv_fcf", T.DoubleType()),
])


def _lit(x: float) -> Column:
    return F.lit(float(x))


def scenario_array() -> Column:
    """The three generated scenarios of a profile row (needs business_model, cagr, avg_margin)."""
    fabless = F.col("business_model") == "Fabless"
    g = F.greatest(_lit(GROWTH_FLOOR), F.col("cagr"))
    m0 = F.when(fabless, F.greatest(_lit(FABLESS_MARGIN_FLOOR), F.col("avg_margin"))) \
        .otherwise(F.greatest(_lit(IDM_MARGIN_FLOOR), F.col("avg_margin")))
    m1 = F.when(fabless, F.greatest(_lit(FABLESS_END_FLOOR), m0)).otherwise(_lit(IDM_END_MARGIN))
    w = F.when(fabless, _lit(FABLESS_WACC)).otherwise(_lit(IDM_WACC))

    def sc(name, wacc, gs, ms, me, tg):
        return F.struct(F.lit(name).alias("scenario"), wacc.alias("wacc"), gs.alias("growth_start"),
                        ms.alias("margin_start"), me.alias("margin_end"), tg.alias("terminal_growth"))
    return F.array(
        sc("Average", w, g, m0, m1, _lit(0.03)),
        sc("Optimistic", w - _lit(0.01), g * _lit(1.3), m0 * _lit(1.2), m1 * _lit(1.15), _lit(0.04)),
        sc("Pessimistic", w + _lit(0.01), g * _lit(0.5), m0 * _lit(0.8), m1 * _lit(0.8), _lit(0.02)),
    )


def generate_scenarios(profiles: DataFrame) -> DataFrame:
    """Average, optimistic and pessimistic assumptions for every ok profile."""
    ok = profiles.filter(F.col("status") == "ok")
    return (ok.select("*", F.explode(scenario_array()).alias("_s"))
            .select(*[c for c in ok.columns], "_s.*"))


def projection(years: int | Column = YEARS, last_revenue: str = "last_revenue") -> Column:
    """Yearly schedule (growth, margin, revenue, fcf, pv_fcf) for t = 1..years.

    Needs columns wacc, growth_start, margin_start, margin_end, terminal_growth.
    ``years`` may be a column, so that rows differ in their horizon.
    """
    if isinstance(years, int):
        if years < 1:
            raise ValueError("years must be at least 1")
        years = F.lit(years)
    gs, tg = F.col("growth_start"), F.col("terminal_growth")
    ms, me, w = F.col("margin_start"), F.col("margin_end"), F.col("wacc")
    init = F.struct(F.col(last_revenue).cast("double").alias("rev"),
                    F.array().cast(T.ArrayType(_YEAR)).alias("rows"))

    def step(acc, t):
        growth = fade(gs, tg, t, years)
        margin = fade(ms, me, t, years)
        rev = acc["rev"] * (F.lit(1.0) + growth)
        fcf = rev * margin
        row = F.struct(t.alias("year"), growth.alias("growth"), margin.alias("margin"),
                       rev.alias("revenue"), fcf.alias("fcf"),
                       present_value(fcf, w, t).alias("pv_fcf"))
        return F.struct(rev.alias("rev"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    return F.aggregate(F.sequence(F.lit(1), years), init, step)["rows"]


def price_breakdown(scenarios: DataFrame, years: int | Column = YEARS) -> DataFrame:
    """Adds sum_pv_fcf, terminal_value, pv_terminal, enterprise_value, equity_value, price.

    ``scenarios`` needs last_revenue, cash, debt, shares and the scenario columns.
    The terminal value and everything after it are null when wacc equals the
    terminal growth.
    """
    df = scenarios.withColumn("_rows", projection(years))
    sum_pv = F.aggregate("_rows", F.lit(0.0), lambda acc, r: acc + r["pv_fcf"])
    last_fcf = F.try_element_at("_rows", F.lit(-1))["fcf"]
    tv = terminal_value(last_fcf, "wacc", "terminal_growth")
    pv_tv = present_value(tv, "wacc", years if isinstance(years, Column) else F.lit(years))
    ev = sum_pv + pv_tv
    return (df.withColumn("sum_pv_fcf", sum_pv)
            .withColumn("terminal_value", tv)
            .withColumn("pv_terminal", pv_tv)
            .withColumn("enterprise_value", ev)
            .withColumn("equity_value", F.col("enterprise_value") + F.col("cash") - F.col("debt"))
            .withColumn("price", share_price("enterprise_value", "cash", "debt", "shares"))
            .drop("_rows"))


def cash_flow_schedule(scenarios: DataFrame, years: int = YEARS) -> DataFrame:
    """One row per scenario and projected year."""
    keys = [c for c in ("cik", "form", "scenario") if c in scenarios.columns]
    return (scenarios.select(*keys, F.explode(projection(years)).alias("y"))
            .select(*keys, "y.*"))


def value_scenarios(profiles: DataFrame, grid: DataFrame, years: int = YEARS) -> DataFrame:
    """Price every ok company under each user-supplied scenario of ``grid``.

    Every company meets every scenario, so the output is the product of the two.
    """
    ok = profiles.filter(F.col("status") == "ok")
    priced = price_breakdown(ok.crossJoin(grid.select("scenario", *SCENARIO_COLUMNS)), years)
    return priced.select("cik", "form", "scenario", "price")


def horizon_sensitivity(profiles: DataFrame, grid: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Price every ok company under each scenario of ``grid`` for each number of projected years.

    ``terminal_share`` is the part of the enterprise value that lies beyond the projection.
    """
    ok = profiles.filter(F.col("status") == "ok").crossJoin(grid.select("scenario", *SCENARIO_COLUMNS))
    rows = ok.withColumn("years", F.explode(F.array(*[F.lit(n) for n in horizons])))
    share = F.try_divide("pv_terminal", "enterprise_value").alias("terminal_share")
    return price_breakdown(rows, F.col("years")).select("cik", "form", "scenario", "years", "price", share)


def value_companies(profiles: DataFrame, years: int = YEARS, keep: Sequence[str] = ()) -> DataFrame:
    """Three generated scenario prices per ok company; one status row per other company.

    A single pass: ok rows explode into their three scenarios, other rows keep
    one row with null scenario columns (``explode_outer`` of a null array).
    Columns of ``profiles`` that ``keep`` names come last.
    """
    ok = F.col("status") == "ok"
    rows = (profiles.select("*", F.explode_outer(F.when(ok, scenario_array())).alias("_s"))
            .select(*profiles.columns, "_s.*"))
    priced = price_breakdown(rows, years)
    return priced.select(
        "cik", "form", "status", F.when(ok, F.col("business_model")).alias("business_model"),
        "scenario", *SCENARIO_COLUMNS, F.when(ok, F.col("price")).alias("price"), *keep)


def price_spread(profiles: DataFrame, years: int = YEARS) -> DataFrame:
    """Pessimistic, average and optimistic price side by side per ok company.

    The three prices come from one profile row; regrouping them is keyed on the
    profile's own key, which the profile is already partitioned by.
    """
    priced = price_breakdown(generate_scenarios(profiles), years)
    wide = priced.groupBy("cik", "form", "business_model").agg(
        *[F.max(F.when(F.col("scenario") == n, F.col("price"))).alias(n.lower())
          for n in SCENARIO_NAMES])
    return wide.select("cik", "form", "business_model", "pessimistic", "average", "optimistic",
                       (F.col("optimistic") - F.col("pessimistic")).alias("spread"))
