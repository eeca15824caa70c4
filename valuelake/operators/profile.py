"""Company valuation profiles from resolved metric series.

A profile needs each company's newest four revenue, operating-cash-flow and capex
values plus its latest cash, long-term debt and share count. One aggregate per
company gathers them into short arrays ordered by recency (at most four
elements each), and every measure is computed from those arrays in a single
projection: no further shuffles, and sums run in recency order so results do
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelake.functions import pad_cik

VALUATION_PERIODS = 4
CAPEX_CUTOFF = 0.10
GROWTH_FLOOR, GROWTH_CAP = -0.10, 0.60
FLOW_METRICS = ["revenue", "operating_cash_flow", "capex"]
POINT_METRICS = {"cash": "cash", "long_term_debt": "debt", "shares_outstanding": "shares"}


def _points(metric: str) -> Column:
    item = F.struct(F.col("pos"), F.col("value"), F.col("end_date"))
    keep = (F.col("metric") == metric) & (F.col("pos") <= VALUATION_PERIODS)
    return F.array_sort(F.collect_list(F.when(keep, item)))


def valuation_inputs(series: DataFrame) -> DataFrame:
    """Per company: recency-ordered arrays ``rev``, ``ocf``, ``capex`` and latest points.

    ``cash``, ``debt`` (long-term debt only) and ``shares`` are pos-1 values, 0.0
    when the metric did not resolve.
    """
    wanted = FLOW_METRICS + list(POINT_METRICS)
    s = series.filter(F.col("metric").isin(wanted))
    latest = [F.coalesce(F.max(F.when((F.col("metric") == m) & (F.col("pos") == 1), F.col("value"))),
                         F.lit(0.0)).alias(alias)
              for m, alias in POINT_METRICS.items()]
    return s.groupBy("cik", "form").agg(
        _points("revenue").alias("rev"), _points("operating_cash_flow").alias("ocf"),
        _points("capex").alias("capex"), *latest)


def _pairs_expr() -> Column:
    """Recency-rank pairs (revenue, ocf, capex) up to the shortest series."""
    n = F.least(F.size("rev"), F.size("ocf"), F.size("capex"))
    idx = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))

    def pair(p):
        r, o, c = F.try_element_at("rev", p), F.try_element_at("ocf", p), F.try_element_at("capex", p)
        fcf = o["value"] - F.abs(c["value"])
        return F.struct(
            p.alias("pos"), r["end_date"].alias("rev_end_date"),
            o["end_date"].alias("ocf_end_date"), c["end_date"].alias("capex_end_date"),
            r["value"].alias("revenue"), o["value"].alias("ocf"), c["value"].alias("capex"),
            fcf.alias("fcf"), F.try_divide(fcf, r["value"]).alias("margin"))
    return F.transform(idx, pair)


def with_measures(inputs: DataFrame) -> DataFrame:
    """Adds growth, margin and capital-intensity measures to ``valuation_inputs`` rows."""
    n = F.size("rev")
    r1 = F.try_element_at("rev", F.lit(1))["value"]
    rn = F.try_element_at("rev", F.lit(-1))["value"]
    ratio = F.try_divide(r1, rn)
    root = F.pow(ratio, F.lit(1.0) / (n - 1).cast("double")) - F.lit(1.0)
    no_root = (ratio < 0) & (n >= 3)
    raw = F.when(n < 2, F.lit(None).cast("double")).when(no_root, F.lit(None).cast("double")) \
        .when(rn > 0, root).otherwise(F.lit(0.0))
    # greatest() and least() skip nulls, so unknown growth has to stay out of them.
    cagr = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(GROWTH_FLOOR)), F.lit(GROWTH_CAP)))

    df = inputs.withColumn("pairs", _pairs_expr())
    n_pairs = F.size("pairs")
    zero_rev = F.exists("pairs", lambda p: p["revenue"] == 0)
    total = F.aggregate("pairs", F.lit(0.0), lambda acc, p: acc + p["margin"])
    avg_margin = F.when(zero_rev | (n_pairs == 0), F.lit(None).cast("double")).otherwise(total / n_pairs)
    latest_margin = F.when(zero_rev | (n_pairs == 0), F.lit(None).cast("double")) \
        .otherwise(F.try_element_at("pairs", F.lit(1))["margin"])
    c1 = F.try_element_at("capex", F.lit(1))["value"]
    has_rc = (n > 0) & (F.size("capex") > 0)
    capex_to_rev = F.when(has_rc, F.try_divide(F.abs(c1), r1))
    model = F.when(capex_to_rev.isNull(), F.lit(None).cast("string")) \
        .when(capex_to_rev > F.lit(CAPEX_CUTOFF), F.lit("IDM/Foundry")).otherwise(F.lit("Fabless"))
    return df.select(
        "*",
        n.alias("n_rev"), r1.alias("latest_revenue"), rn.alias("oldest_revenue"),
        cagr.alias("cagr"), no_root.alias("no_root"),
        n_pairs.alias("n_pairs"), zero_rev.alias("zero_revenue_pair"),
        avg_margin.alias("avg_margin"), latest_margin.alias("latest_margin"),
        capex_to_rev.alias("capex_to_rev"), model.alias("business_model"))


def newest_revenue_date() -> Column:
    """Date of the newest revenue of ``valuation_inputs`` rows; null if there is none."""
    return F.try_element_at("rev", F.lit(1))["end_date"]


def revenue_growth(measures: DataFrame) -> DataFrame:
    """Compound revenue growth over the newest periods, clamped to [-0.10, 0.60]."""
    return (measures.filter(F.col("n_rev") > 0)
            .select("cik", "form", F.col("n_rev").cast("int").alias("n_periods"),
                    "latest_revenue", "oldest_revenue", "cagr"))


def fcf_margins(measures: DataFrame) -> DataFrame:
    """Free-cash-flow margins of recency-rank pairs, one row per company and pair."""
    return (measures.select("cik", "form", F.explode("pairs").alias("p"))
            .select("cik", "form", F.col("p.pos").cast("int").alias("pos"), "p.rev_end_date",
                    "p.revenue", "p.ocf", "p.capex", "p.fcf", "p.margin"))


def misaligned_pairs(measures: DataFrame) -> DataFrame:
    """Recency-rank pairs whose revenue, cash-flow and capex dates are not all equal."""
    p = (measures.select("cik", "form", F.explode("pairs").alias("p"))
         .select("cik", "form", F.col("p.pos").cast("int").alias("pos"),
                 F.col("p.rev_end_date").alias("revenue_end_date"),
                 F.col("p.ocf_end_date").alias("ocf_end_date"),
                 F.col("p.capex_end_date").alias("capex_end_date")))
    same = ((F.col("revenue_end_date") == F.col("ocf_end_date"))
            & (F.col("ocf_end_date") == F.col("capex_end_date")))
    return p.filter(~same)


def fcf_margins_by_date(series: DataFrame) -> DataFrame:
    """Revenue, cash flow and capex paired on equal dates (newest four of each)."""
    s = series.filter(F.col("pos") <= VALUATION_PERIODS)
    wide = (s.filter(F.col("metric").isin(FLOW_METRICS))
            .groupBy("cik", "form", "end_date")
            .pivot("metric", FLOW_METRICS).agg(F.first("value")))
    wide = wide.dropna(subset=FLOW_METRICS)
    fcf = F.col("operating_cash_flow") - F.abs(F.col("capex"))
    return wide.select("cik", "form", "end_date", F.col("revenue"),
                       F.col("operating_cash_flow").alias("ocf"), F.col("capex"),
                       fcf.alias("fcf"), F.try_divide(fcf, F.col("revenue")).alias("margin"))


def margin_summary(measures: DataFrame) -> DataFrame:
    """Mean and newest free-cash-flow margin per company with at least one pair."""
    return (measures.filter(F.col("n_pairs") > 0)
            .select("cik", "form", F.col("n_pairs").cast("int").alias("n_pairs"),
                    "avg_margin", "latest_margin"))


def business_model_classes(measures: DataFrame) -> DataFrame:
    """Capital-heavy (IDM/Foundry) or capital-light (Fabless) by newest capex/revenue."""
    return (measures.filter((F.col("n_rev") > 0) & (F.size("capex") > 0))
            .select("cik", "form", "capex_to_rev", "business_model"))


def universe(companies: DataFrame, form: str = "10-K") -> DataFrame:
    """Company keys (cik padded to 10, form) from the company table, repeats once."""
    return companies.select(pad_cik("cik").alias("cik"), F.lit(form).alias("form")).distinct()


def company_profiles(measures: DataFrame, companies: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """One profile per company of the universe with a status saying if it can be valued.

    Status, first that applies: insufficient_data (under two revenue periods or no
    operating cash flow), missing_capex, bad_revenue (growth has no real root, or a
    paired revenue is zero), else ok. Measures are null unless ok; further columns of
    ``companies`` and those named in ``known`` come as they are.
    """
    m = companies.join(measures, ["cik", "form"], "left")
    n_rev = F.coalesce(F.col("n_rev"), F.lit(0))
    n_ocf = F.coalesce(F.size("ocf"), F.lit(0))
    n_cap = F.coalesce(F.size("capex"), F.lit(0))
    status = (F.when((n_rev < 2) | (n_ocf == 0), F.lit("insufficient_data"))
              .when(n_cap == 0, F.lit("missing_capex"))
              .when(F.col("no_root") | F.col("zero_revenue_pair"), F.lit("bad_revenue"))
              .otherwise(F.lit("ok")))
    m = m.withColumn("status", status)
    ok = F.col("status") == "ok"

    def only_ok(c: str):
        return F.when(ok, F.col(c)).alias(c)

    return m.select(
        "cik", "form", ok.alias("valid"), "status", only_ok("business_model"),
        F.when(ok, F.col("latest_revenue")).alias("last_revenue"),
        only_ok("cagr"), only_ok("avg_margin"), only_ok("latest_margin"),
        only_ok("cash"), only_ok("debt"), only_ok("shares"), only_ok("capex_to_rev"),
        *[c for c in companies.columns if c not in ("cik", "form")], *known)
