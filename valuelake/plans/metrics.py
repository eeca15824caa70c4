"""Jobs that resolve standard metrics from the fact store.

Jobs read a fact store: the one at ``store_root`` where that is given, else one
built from the data folder, which all jobs of a Spark application share until new
files land.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from valuelake import rules as R
from valuelake.operators import aliases as al
from valuelake.operators import labels as lb
from valuelake.operators import matching as mt
from valuelake.operators import statements as st
from valuelake.operators import trends as tr
from valuelake.plans.fundamentals import build_facts
from valuelake.session import run_dir
from valuelake.sources.fact_store import FactStore
from valuelake.sources.tables import files_state, read_statement_ids, read_table, table_path

_STORES: dict[tuple, tuple] = {}


def fact_store(spark: SparkSession, data_dir: str, form: str = "10-K",
               n_filings: int = 5, store_root: str | None = None) -> DataFrame:
    """The facts of ``data_dir`` for ``form``, or those of the store kept at ``store_root``.

    Without ``store_root`` a store is built on first use in this application, and
    again whenever the landed statements or filings have changed since.
    """
    if store_root is not None:
        return FactStore(spark, store_root).read().filter(F.col("form") == form)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), form, n_filings)
    state = tuple(files_state(spark, table_path(data_dir, t)) for t in ("filings", "statement_lines"))
    built, root = _STORES.get(key, (None, None))
    if built != state or FactStore(spark, root).latest_version() is None:
        root = run_dir(spark, f"fact-store-{form.replace('/', '_')}")
        build_facts(spark, data_dir, root, form=form, n_filings=n_filings)
        _STORES[key] = (state, root)
    return FactStore(spark, root).read()


_RULES: dict[tuple, R.MetricRules] = {}


def rules_for(metrics: list[str] | None = None) -> R.MetricRules:
    """Built-in rules of ``metrics`` (default: all twelve), one object per metric set."""
    key = tuple(metrics or R.STANDARD_METRICS)
    if key not in _RULES:
        _RULES[key] = R.MetricRules(list(key))
    return _RULES[key]


def resolution(spark: SparkSession, data_dir: str, periods: int = 5,
               rules: R.MetricRules | None = None, form: str = "10-K",
               threshold: float = 0.60, store_root: str | None = None) -> mt.Resolution:
    facts = fact_store(spark, data_dir, form, store_root=store_root)
    return mt.Resolution(facts, rules or rules_for(), periods, threshold)


def metric_series(spark: SparkSession, data_dir: str, periods: int = 5, threshold: float = 0.60,
                  store_root: str | None = None) -> DataFrame:
    """Twelve standard metrics per company as newest-first series (exact, else fuzzy).

    ``threshold`` is the least score of a fuzzy match.
    """
    return resolution(spark, data_dir, periods, threshold=threshold, store_root=store_root).series


def latest_periods_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric series for a two-period request (candidate cap of 10 rows)."""
    return metric_series(spark, data_dir, periods=2)


def quarterly_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric series from each company's five newest quarterly (10-Q) filings."""
    return resolution(spark, data_dir, form="10-Q").series


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main flows over the twelve months up to every annual and quarterly period end."""
    rules = rules_for(tr.FLOWS)
    return tr.trailing_twelve_months(resolution(spark, data_dir, rules=rules).series,
                                     resolution(spark, data_dir, 8, rules, form="10-Q").series)


CUSTOM_REQUESTS = [
    R.MetricRequest("gross_profit", aliases=["Gross profit", "Gross margin"], statement_type=""),
    R.MetricRequest("research_and_development"),
    R.MetricRequest("capex", aliases=["Capital expenditures"]),
]


def custom_metric_series(spark: SparkSession, data_dir: str,
                         requests: list[R.MetricRequest] | None = None, threshold: float = 0.60,
                         store_root: str | None = None) -> DataFrame:
    """Series for caller-defined metrics: own aliases and statement scope.

    The default requests show each kind of override: a new metric with its own
    aliases on every statement, an unknown metric matched by its own name, and a
    built-in metric with a replaced alias list.
    """
    rules = R.MetricRules(requests or CUSTOM_REQUESTS)
    return resolution(spark, data_dir, rules=rules, threshold=threshold, store_root=store_root).series


def metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per company, metric and alias with the alias's match key."""
    facts = fact_store(spark, data_dir)
    return mt.metric_requests(mt.companies_of(facts), R.MetricRules())


def label_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-match key of every distinct label in the fact store."""
    return lb.label_match_keys(fact_store(spark, data_dir))


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-matching normal form of every distinct label in the fact store."""
    return lb.normalized_labels(fact_store(spark, data_dir))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and statement, one representative raw label per normal form."""
    return lb.label_vocabulary(fact_store(spark, data_dir))


def exact_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose label key equals a metric alias key on the metric's home statement."""
    return resolution(spark, data_dir).exact


def fuzzy_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-alias scores for company-metrics that found no exact match."""
    return resolution(spark, data_dir).scores


def fuzzy_label_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy one-to-one assignment of labels to aliases."""
    return resolution(spark, data_dir).assignment


def metric_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched fact: exact matches, else facts under assigned fuzzy labels."""
    return resolution(spark, data_dir).matches


def capped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 25 matched rows per company-metric, numbered ``rank``."""
    return resolution(spark, data_dir).capped


def best_label_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matched value per company, metric and date, from the best alias."""
    return resolution(spark, data_dir).best


def bounded_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen values inside their metric's bounds; dropped dates stay missing.

    The number of rows each lower bound drops is recorded in the observation
    ``lower_bound_drops`` attached to the result (see ``bound_drop_report``).
    """
    res = resolution(spark, data_dir)
    obs = Observation("lower_bound_drops")
    out = mt.apply_bounds(res.best, res.rules, obs)
    out.lower_bound_drops = obs
    return out


def bound_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped by each metric's lower bound, as a table."""
    res = resolution(spark, data_dir)
    return mt.lower_bound_drops(res.best, res.rules)


def company_metric_grid(companies: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per company and metric, generated in place (no join)."""
    names = F.array(*[F.lit(m) for m in metrics])
    return companies.select("cik", "form", F.explode(names).alias("metric"))


def latest_values(series: DataFrame, companies: DataFrame, metrics: list[str]) -> DataFrame:
    """Newest value per company and metric; 0.0 and a null date when unresolved."""
    grid = company_metric_grid(companies, metrics)
    first = series.filter(F.col("pos") == 1).select("cik", "form", "metric", "value", "end_date")
    return (grid.join(first, ["cik", "form", "metric"], "left")
            .select("cik", "form", "metric",
                    F.coalesce("value", F.lit(0.0)).alias("value"), "end_date"))


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's newest value of every standard metric, or 0.0."""
    res = resolution(spark, data_dir)
    return latest_values(res.series, mt.companies_of(res.facts), res.rules.metrics)


INCOME_METRICS = ["revenue", "operating_income", "net_income", "interest_expense", "tax_expense"]
BALANCE_METRICS = ["cash", "equity", "long_term_debt", "short_term_debt"]


def income_statement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-statement series; revenue is reported under the name 'revenues'."""
    s = resolution(spark, data_dir, rules=rules_for(INCOME_METRICS)).series
    return s.select("cik", "form",
                    F.when(F.col("metric") == "revenue", F.lit("revenues"))
                    .otherwise(F.col("metric")).alias("metric"),
                    "end_date", "value", "pos")


def balance_sheet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cash, equity, long-term and short-term debt per company on one row."""
    res = resolution(spark, data_dir, rules=rules_for(BALANCE_METRICS))
    latest = latest_values(res.series, mt.companies_of(res.facts), BALANCE_METRICS)
    return (latest.groupBy("cik", "form").pivot("metric", BALANCE_METRICS)
            .agg(F.first("value")).select("cik", "form", *BALANCE_METRICS))


def resolution_audit(series: DataFrame, companies: DataFrame, metrics: list[str]) -> DataFrame:
    """How each company-metric resolved and which raw labels supplied it."""
    grid = company_metric_grid(companies, metrics)
    per = series.groupBy("cik", "form", "metric").agg(
        F.first("match_kind").alias("kind"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_set("concept_id")).alias("labels"),
        F.min_by("end_date", "pos").alias("newest_end_date"))
    return (grid.join(per, ["cik", "form", "metric"], "left")
            .select("cik", "form", "metric",
                    F.coalesce("kind", F.lit("none")).alias("match_kind"),
                    F.coalesce("n", F.lit(0)).cast("int").alias("n_periods"),
                    F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
                    "newest_end_date"))


def metric_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and metric: match kind, period count, labels used, newest date."""
    res = resolution(spark, data_dir)
    return resolution_audit(res.series, mt.companies_of(res.facts), res.rules.metrics)


def missing_aliases(spark: SparkSession, data_dir: str, form: str = "10-K", n_filings: int = 5) -> DataFrame:
    """Labels that companies use for a standard metric but its alias list lacks, and whom each would help."""
    filings = st.latest_filings(read_table(spark, data_dir, "filings"), n_filings, [form])
    lines = read_statement_ids(spark, table_path(data_dir, "statement_lines")).join(
        filings.select("accession"), "accession", "left_semi")
    audit = metric_resolution_audit(spark, data_dir)
    return al.missing_aliases(lines, audit.filter(F.col("match_kind") == "exact"), rules_for())


def metric_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: companies resolved exactly, fuzzily or not at all; mean periods."""
    audit = metric_resolution_audit(spark, data_dir)
    return audit.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_if(F.col("match_kind") == "exact").alias("n_exact"),
        F.count_if(F.col("match_kind") == "fuzzy").alias("n_fuzzy"),
        F.count_if(F.col("match_kind") == "none").alias("n_none"),
        F.avg("n_periods").alias("avg_periods"))


def match_threshold_report(spark: SparkSession, data_dir: str,
                           thresholds: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9),
                           usual: float = 0.6) -> DataFrame:
    """Per metric and fuzzy-match threshold: how companies resolve, and whose newest value changes.

    Values are compared with those at the ``usual`` threshold, one of ``thresholds``.
    """
    runs = {t: resolution(spark, data_dir, threshold=t) for t in thresholds}
    newest = reduce(DataFrame.unionByName, [
        run.series.filter(F.col("pos") == 1).select(*mt.GROUP, "value", "match_kind", F.lit(t).alias("threshold"))
        for t, run in runs.items()])
    facts, metrics = runs[usual].facts, runs[usual].rules.metrics
    grid = company_metric_grid(mt.companies_of(facts), metrics).withColumn(
        "threshold", F.explode(F.array(*map(F.lit, thresholds))))
    rows = (grid.join(newest, [*mt.GROUP, "threshold"], "left")
            .withColumn("value", F.coalesce("value", F.lit(0.0))))
    at_usual = F.max(F.when(F.col("threshold") == usual, F.col("value"))).over(Window.partitionBy(*mt.GROUP))
    return rows.withColumn("_usual", at_usual).groupBy("metric", "threshold").agg(
        F.count_if(F.col("match_kind") == "exact").alias("n_exact"),
        F.count_if(F.col("match_kind") == "fuzzy").alias("n_fuzzy"),
        F.count_if(F.col("match_kind").isNull()).alias("n_none"),
        F.count_if(F.col("value") != F.col("_usual")).alias("n_changed"))
