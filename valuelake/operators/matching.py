"""Resolve free-text line labels to standard metrics for all companies at once.

Per company (cik, form) and metric:

1. exact: facts whose match key equals an alias's key, on the home statement;
2. only for company-metrics with no exact row at all: fuzzy scores of the
   company's vocabulary against the aliases, then a greedy one-to-one assignment
   (each alias in priority order takes its best label not yet taken);
3. the newest ``5 * periods`` candidate rows, one row per date from the best
   alias, values outside the metric's bounds dropped (no runner-up promoted),
   and the newest ``periods`` dates numbered ``pos`` from 1.

Rules are small literal tables and always join broadcast. The one data-sized
join (facts to fuzzy assignments) is left to the planner, which with adaptive
execution broadcasts a side only once its measured size is small. The fuzzy
path and the tail are chains of windows and aggregates on (cik, form, metric),
each chain reusing one shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelake import schemas
from valuelake.functions import any_contains, label_score, match_key, normalize_label, strip_spaces, words
from valuelake.operators.labels import label_vocabulary
from valuelake.rules import MetricRules, alias_key
from valuelake.sources.literal import literal_frame

COMPANY = ["cik", "form"]
GROUP = ["cik", "form", "metric"]
TIE_COLUMNS = ["priority", "line_no", "statement_type", "value", "concept_id"]


def _ties() -> list[Column]:
    """Tie order after the date: priority, line_no, statement, value.

    The label comes last only so that rows equal in all of these are still
    ordered the same way in every run and after any task retry.
    """
    return [F.col(c) for c in TIE_COLUMNS]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def companies_of(facts: DataFrame) -> DataFrame:
    """Distinct companies (cik, form) present in the facts."""
    return facts.select(*COMPANY).distinct()


def alias_table(spark: SparkSession, rules: MetricRules) -> DataFrame:
    """One row per metric and alias position: (metric, priority, alias, statement_type, match_key)."""
    cache = rules.__dict__.setdefault("_aliases", {})
    if id(spark) not in cache:
        r = rules.frame(spark)
        cache[id(spark)] = (
            r.select("metric", "statement_type", F.posexplode("aliases").alias("priority", "alias"))
            .select("metric", F.col("priority").cast("int").alias("priority"), "alias",
                    "statement_type", match_key("alias").alias("match_key")))
    return cache[id(spark)]


def _alias_structs(rules: MetricRules) -> Column:
    """The rules' (metric, priority, alias, statement_type, match_key) as a literal array."""
    items = []
    for metric, aliases, stmt, _excl, _lo, _hi in rules.rows:
        for i, a in enumerate(aliases):
            items.append(F.struct(F.lit(metric).alias("metric"), F.lit(i).alias("priority"),
                                  F.lit(a).alias("alias"),
                                  F.lit(stmt).cast("string").alias("statement_type"),
                                  match_key(F.lit(a)).alias("match_key")))
    return F.array(*items)


def metric_requests(companies: DataFrame, rules: MetricRules) -> DataFrame:
    """One request per company, metric and alias (aliases listed twice give two rows).

    The requests are generated inside each company row from the rules' literal
    array, so there is no join at all.
    """
    return (companies.select(*COMPANY, F.explode(_alias_structs(rules)).alias("r"))
            .select("cik", "form", "r.metric", "r.priority", "r.alias", "r.statement_type",
                    "r.match_key"))


def _statement_ok(fact_stmt: Column, rule_stmt: Column) -> Column:
    return rule_stmt.isNull() | (fact_stmt == rule_stmt)


_EXACT_KEYS = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("match_key", T.StringType()),
    T.StructField("rule_statement", T.StringType()), T.StructField("priority", T.IntegerType()),
])


def exact_matches(facts: DataFrame, rules: MetricRules) -> DataFrame:
    """Facts whose match key equals an alias key on the metric's home statement.

    Aliases of one metric that share a key collapse to the largest position
    first, so a fact joins once per metric. Exclusions and bounds do not apply.
    """
    keys = literal_frame(_spark(facts), rules.exact_keys(), _EXACT_KEYS)
    f = facts.withColumn("match_key", match_key("concept_id"))
    joined = f.join(F.broadcast(keys),
                    (f["match_key"] == keys["match_key"])
                    & _statement_ok(f["statement_type"], keys["rule_statement"]))
    return joined.select(
        "cik", "form", "metric", "end_date", "value", "concept_id", "statement_type",
        "priority", "line_no", F.lit("exact").alias("match_kind"))


def usable_lines(lines: DataFrame, rules: MetricRules, threshold: float = 0.60) -> DataFrame:
    """Wide statement lines under labels that some metric of ``rules`` could take.

    On the metric's home statement, such a label has the match key of an alias or a
    fuzzy score of at least ``threshold``. No other line has a bearing on how a metric
    resolves, so a job that needs nothing but metrics can drop them before any shuffle.
    """
    norm = normalize_label("alias")
    aliases = alias_table(_spark(lines), rules).select(
        F.col("statement_type").alias("rule_statement"), F.col("match_key").alias("alias_key"),
        norm.alias("alias_norm"), words(norm).alias("alias_words"))
    label = strip_spaces("label")
    keyed = (lines.withColumn("_key", match_key(label)).withColumn("_norm", normalize_label(label))
             .withColumn("_words", words("_norm")))
    score = label_score("alias_norm", "_norm", "alias_words", "_words")
    usable = (F.col("_key") == F.col("alias_key")) | (score >= F.lit(threshold))
    home = _statement_ok(F.col("statement_type"), F.col("rule_statement"))
    return keyed.join(F.broadcast(aliases), home & usable, "left_semi").select(*lines.columns)


_RULE_KEYS = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("rule_statement", T.StringType()),
    T.StructField("excludes", T.ArrayType(T.StringType())),
    T.StructField("alias_keys", T.ArrayType(T.StringType())),
])


def _rule_keys(spark: SparkSession, rules: MetricRules) -> DataFrame:
    """Per metric: home statement, excluded substrings and the exact-match keys of its aliases."""
    rows = [(m, stmt, list(excl), sorted({alias_key(a) for a in aliases}))
            for m, aliases, stmt, excl, _lo, _hi in rules.rows]
    return literal_frame(spark, rows, _RULE_KEYS)


def fuzzy_label_scores(facts: DataFrame, rules: MetricRules, threshold: float = 0.60) -> DataFrame:
    """Scores of candidate labels against aliases for company-metrics without exact rows.

    Candidates are the company's vocabulary on the home statement (every statement
    when the metric has none) whose normal form is non-empty and contains none of
    the metric's excluded substrings. Kept: ``score >= threshold`` and ``score > 0``.

    The vocabulary carries the exact-match keys of its raw labels, so whether a
    company-metric matched exactly is a window over the same rows (no second
    pass over the facts, no anti join); that window's partitioning on
    (cik, form, metric) is reused by the greedy assignment.
    """
    spark = _spark(facts)
    r = _rule_keys(spark, rules)
    parts = []
    if rules.any_scoped:
        vocab = label_vocabulary(facts, per_statement=True, with_match_keys=True)
        scoped = F.broadcast(r.filter(F.col("rule_statement").isNotNull()))
        parts.append(vocab.join(scoped, vocab["statement_type"] == scoped["rule_statement"]))
    if rules.any_unscoped:
        vocab_all = label_vocabulary(facts, per_statement=False, with_match_keys=True)
        unscoped = F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("rule_statement"),
                     F.array(*[F.lit(e) for e in excl]).cast("array<string>").alias("excludes"),
                     F.array(*[F.lit(k) for k in sorted({alias_key(a) for a in aliases})])
                     .cast("array<string>").alias("alias_keys"))
            for m, aliases, stmt, excl, _lo, _hi in rules.rows if stmt is None])
        parts.append(vocab_all.select("*", F.explode(unscoped).alias("_r"))
                     .select(*vocab_all.columns, "_r.*"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    hit = F.exists("match_keys", lambda k: F.array_contains(F.col("alias_keys"), k))
    matched = F.max(hit.cast("int")).over(Window.partitionBy(*GROUP))
    cand = (rows.withColumn("_exact", matched)
            .filter((F.col("_exact") == 0) & (F.col("normalized") != "")
                    & ~any_contains("normalized", "excludes")))
    aliases = (alias_table(spark, rules).select("metric", "priority", "alias")
               .withColumn("alias_norm", normalize_label("alias")))
    aliases = aliases.withColumn("alias_words", words("alias_norm"))
    scored = (cand.withColumn("label_words", words("normalized"))
              .join(F.broadcast(aliases), "metric")
              .withColumn("score", label_score("alias_norm", "normalized", "alias_words", "label_words")))
    return (scored.filter((F.col("score") >= F.lit(threshold)) & (F.col("score") > 0))
            .select("cik", "form", "metric", "priority", "alias", "concept_id", "normalized", "score"))


_PICK = T.StructType([
    T.StructField("priority", T.IntegerType()), T.StructField("neg_score", T.DoubleType()),
    T.StructField("normalized", T.StringType()), T.StructField("alias", T.StringType()),
    T.StructField("concept_id", T.StringType()), T.StructField("score", T.DoubleType()),
])


def greedy_assignment(scores: DataFrame, max_aliases: int) -> DataFrame:
    """Greedy one-to-one assignment of labels to aliases per company-metric.

    Aliases go in priority order; each takes its best label (highest score, ties to
    the smallest normal form) that no earlier alias took. An alias at position p
    can lose at most p labels to earlier aliases, so only its p + 1 best labels can
    ever be chosen: keeping those is exact and bounds each group by the number of
    aliases (p + 1 summed over positions), whatever the vocabulary size. The kept
    pairs are sorted and folded in the JVM with ``aggregate``.

    ``max_aliases`` (the longest alias list) is also applied as a literal limit,
    which lets Spark keep only the top rows of each alias before the shuffle.
    """
    per_alias = Window.partitionBy(*GROUP, "priority").orderBy(
        F.col("score").desc(), F.col("normalized"))
    kept = (scores.withColumn("_rk", F.row_number().over(per_alias))
            .filter(F.col("_rk") <= F.lit(max_aliases))
            .filter(F.col("_rk") <= F.col("priority") + 1))
    pick = F.struct(F.col("priority").cast("int").alias("priority"),
                    (-F.col("score")).alias("neg_score"), "normalized", "alias", "concept_id", "score")
    grouped = kept.groupBy(*GROUP).agg(F.array_sort(F.collect_list(pick)).alias("pairs"))

    empty = F.struct(F.array().cast("array<int>").alias("ps"),
                     F.array().cast("array<string>").alias("ls"),
                     F.array().cast(T.ArrayType(_PICK)).alias("out"))

    def step(acc, x):
        free = ~F.array_contains(acc["ps"], x["priority"]) & ~F.array_contains(acc["ls"], x["normalized"])
        taken = F.struct(F.concat(acc["ps"], F.array(x["priority"])).alias("ps"),
                         F.concat(acc["ls"], F.array(x["normalized"])).alias("ls"),
                         F.concat(acc["out"], F.array(x)).alias("out"))
        return F.when(free, taken).otherwise(acc)

    folded = grouped.select(*GROUP, F.aggregate("pairs", empty, step)["out"].alias("out"))
    return (folded.select(*GROUP, F.explode("out").alias("a"))
            .select(*GROUP, "a.priority", "a.alias", "a.concept_id", "a.score"))


def fuzzy_matches(facts: DataFrame, assignment: DataFrame, rules: MetricRules) -> DataFrame:
    """Facts under assigned labels, on the home statement (any statement if none)."""
    home = F.broadcast(rules.frame(_spark(facts)).select(
        "metric", F.col("statement_type").alias("rule_statement")))
    a = assignment.select(*GROUP, "priority", "concept_id").join(home, "metric")
    f = facts.alias("f")
    joined = f.join(a.alias("a"), ["cik", "form", "concept_id"])
    joined = joined.filter(_statement_ok(F.col("f.statement_type"), F.col("a.rule_statement")))
    return joined.select(
        "cik", "form", "metric", "end_date", "value", "concept_id", "statement_type",
        F.col("priority").cast("int").alias("priority"), "line_no",
        F.lit("fuzzy").alias("match_kind"))


class Resolution:
    """Every intermediate of metric resolution, built lazily as one plan.

    Each step is built on first access, so asking for an early step (say the
    exact matches) does not plan the later ones. Without ``periods`` every date is kept.
    """

    def __init__(self, facts: DataFrame, rules: MetricRules | None = None,
                 periods: int | None = 5, threshold: float = 0.60):
        self.facts = facts
        self.rules = rules or MetricRules()
        self.periods = periods
        self.threshold = threshold

    @cached_property
    def exact(self) -> DataFrame:
        return exact_matches(self.facts, self.rules)

    @cached_property
    def scores(self) -> DataFrame:
        return fuzzy_label_scores(self.facts, self.rules, self.threshold)

    @cached_property
    def assignment(self) -> DataFrame:
        return greedy_assignment(self.scores, self.rules.max_aliases)

    @cached_property
    def fuzzy(self) -> DataFrame:
        return fuzzy_matches(self.facts, self.assignment, self.rules)

    @cached_property
    def matches(self) -> DataFrame:
        return self.exact.unionByName(self.fuzzy)

    @cached_property
    def capped(self) -> DataFrame:
        return cap_candidates(self.matches, self.periods)

    @cached_property
    def best(self) -> DataFrame:
        return best_per_period(self.capped)

    @cached_property
    def bounded(self) -> DataFrame:
        return apply_bounds(self.best, self.rules)

    @cached_property
    def series(self) -> DataFrame:
        return latest_periods(self.bounded, self.periods)


def cap_candidates(matches: DataFrame, periods: int | None = 5, factor: int = 5) -> DataFrame:
    """Newest ``factor * periods`` matched rows per company-metric, numbered ``rank``."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("end_date").desc(), *_ties())
    ranked = matches.withColumn("rank", F.row_number().over(w))
    return ranked if periods is None else ranked.filter(F.col("rank") <= F.lit(factor * periods))


def best_per_period(capped: DataFrame) -> DataFrame:
    """One row per company, metric and date: smallest priority, then tie order."""
    w = Window.partitionBy(*GROUP, "end_date").orderBy(*_ties())
    return (capped.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn", "rank"))


def _bound_condition(rules: MetricRules) -> tuple[Column, Column]:
    """(keep, below_min) conditions built from the rules' bounds, as literals."""
    keep, below = F.lit(True), F.lit(False)
    for metric, (lo, hi) in rules.bounds().items():
        is_m = F.col("metric") == metric
        mag = F.abs(F.col("value"))
        if lo is not None:
            below = below | (is_m & (mag < F.lit(lo)))
            keep = keep & ~(is_m & (mag < F.lit(lo)))
        if hi is not None:
            keep = keep & ~(is_m & (mag > F.lit(hi)))
    return keep, below


def apply_bounds(best: DataFrame, rules: MetricRules,
                 observation: Observation | None = None) -> DataFrame:
    """Drop values outside their metric's bounds; a dropped date stays missing.

    With ``observation``, the number of rows dropped by each metric's lower bound
    is recorded as ``below_min_<metric>`` when the result is computed.
    """
    keep, _ = _bound_condition(rules)
    if observation is not None:
        exprs = [F.count_if((F.col("metric") == m) & (F.abs(F.col("value")) < F.lit(lo)))
                 .alias(f"below_min_{m}")
                 for m, (lo, _hi) in rules.bounds().items() if lo is not None]
        if exprs:
            best = best.observe(observation, *exprs)
    return best.filter(keep)


def lower_bound_drops(best: DataFrame, rules: MetricRules) -> DataFrame:
    """Per metric with a lower bound: how many chosen rows it dropped."""
    _, below = _bound_condition(rules)
    bounded = [m for m, (lo, _hi) in rules.bounds().items() if lo is not None]
    counts = (best.filter(below).groupBy("metric").agg(F.count(F.lit(1)).alias("n_dropped")))
    names = literal_frame(_spark(best), [(m,) for m in bounded], schemas.struct(("metric", schemas.S)))
    return (F.broadcast(names).join(counts, "metric", "left")
            .select("metric", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))


def latest_periods(bounded: DataFrame, periods: int | None = 5) -> DataFrame:
    """Newest ``periods`` dates per company-metric, ``pos`` 1 = newest."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("end_date").desc(), *_ties())
    numbered = bounded.withColumn("pos", F.row_number().over(w)).select(*schemas.SERIES.fieldNames())
    return numbered if periods is None else numbered.filter(F.col("pos") <= F.lit(periods))


def metric_series(facts: DataFrame, rules: MetricRules | None = None,
                  periods: int = 5, threshold: float = 0.60) -> DataFrame:
    """Standardised newest-first series for every company and metric, in one plan."""
    return Resolution(facts, rules, periods, threshold).series
