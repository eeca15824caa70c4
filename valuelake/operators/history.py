"""Valuations as they could have been made on the day of each annual filing, and how they held up.

A filing's view of its company holds the facts of that filing and a few before it. Metric
rules and profiles work on groups named by (cik, form), so a view takes the place of a
company there: its ``cik`` is the accession of its filing. All views are valued in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.operators import statements as st
from valuelake.operators import valuation as va
from valuelake.sources.staging import staged


def annual_filings(filings: DataFrame, form: str = "10-K") -> DataFrame:
    """accession, cik, filed and ``n``, the filing's place in its company's order."""
    order = Window.partitionBy("cik").orderBy("filed", "accession")
    chosen = st.distinct_filings(filings).filter(F.col("form") == form)
    return chosen.withColumn("n", F.row_number().over(order))


def facts_as_known(wide: DataFrame, filings: DataFrame, span: int = 5) -> DataFrame:
    """Facts of each filing's view: those of the filing and up to ``span - 1`` before it.

    ``filings`` are those of ``annual_filings``. Of facts with equal keys in a view, that
    of the newest filing counts, then that of the largest line number. So a fact is in the
    views of its filing and those after it, up to the next that reports it: each fact is
    moved and written once, and repeated for its views only where it is read.
    """
    later = Window.partitionBy("cik").orderBy("n").rowsBetween(0, span - 1)
    seen = filings.filter(F.col("cik").isNotNull()).select(
        "accession", F.col("cik").alias("company"), "n",
        F.collect_list(F.struct("accession")).over(later)["accession"].alias("views"))
    key = ["company", *(c for c in schemas.FACT_KEY if c != "cik")]
    following = F.lead("n").over(Window.partitionBy(*key).orderBy("n", "line_no"))
    facts = st.filing_facts(wide, filings).join(seen, "accession").select(*key, "value", "line_no", "n", "views")
    facts = facts.repartition("company")  # equal labels lie together, so later steps move few bytes
    held = facts.withColumn("views", F.slice("views", F.lit(1), F.coalesce(following - F.col("n"), F.lit(span))))
    held = staged(held.filter(F.size("views") > 0).drop("company", "n"), "facts-as-known")
    # Small files hold very many facts here, so by their size Spark would broadcast far too much.
    return held.withColumn("cik", F.explode("views")).select(*schemas.FACTS.fieldNames()).hint("merge")


def known_on(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Each (cik, day) of ``days`` with the version of its company that was the newest on that day.

    ``versions`` has cik, ``filed`` and accession, and anything else to carry along. One version
    holds from the day it was filed to the day before the next; of several filed on one day,
    the one with the greatest accession counts. Days before the first version are left out.
    """
    order = Window.partitionBy("cik").orderBy("filed", "accession")
    spans = versions.withColumn("until", F.lead("filed").over(order))
    holds = (F.col("day") >= F.col("filed")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return days.join(spans, "cik").filter(holds).drop("until")


FACT = ["cik", "statement_type", "concept_id", "end_date"]


def fact_versions(facts: DataFrame) -> DataFrame:
    """Every value that a fact ever had, with the days from and to which it was current.

    ``facts`` are those of ``filing_facts``. In a filing, a fact's largest line number counts;
    of filings on one day, the greatest accession. A report that repeats the value before it
    begins no version, and a value that returns later begins a new one. ``valid_to`` is the
    first day of the next version, null for the current one.
    """
    reported = facts.groupBy(*FACT, "filed", "accession").agg(F.max(F.struct("line_no", "value"))["value"].alias("value"))
    daily = reported.groupBy(*FACT, "filed").agg(F.max(F.struct("accession", "value")).alias("last"))
    order = Window.partitionBy(*FACT).orderBy("filed")
    before = F.lag("last.value").over(order)
    begins = daily.withColumn("begins", before.isNull() | (before != F.col("last.value"))).filter("begins")
    return begins.select(*FACT, F.row_number().over(order).alias("version"), "last.value", "last.accession",
                         F.col("filed").alias("valid_from"), F.lead("filed").over(order).alias("valid_to"))


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def projection_errors(profiles: DataFrame, years: int = va.YEARS) -> DataFrame:
    """scenario, years_ahead and ``error``: projected over reported revenue, less one.

    ``profiles`` holds one profile per filing, with ``company``, ``filed``,
    ``latest_revenue`` and ``revenue_date``. What a company's earliest later filing says
    of the month in question is the outcome; there is none without positive revenue.
    """
    dated = profiles.withColumn("month", _month("revenue_date"))
    later = dated.select("company", F.col("month").alias("due"), F.struct("filed", "cik").alias("reported"),
                         F.col("latest_revenue").alias("outcome"))
    ahead = (dated.filter(F.col("status") == "ok")
             .select("company", "cik", "month", F.struct("filed", "cik").alias("made"),
                     F.explode(F.sequence(F.lit(1), F.lit(years))).alias("year"))
             .withColumn("due", F.col("month") + 12 * F.col("year")))
    outcomes = (ahead.join(later, ["company", "due"]).filter(F.col("reported") > F.col("made"))
                .groupBy("cik", "year").agg(F.min_by("outcome", "reported").alias("outcome"))
                .filter(F.col("outcome") > 0))
    projected = va.cash_flow_schedule(va.generate_scenarios(profiles), years)
    return projected.join(outcomes, ["cik", "year"]).select(
        "scenario", F.col("year").alias("years_ahead"), (F.col("revenue") / F.col("outcome") - 1).alias("error"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Count, mean, size and direction of the errors per scenario and years ahead.

    The median is exact; a group holds one value for each annual filing at most.
    """
    size = F.abs("error")
    return errors.groupBy("scenario", "years_ahead").agg(
        F.count(F.lit(1)).alias("n_projections"), F.avg("error").alias("mean_error"),
        F.avg(size).alias("mean_abs_error"), F.median(size).alias("median_abs_error"),
        F.avg((F.col("error") > 0).cast("double")).alias("share_above"))
