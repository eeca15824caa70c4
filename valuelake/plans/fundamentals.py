"""Jobs over the filing index and wide statements: reshape, type, store, audit.

Each job takes a SparkSession and the folder holding the landed tables and
returns a DataFrame. Jobs that write take the target folder as an argument; when
none is given they write under a fresh folder in the session's shared folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake import rules, schemas
from valuelake.functions import clean_ticker, pad_cik
from valuelake.operators import history as hs
from valuelake.operators import lineage as ln
from valuelake.operators import statements as st
from valuelake.session import run_dir
from valuelake.sources.fact_store import FactStore
from valuelake.sources.tables import read_statement_ids, read_table, table_path


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def _filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filings")


def latest_filings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each company's ``n`` newest filings of every form, ranked 1 = newest."""
    return (st.latest_filings(_filings(spark, data_dir), n=n)
            .select("cik", "form", "accession", "filed", "rank"))


def statement_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide statement line as one row per reported period, raw cell text kept."""
    wide = _wide(spark, data_dir)
    return st.statement_cells(wide).select(
        "cik", "accession", "form", "statement_type", "line_no", "concept_id", "end_date", "cell")


def statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed facts of all filings' statements; cells that are not numbers drop out."""
    wide = _wide(spark, data_dir)
    return st.statement_facts(wide).select(
        "cik", "accession", "form", "statement_type", "line_no", "concept_id", "end_date", "value")


def rejected_statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that could not be read as numbers, or sit under a non-period column."""
    return st.rejected_cells(_wide(spark, data_dir)).select(
        "accession", "statement_type", "line_no", "header", "cell", "reason")


def annual_batch(spark: SparkSession, data_dir: str, form: str = "10-K",
                 n_filings: int | None = 5) -> DataFrame:
    """Facts of each company's newest annual filings, with filing provenance."""
    return st.annual_facts(_wide(spark, data_dir), _filings(spark, data_dir),
                           form=form, n_filings=n_filings)


def build_facts(spark: SparkSession, data_dir: str, store_root: str | None = None,
                form: str = "10-K", n_filings: int = 5) -> DataFrame:
    """Merge each company's ``n_filings`` newest filings of ``form`` into a fact store.

    Returns the store as read back after the merge. Without ``store_root`` the
    store is a new folder under the session's shared folder.
    """
    root = store_root or run_dir(spark, "fact-store")
    store = FactStore(spark, root)
    return store.upsert(annual_batch(spark, data_dir, form=form, n_filings=n_filings))


def build_fact_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The annual fact store: five newest 10-K filings per company, deduplicated."""
    return build_facts(spark, data_dir, store_root)


def _split_annual(spark: SparkSession, data_dir: str, cutoff: _dt.date):
    all_annual = annual_batch(spark, data_dir, n_filings=None)
    before = all_annual.filter(F.col("filed") < F.lit(cutoff))
    after = all_annual.filter(F.col("filed") >= F.lit(cutoff))
    return before, after


def upsert_facts(spark: SparkSession, data_dir: str, store_root: str | None = None,
                 cutoff: _dt.date = _dt.date(2022, 1, 1), by_statement: bool = False) -> DataFrame:
    """Merge annual facts filed on or after ``cutoff`` into a store of earlier ones."""
    before, after = _split_annual(spark, data_dir, cutoff)
    key = schemas.FACT_KEY_FOUR if by_statement else schemas.FACT_KEY
    root = store_root or run_dir(spark, "fact-store")
    store = FactStore(spark, root, key=key, by_statement=by_statement)
    store.upsert(before)
    return store.upsert(after)


def upsert_facts_four_key(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """As ``upsert_facts`` on the older key (cik, concept_id, end_date, form)."""
    return upsert_facts(spark, data_dir, store_root, by_statement=True)


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual amounts reported by two or more filings with different values."""
    filings = st.distinct_filings(_filings(spark, data_dir)).filter(
        F.col("form").isin("10-K", "10-K/A"))
    facts = st.filing_facts(_wide(spark, data_dir), filings)
    key = ["cik", "statement_type", "concept_id", "end_date"]
    per_filing = facts.groupBy(*key, "accession").agg(
        F.max_by("value", "line_no").alias("value"), F.first("filed").alias("filed"))
    out = per_filing.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", F.struct("filed", "accession")).alias("latest_value"),
    )
    return out.filter(F.col("n_values") >= 2)


def label_lineage(spark: SparkSession, data_dir: str, form: str = "10-K") -> DataFrame:
    """Every statement line's labels over the years, although its company renamed it."""
    filings = st.distinct_filings(_filings(spark, data_dir)).filter(F.col("form") == form)
    # Filings are few beside lines: with them in a hash table, no task has to sort its lines.
    dates = filings.select("accession", "filed").hint("shuffle_hash")
    return ln.label_lineage(_wide(spark, data_dir).join(dates, "accession"))


def fact_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every value that a reported annual fact ever had, with the days on which it was current.

    The versions are written as a table to ``target`` (default: a new folder in the session's
    shared folder) and read back.
    """
    filings = st.distinct_filings(_filings(spark, data_dir)).filter(F.col("form").isin("10-K", "10-K/A"))
    versions = hs.fact_versions(st.filing_facts(_wide(spark, data_dir), filings))
    target = target or run_dir(spark, "fact-versions")
    versions.write.parquet(target)
    return spark.read.schema(versions.schema).parquet(target)


def scoped_facts(spark: SparkSession, data_dir: str, facts: DataFrame | None = None,
                 form: str = "10-K", statement_type: str | None = rules.CASH_FLOW) -> DataFrame:
    """Fact-store rows of the listed companies, one form and (optionally) one statement."""
    facts = facts if facts is not None else build_fact_store(spark, data_dir)
    companies = read_table(spark, data_dir, "companies").select(pad_cik("cik").alias("cik"))
    return st.scope_facts(facts, companies, form, statement_type)


def normalized_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company universe with zero-padded ids and trimmed, upper-case tickers."""
    c = read_table(spark, data_dir, "companies")
    return c.select(pad_cik("cik").alias("cik"), clean_ticker("ticker").alias("ticker"), "name")


def tracked_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose news and posts are collected: those on income statements."""
    wide = read_statement_ids(spark, table_path(data_dir, "statement_lines"))
    t = (wide.filter((F.col("statement_type") == rules.INCOME) & F.col("ticker").isNotNull())
         .select(clean_ticker("ticker").alias("ticker")))
    return t.filter(F.col("ticker") != "").distinct()
