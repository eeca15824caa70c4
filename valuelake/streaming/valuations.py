"""Keep every company's scenario prices current as statements of annual filings land.

After each micro-batch the companies in it are valued anew from the kept fact store. A
company's rows are written together, with the number of the batch, and
readers see the latest: rows of an earlier valuation never remain. A replayed batch
values its companies again from the same facts, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelake import schemas
from valuelake.operators import matching as mt
from valuelake.operators import profile as pf
from valuelake.operators import valuation as va
from valuelake.rules import MetricRules
from valuelake.sources.batches import BatchTable
from valuelake.streaming.facts import ingest_statements

_PRICES = schemas.struct(("status", schemas.S), ("business_model", schemas.S), ("scenario", schemas.S),
                         ("latest_period", schemas.DT), ("price", schemas.D))
_VALUED = schemas.struct(("cik", schemas.S), ("form", schemas.S), ("batch", schemas.I),
                         ("prices", T.ArrayType(_PRICES)))


def valuation_table(spark: SparkSession, root: str) -> BatchTable:
    """The valuation table at ``root``: one row per company, with all its prices."""
    return BatchTable(spark, root, _VALUED, ["cik", "form"], ["batch"])


def value_facts(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """cik, form and ``prices`` of the given companies (cik, form)."""
    rules = MetricRules([*pf.FLOW_METRICS, *pf.POINT_METRICS])
    measures = pf.with_measures(pf.valuation_inputs(mt.Resolution(facts, rules).series))
    dated = measures.withColumn("latest_period", pf.newest_revenue_date())
    profiles = pf.company_profiles(dated, companies, ["latest_period"])
    rows = va.value_companies(profiles, keep=["latest_period"])
    return rows.groupBy("cik", "form").agg(F.collect_list(F.struct(*_PRICES.fieldNames())).alias("prices"))


def ingest_valuations(spark: SparkSession, landing: str, filings: DataFrame, companies: DataFrame, root: str,
                      form: str = "10-K", max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed statement files and value their companies; returns all companies' prices.

    Companies of the company table without landed filings have no data to be valued on.
    """
    table = valuation_table(spark, f"{root}/prices")

    def value_batch(store: BatchTable, number: int, ciks: DataFrame) -> None:
        facts = store.resolve(store.rows().join(ciks, "cik", "left_semi")).select(*schemas.FACTS.fieldNames())
        valued = value_facts(facts, ciks.withColumn("form", F.lit(form)))
        table.write(valued.withColumn("batch", F.lit(number)), number)

    ingest_statements(spark, landing, filings, f"{root}/facts", f"{root}/progress", form,
                      max_files_per_trigger=max_files_per_trigger, then=value_batch)
    rows = pf.universe(companies, form).join(table.resolved(), ["cik", "form"], "left").select(
        "cik", "form", F.inline_outer("prices"))
    return rows.select("cik", "form", F.coalesce("status", F.lit("insufficient_data")).alias("status"),
                       "business_model", "scenario", "latest_period", "price")
