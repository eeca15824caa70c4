"""Properties: results do not depend on partitioning, row order or batch company mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from valuelake import rules as R
from valuelake.operators import matching as mt
from valuelake.operators import profile as pf
from valuelake.operators import valuation as va
from valuelake.plans import metrics


@pytest.fixture(scope="module")
def facts(spark):
    return metrics.fact_store(spark, data_dir("odd")).cache()


def test_series_independent_of_partitioning_and_order(spark, facts):
    base = rows_of(mt.metric_series(facts, R.MetricRules()))
    shuffled = facts.orderBy(F.rand(7)).repartition(5)
    assert rows_of(mt.metric_series(shuffled, R.MetricRules())) == base
    assert rows_of(mt.metric_series(facts.coalesce(1), R.MetricRules())) == base


def test_company_alone_equals_company_in_batch(spark, facts):
    rules = R.MetricRules()
    batch = mt.metric_series(facts, rules)
    ciks = [r.cik for r in facts.select("cik").distinct().orderBy("cik").limit(3).collect()]
    for cik in ciks:
        alone = mt.metric_series(facts.filter(F.col("cik") == cik), rules)
        assert rows_of(alone) == rows_of(batch.filter(F.col("cik") == cik))


def test_prices_independent_of_batch(spark, facts):
    series = mt.metric_series(facts, R.MetricRules())
    companies = facts.select("cik", "form").distinct()
    profiles = pf.company_profiles(pf.with_measures(pf.valuation_inputs(series)), companies)
    all_prices = rows_of(va.value_companies(profiles))
    one = companies.orderBy("cik").limit(1)
    cik = one.first().cik
    alone = pf.company_profiles(
        pf.with_measures(pf.valuation_inputs(series.filter(F.col("cik") == cik))), one)
    assert rows_of(va.value_companies(alone)) == [r for r in all_prices if r[0] == cik]


def test_news_and_post_jobs_ignore_session_zone(spark):
    from valuelake.plans import news
    d = data_dir("odd")

    def run():
        out = {}
        for job in (news.clean_news_items, news.clean_headlines, news.daily_news_counts,
                    news.ticker_post_mentions, news.weekly_post_attention):
            df = job(spark, d)
            out[job.__name__] = rows_of(df.select(*[c for c in df.columns if c != "created"]))
        return out

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
