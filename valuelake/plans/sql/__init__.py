"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is written over the landed tables registered as views under their
names; tests compare the Spark jobs with these queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


# Job name -> the reference query stating its result.
JOB_SQL = {
    "build_fact_store": "annual_fact_store",
    "latest_filings": "newest_filings",
    "statement_cells_long": "statement_cells",
    "statement_facts": "statement_facts_long",
    "rejected_statement_cells": "rejected_cells",
    "upsert_facts": "annual_fact_merge",
    "upsert_facts_four_key": "annual_fact_merge_four_key",
    "restated_facts": "restated_amounts",
    "scoped_facts": "listed_cash_flow_facts",
    "normalized_company_keys": "company_keys",
    "tracked_tickers": "income_statement_tickers",
    "label_match_keys": "label_keys",
    "normalized_labels": "label_normal_forms",
    "label_vocabulary": "label_vocabulary_per_statement",
    "clean_news_items": "news_items_cleaned",
    "clean_headlines": "headlines_cleaned",
    "daily_news_counts": "news_day_counts",
    "ticker_post_mentions": "recent_post_mentions",
    "weekly_post_attention": "weekly_mentions",
    "company_news_coverage": "company_weekly_coverage",
}


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {job: load(name) for job, name in JOB_SQL.items()}
