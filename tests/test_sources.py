"""Readers, the fact store and the sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import data_dir
from valuelake import schemas
from valuelake.functions import pad_cik
from valuelake.operators import statements as st
from valuelake.sources import sinks
from valuelake.sources.fact_store import FactStore, register_facts, written_versions
from valuelake.sources.tables import read_statements


def _fact(line, label, value, stmt="Income Statement", year=2025):
    return ("0000000001", "10-K", stmt, label, dt.date(year, 12, 31), float(value), line)


def test_store_upsert_is_idempotent_and_skips_empty_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    store = FactStore(spark, root)
    batch = spark.createDataFrame(
        [_fact(1, "Revenue", 10) + (dt.date(2026, 2, 1), "a-1"),
         _fact(2, "Revenue", 11) + (dt.date(2026, 2, 1), "a-1")],
        schemas.struct(*[(f.name, f.dataType) for f in schemas.FACTS.fields],
                       ("filed", schemas.DT), ("accession", schemas.S)))
    first = sorted(store.upsert(batch).collect())
    assert [r.value for r in first] == [11.0]
    again = sorted(store.upsert(batch).collect())
    assert again == first
    assert written_versions(spark, root) == [1, 2]
    store.upsert(batch.filter("value < 0"))
    assert written_versions(spark, root) == [1, 2]
    view = register_facts(spark, root, "facts_under_test")
    assert spark.sql("SELECT count(*) FROM facts_under_test").first()[0] == view.count() == 1


def test_first_empty_batch_gives_empty_store(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.FACTS.fields],
                            ("filed", schemas.DT), ("accession", schemas.S))
    out = FactStore(spark, root).upsert(spark.createDataFrame([], schema))
    assert out.count() == 0 and out.schema == schemas.FACTS


def test_csv_statements_with_different_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up statements: the second file has another period in the same place.
    ids = "cik,ticker,accession,form,statement_type,line_no,label,concept"
    for name, period in (("a", "p_2024_12_31"), ("b", "p_2025_12_31")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(f"{ids},{period}\n1,,{name},10-K,Income Statement,1,Revenue,,{period[2:6]}\n")
    found = st.statement_facts(read_statements(spark, folder, "csv"))
    assert sorted((r.accession, r.end_date.year, r.value) for r in found.collect()) == [("a", 2024, 2024.0), ("b", 2025, 2025.0)]


def test_upsert_keys_default_and_four_column(spark):
    rows = [_fact(3, "Net income", 5), _fact(1, "Net income", 6, stmt="Cash Flow")]
    schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.FACTS.fields],
                            ("filed", schemas.DT), ("accession", schemas.S))
    batch = spark.createDataFrame([r + (dt.date(2026, 1, 1), "a") for r in rows], schema)
    five = FactStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s").upsert(batch)
    assert five.count() == 2
    four = FactStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s",
                     key=schemas.FACT_KEY_FOUR, by_statement=True).upsert(batch)
    assert [(r.statement_type, r.value) for r in four.collect()] == [("Cash Flow", 6.0)]


def test_cell_coercion_and_period_columns(spark):
    # Made-up wide statement with one of each kind of cell.
    df = spark.createDataFrame(
        [("1", None, "a", "10-K", "Income Statement", 1, " Revenue ", None,
          "12", "", "1,000", "NaN", "7")],
        "cik string, ticker string, accession string, form string, statement_type string, "
        "line_no int, label string, concept string, p_2025_12_31 string, p_2024_12_31 string, "
        "p_2023_12_31 string, p_2022_12_31 string, `2025-12-31 (FY)` string")
    facts = st.statement_facts(df).collect()
    assert [(r.concept_id, str(r.end_date), r.value) for r in facts] == [("Revenue", "2025-12-31", 12.0)]
    reasons = sorted((r.header, r.reason) for r in st.rejected_cells(df).collect())
    assert reasons == [("2025-12-31 (FY)", "bad_header"), ("p_2022_12_31", "not_a_number"),
                       ("p_2023_12_31", "not_a_number"), ("p_2024_12_31", "not_a_number")]


def test_wide_round_trip(spark):
    d = data_dir("sf0.01")
    wide = read_statements(spark, f"{d}/statement_lines.parquet")
    cells = st.statement_cells(wide)
    back = (cells.groupBy("accession", "statement_type", "line_no")
            .pivot("end_date").agg({"cell": "first"}))
    n_cells = sum(1 for _ in cells.collect())
    assert n_cells == back.selectExpr(
        "sum(" + " + ".join(f"if(`{c}` IS NULL, 0, 1)" for c in back.columns[3:]) + ")").first()[0]


def test_pad_cik_keeps_long_ids(spark):
    df = spark.createDataFrame([("123",), ("00000000123",), (None,)], "c string")
    assert [r[0] for r in df.select(pad_cik("c")).collect()] == ["0000000123", "00000000123", None]


def test_sinks_keep_fixed_schema(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
    df = spark.createDataFrame([("T", "t", 3, "l", "")], "ticker string, title string, upvotes int, link string, textBody string")
    sinks.append_posts(df, target)
    sinks.append_posts(df.filter("upvotes < 0"), target)
    got = sinks.read_sink(spark, target, schemas.POSTS_TABLE)
    assert got.schema == schemas.POSTS_TABLE
    assert got.count() == 1


def test_header_naming_no_date_is_skipped(spark):
    # Made-up statement with an impossible period header.
    df = spark.createDataFrame(
        [("1", None, "a", "10-K", "Income Statement", 1, "Revenue", None, "5", "6")],
        "cik string, ticker string, accession string, form string, statement_type string, "
        "line_no int, label string, concept string, p_2024_02_30 string, p_2024_12_31 string")
    assert [str(r.end_date) for r in st.statement_facts(df).collect()] == ["2024-12-31"]
