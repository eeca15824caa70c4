"""Operators on texts against plain Python. All texts are made up of random words."""

from __future__ import annotations

import os
import random

import numpy as np
import plain
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from valuelake.llm import bloom, decontamination, exact, fuse, near, passages, toxicity
from valuelake.operators.components import connected

SCHEMA = "doc_id long, text string"
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "one"), (9005, "One"), (9006, "a " * 3000)]


def by_id(df, columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice(["a", "b", "Cc", "é", "d1", "the", "x", "Y"]) + pick.choice(["", "", ".", "-q"]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(7)
    known = [words(n, n) for n in (1, 2, 9, 12, 13, 14, 30, 60, 200)]
    rows = []
    for i in range(250):
        text = [w for _ in range(pick.choice([1, 1, 2, 4])) for w in pick.choice(known)[pick.choice([0, 0, 1, 5]) :]]
        for _ in range(pick.choice([0, 0, 1, 3])):
            if text:
                text[pick.randrange(len(text))] = pick.choice(["Z", "neu"])
        rows.append((i, pick.choice([" ", "\n", "  "]).join(text)))
    return rows + ODD


@pytest.mark.parametrize("shortest", [9, 4])
def test_contamination(spark, docs, shortest):
    items = [(n, " ".join(words(n, n))) for n in (shortest, 12, 14, 30)] + [(77, None), (78, "...")]
    found = decontamination.contamination(
        spark.createDataFrame(docs, SCHEMA).withColumnRenamed("x", "y"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    want = plain.contamination(docs, items)
    assert any(row[4] for row in want.values())
    assert by_id(found, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == want


def test_equal_texts(spark, docs):
    rows = [*docs, (9100, "TOP Ä"), (9101, "top Ä"), (9102, "top ä"), (None, "no id")]
    found = exact.deduplicate_table(spark.createDataFrame(rows, SCHEMA))
    assert by_id(found, ["keep_id", "group_size", "kept", "text_sha256"]) == plain.equal_texts(rows)


def test_passages(spark, docs):
    found = passages.remove_passages(spark.createDataFrame(docs, SCHEMA))
    want = plain.without_passages(docs)
    assert sum(row[1] for row in want.values()) > 1000
    assert by_id(found, ["n_words", "n_removed", "kept"]) == want


def test_passages_without_id_stay_whole(spark):
    text = " ".join(map(str, range(20)))
    found = passages.remove_passages(spark.createDataFrame([(None, text), (1, text), (2, text)], SCHEMA))
    assert by_id(found, ["n_removed"]) == {None: (0,), 1: (0,), 2: (20,)}


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_copies(spark, docs, shingle):
    found = near.near_duplicates(spark.createDataFrame(docs, SCHEMA), shingle)
    assert by_id(found, ["n_shingles", "component_id", "kept"]) == plain.near_copies(docs, shingle)


def test_near_copies_in_parts(spark, docs, monkeypatch):
    monkeypatch.setattr(near, "PART", 300)
    found = near.near_duplicates(spark.createDataFrame(docs, SCHEMA), 2)
    assert by_id(found, ["n_shingles", "component_id", "kept"]) == plain.near_copies(docs, 2)


def test_near_copies_apart_in_a_dense_region(spark):
    # Made-up signatures: in each order one half of 600 documents shares its first values with
    # the two that are alike, and lies between them.
    pick = np.random.default_rng(5)
    orders = pick.integers(1, 2**16 - 1, (602, near.ORDERS, near.DEPTH)).astype(">u2")
    bits = pick.integers(0, 256, (602, near.BITS // 8), np.uint8)
    orders[pick.random((602, near.ORDERS)) < 0.5, : near.SHARED] = 7
    orders[:2, :, : near.SHARED] = 7
    orders[0, :, near.SHARED :], orders[1, :, near.SHARED :] = 0, 2**16 - 1
    bits[1] = bits[0]
    rows = [(i, o.tobytes(), b.tobytes()) for i, (o, b) in enumerate(zip(orders, bits, strict=True))]
    found = near._groups(spark.createDataFrame(rows, "node long, orders binary, bits binary"))
    assert [tuple(row) for row in found.where("node = 1").select("node", "root").collect()] == [(1, 0)]


@pytest.mark.parametrize(
    "job",
    [
        exact.deduplicate_table,
        passages.remove_passages,
        near.near_duplicates,
        lambda docs: decontamination.contamination(docs, docs.withColumnRenamed("doc_id", "item_id")),
    ],
)
def test_empty_table_and_clashing_columns(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    clashing = "doc_id long, text string, hash long, node long, row long, kept string, digest string, new int"
    assert job(spark.createDataFrame([(1, "a b", 1, 1, 1, "", "", 1)], clashing)).count() == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 7), (200, 201), (202, 201), (5, 5)]
    found = dict(map(tuple, connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 1 for i in [*range(2, 61), 100]} | {201: 200, 202: 200}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 50_000])
def test_fuse_filter(n):
    numbers = np.random.default_rng(n)
    keys, others = numbers.integers(-(2**63), 2**63, n), numbers.integers(-(2**63), 2**63, 20_000)
    built = fuse.build(np.append(keys, keys[:3]))
    assert fuse.may_hold(built, keys).all()
    assert fuse.may_hold(built, others).mean() < 0.001


def test_bloom_filter(spark):
    bits = bloom.build(spark.range(5000).selectExpr("xxhash64(id) AS hash"), "hash", 1 << 10)
    asked = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    passed = {row["id"] for row in bloom.screened(asked, asked["hash"], bits).collect()}
    assert passed >= set(range(5000))
    assert len(passed) < 5300


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    model = toxicity.fit_severity(texts, labels.where("doc_id % 4 > 0"))
    held_out = toxicity.grade_toxicity(texts, model).join(
        labels.where("doc_id % 4 = 0").select("doc_id", "toxic").withColumnRenamed("toxic", "label"), "doc_id"
    )
    counts = {(row["label"], row["toxic"]): row["count"] for row in held_out.groupBy("label", "toxic").count().collect()}
    assert counts.get((0, True), 0) <= 0.02 * counts[0, False]
    assert counts[1, True] >= 9 * counts.get((1, False), 0)


def test_rare_but_clear_marks_of_toxicity(spark):
    # Made up: one toxic text in fifty has a word that no clean text has.
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(["some", "plain", "words", "here"], k=20)) + pick.choice([" vile", " nasty"]) * (i % 2)
             + " zorgh" * (i % 100 == 1)) for i in range(6000)]
    labels = [(i, i % 2) for i, _ in rows]
    model = toxicity.fit_severity(spark.createDataFrame(rows, SCHEMA).withColumn("toxic", F.lit(5)).withColumn("row", F.lit(1)),
                                  spark.createDataFrame(labels, "doc_id long, toxic int"))
    asked = [(1, "some zorgh words"), (2, "some words"), (2, "some vile words"), (None, "Zorgh! " * 100_000), (3, None)]
    found = toxicity.grade_toxicity(spark.createDataFrame(asked, SCHEMA), model).collect()
    severity = [row["severity"] for row in found]
    assert len(found) == 5 and severity[0] > severity[1] and severity[3] > severity[1] == severity[4]
    assert [row["toxic"] for row in found][1:3] == [False, True]
    assert toxicity.grade_toxicity(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_toxicity_without_examples(spark):
    texts = spark.createDataFrame(ODD, SCHEMA)
    model = toxicity.fit_severity(texts, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row["grade"] for row in toxicity.grade_toxicity(texts, model).collect()} == {0}


def test_ordinal_weights_are_shared():
    # Mild texts have one mark, severe ones two; a third mark means nothing.
    rows = np.array([1, 2, 2, 3, 4, 4, 0, 3])
    columns = np.array([0, 0, 1, 0, 0, 1, 2, 2])
    weights, thresholds = toxicity.fit_ordinal(rows, columns, np.array([0, 1, 2, 1, 2]), 3)
    assert thresholds[0] < weights[0] < thresholds[1] < weights[0] + weights[1]
