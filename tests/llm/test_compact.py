"""Vector codes, runs and fingerprints against plain Python. All inputs are made up."""

from __future__ import annotations

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from valuelake.llm import codebooks
from valuelake.llm.runs import find_runs
from valuelake.llm.sketches import KEPT, fingerprint, likeness, merged, with_sketch

DOCS = "doc_id long, text string"
VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(n, seed, length=16):
    numbers = np.random.default_rng(seed)
    centres = numbers.normal(0, 1, (5, length))
    return [(i * 3, (centres[i % 5] + numbers.normal(0, 0.2, length)).astype(np.float32).tolist(), i % 4 or None) for i in range(n)]


@pytest.mark.parametrize("n", [1, 10, 300])
def test_vector_codes(spark, n):
    rows = vectors(n, n)
    same = [(1000 + i, rows[0][1], 7) for i in range(40)]  # a repeated vector
    odd = [(-5, None, 1), (-4, [], 1), (-3, [float("nan")] * 16, 1), (-2, [float("inf")] + [0.0] * 15, 1), (-1, [None] * 16, 1)]
    table = spark.createDataFrame(rows + same + odd, VECTORS).withColumn("code", F.lit("x"))
    codes, books = codebooks.compress(table)
    want, entries = plain.vector_codes([row[:2] for row in rows + same])
    found = codebooks.with_label_error(codes).collect()
    assert books.entries.tolist() == entries
    assert {row["vec_id"]: (bytes(row["code"]), row["error"]) for row in found} == want
    labels = {row[0]: row[2] for row in rows + same}
    for row in found:
        assert row["label_error"] == sum(want[i][1] for i, label in labels.items() if label == row["label"])


def test_no_vectors(spark):
    assert codebooks.compress(spark.createDataFrame([], VECTORS)) is None
    assert codebooks.compress(spark.createDataFrame([(1, None, 1)], VECTORS)) is None


def test_nearest_prefers_the_first_of_equal_entries():
    entries = np.array([[5, 5], [0, 0], [0, 0], [2, 0], [0, 2]])
    parts = np.array([[1, 0], [0, 0], [1, 1], [9, 9]])
    for last in range(5):
        found, distance = codebooks.nearest(parts, entries, np.full(4, last))
        assert found.tolist() == [1, 1, 1, 0]
        assert distance.tolist() == [1, 0, 2, 32]


def repeating(pick):
    words = []
    while len(words) < pick.choice([0, 20, 200, 500]):
        period = [str(pick.randrange(pick.choice([1, 2, 2, 3, 40]))) for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 12, 16, 17, 24, 31, 50]))]
        words += (period * 8)[: int(len(period) * pick.choice([1, 2, 3.5, 4, 4.5, 6]))]
    return words


def test_runs(spark):
    pick = random.Random(11)
    texts = {i: repeating(pick) for i in range(200)}
    texts[500] = ["a"] * 6000
    texts[501] = (["a"] * 900 + ["b"]) * 5  # a long period whose words have a short one
    texts[502] = ["a"] * 5
    rows = [(i, pick.choice([" ", "\n", " \t "]).join(words)) for i, words in texts.items()]
    rows += [(900, None), (901, ""), (902, " \n"), (None, "b b b b b b"), (903, "x x"), (903, "x x")]
    found = find_runs(spark.createDataFrame(rows, DOCS).withColumn("runs", F.lit(1)).repartition(3)).collect()
    assert len(found) == len(rows)
    total = 0
    for row in found:
        words = texts.get(row["doc_id"], {None: ["b"] * 6, 903: ["x", "x"]}.get(row["doc_id"], []))
        if row["doc_id"] == 501:
            # Too slow in plain Python: the whole text, and each stretch of the same word.
            assert len(row["runs"]) == 6 and (0, 4505, 901) in map(tuple, row["runs"])
            assert row["collapsed"] == "a b"
            continue
        runs, left = plain.word_runs(words) if row["doc_id"] != 500 else ([(0, 6000, 1)], ["a"])
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == " ".join(left)
        total += len(runs)
    assert total > 200
    assert find_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints(spark):
    pick = random.Random(3)
    words = [str(pick.random()) for _ in range(4000)]
    texts = {
        0: None, 1: "", 2: " \n ", 3: "one", 4: "one two three four", 5: "one  two\nthree four ",
        6: " ".join(words), 7: " ".join(words[:1000]), 8: " ".join(words[2000:] + words[:500][::-1]), 9: "a " * 100_000,
    }
    table = spark.createDataFrame(list(texts.items()), DOCS).withColumn("words", F.lit(1))
    rows = with_sketch(table, "text", "sketch").withColumn("shown", fingerprint(F.col("sketch")))
    assert rows.columns == ["doc_id", "text", "words", "sketch", "shown"]
    found = {row["doc_id"]: row for row in rows.collect()}
    assert [len(found[i]["sketch"]) for i in (0, 1, 2, 3, 4, 9)] == [0, 0, 0, 1, 1, 1]
    assert found[4]["sketch"] == found[5]["sketch"] != found[3]["sketch"]
    assert len(found[6]["shown"]) == 16 * len(found[6]["sketch"])
    assert abs(len(found[6]["sketch"]) * KEPT - 3996) < 600
    one, other = rows.select("doc_id", "sketch"), rows.selectExpr("doc_id AS other_id", "sketch AS other")
    both = one.join(other).select("doc_id", "other_id", likeness(F.col("sketch"), F.col("other")).alias("alike"))
    alike = {(row[0], row[1]): row[2] for row in both.collect()}
    assert all(alike[i, i] == 1 for i in texts) and alike[0, 1] == 1 and alike[1, 3] == 0
    assert alike[7, 6] == alike[6, 7] == 1
    assert abs(alike[8, 6] - 0.8) < 0.1 and alike[8, 7] < 0.05
    # The fingerprint of two texts together is that of all their shingles.
    parts = one.where("doc_id = 7").join(other.where("other_id = 8"))
    union = parts.select(merged(F.col("sketch"), F.col("other"))).first()[0]
    assert union == sorted(set(found[7]["sketch"]) | set(found[8]["sketch"]))
