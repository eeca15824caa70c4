"""Grade the toxicity of texts by cumulative-link ordinal regression.

One score, the sum of the weights of a text's features, is compared with rising
thresholds: the chance of grade k or worse is logistic(score - threshold k). All grades
share the weights, so a mark learnt from mild texts counts for severe ones too. Features
are sparse: whole words and beginnings of words, hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelake.sources.staging import staged
from valuelake.llm.words import ALPHANUMERIC, LOWER, Words, mix, slices, split

#: Labelled texts to learn from, at most, of each label: chosen by a hash of their ids.
SAMPLE = 6_000

#: Features that get a weight, at most: those that tell the labels apart best.
FEATURES = 4_096

#: Least log-likelihood ratio of a feature that toxic texts have more often than others. By
#: chance one feature in a million gets there, however rare or common it is.
SIGNIFICANT = 24

#: How many times as common in toxic texts as in others a feature has to be. Words that lean less
#: to one side say little, but stand in most texts.
TIMES = 2

#: Hashed features lie in 0 .. 2**HASH_BITS - 1.
HASH_BITS = 20

#: Beginnings of words that count as features, in bytes.
PREFIXES = (4, 6)


@dataclass(frozen=True)
class SeverityModel:
    """A weight for each hashed feature, and the rising thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def hashed_features(words: Words) -> list[np.ndarray]:
    """Arrays of one feature per word: the word itself, then its beginnings."""
    shift = np.uint64(64 - HASH_BITS)
    out = [(words.hashes() >> shift).astype(np.int64)]
    padded = np.append(words.data, np.zeros(max(PREFIXES), np.uint8))
    for n in PREFIXES:
        code = np.full(len(words), n, np.uint64)
        for i in range(n):
            byte = np.where(words.starts + i < words.ends, LOWER[padded[words.starts + i]], 0)
            code = code << np.uint64(8) | byte.astype(np.uint64)
        out.append((mix(code) >> shift).astype(np.int64))
    return out


def _distinct(words: Words, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features among the ``wanted`` (a flag for each): text, feature."""
    rows = words.rows()
    pairs = [(rows[keep] << HASH_BITS) + f[keep] for f in hashed_features(words) for keep in [wanted[f]]]
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _sample(labels: DataFrame) -> DataFrame:
    """doc_id and toxic of at most SAMPLE texts of each label; of a repeated id, toxic wins."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sides = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for x in (0, 1)]
    return sides[0].unionByName(sides[1])


def _severity(toxic: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Grades: 0 for texts that are not toxic; toxic ones get 2 if they have more marks than most, else 1."""
    middle = np.median(marks[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (marks > middle), 0)


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 400, ridge: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likely; text ``rows[i]`` has feature ``columns[i]``.

    Texts of grade 0 count as much, together, as all others.
    """
    top = max(int(grades.max(initial=0)), 1)
    share = 0.5 / np.maximum(np.bincount(np.minimum(grades, 1), minlength=2), 1)[np.minimum(grades, 1)]
    x = np.concatenate([np.zeros(features), np.arange(1.0, top + 1)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        score = np.bincount(rows, x[columns], len(grades))
        edges = np.concatenate([[-np.inf], x[features:], [np.inf]])
        upper = 1 / (1 + np.exp(edges[grades] - score))
        lower = 1 / (1 + np.exp(np.minimum(edges[grades + 1] - score, 700)))
        lower[grades == top] = 0
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.concatenate([np.bincount(columns, (share * (upper + lower - 1))[rows], features), np.zeros(top)])
        up = np.bincount(grades, share * upper * (1 - upper) / chance, top + 2)
        down = np.bincount(grades + 1, share * lower * (1 - lower) / chance, top + 2)
        slope[features:] = (up - down)[1 : top + 1]
        slope[:features] += ridge * x[:features]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        x[features:] = np.maximum.accumulate(x[features:] + 0.01 * np.arange(top)) - 0.01 * np.arange(top)
    return x[:features], x[features:]


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from labelled documents (``labels``: doc_id, toxic 0 or 1).

    At most SAMPLE texts of each label and FEATURES features reach the driver. Without
    toxic examples, the model finds no text toxic.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.ones(1 << HASH_BITS, bool)
        for part in (part for batch in batches for part in slices(batch)):
            rows, found = _distinct(split(part["text"], ALPHANUMERIC, lower=True), every)
            edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found, pa.int32()))
            yield pa.record_batch([part["toxic"], lists], ["toxic", "features"])

    # At most 2 * SAMPLE ids.
    chosen = docs.select("doc_id", "text").join(F.broadcast(_sample(labels)), "doc_id")
    known = staged(
        chosen.select(F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(read, "toxic int, features array<int>")
        .withColumn("row", F.monotonically_increasing_id()),
        "toxicity-examples",
    )
    totals = known.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    n_toxic, n_clean = (int(totals.get(x, 0)) for x in (1, 0))
    nothing = SeverityModel(np.zeros(1 << HASH_BITS, np.float32), np.array([np.inf]))
    if not n_toxic:
        return nothing
    held = known.select("row", "toxic", F.explode("features").alias("feature"))
    clean_with = F.sum(1 - F.col("toxic"))
    total = n_toxic + n_clean

    def part(count: Column, of: int, found: Column) -> Column:
        """What ``count`` of ``of`` texts say, where ``found`` of all have the feature."""
        return F.when(count > 0, count * F.log(count * total / (found * of))).otherwise(0.0)

    toxic, clean, both = F.col("toxic_with"), F.col("clean_with"), F.col("toxic_with") + F.col("clean_with")
    ratio = part(toxic, n_toxic, both) + part(clean, n_clean, both)
    ratio += part(n_toxic - toxic, n_toxic, total - both) + part(n_clean - clean, n_clean, total - both)
    telling = (
        held.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic_with"), clean_with.alias("clean_with"))
        .where(toxic * n_clean > TIMES * clean * n_toxic)
        .select("feature", (2 * ratio).alias("tells"))
        .where(F.col("tells") >= SIGNIFICANT)
        .orderBy(F.desc("tells"), "feature")
        .limit(FEATURES)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("tells"), "feature")) - 1
    telling = telling.withColumn("column", rank).toPandas()
    columns = np.full(1 << HASH_BITS, -1)
    columns[telling["feature"]] = telling["column"]
    picked = F.broadcast(docs.sparkSession.createDataFrame(telling[["feature", "column"]], "feature int, column int"))
    texts = known.select("row", "toxic").toPandas().sort_values("row").reset_index(drop=True)
    pairs = held.join(picked, "feature").select("row", "column").toPandas()
    rows = np.searchsorted(texts["row"], pairs["row"])
    toxic = texts["toxic"].to_numpy() == 1
    grades = _severity(toxic, np.bincount(rows, minlength=len(texts)))
    weights, thresholds = fit_ordinal(rows, pairs["column"].to_numpy(), grades, len(telling))
    spread = np.zeros(1 << HASH_BITS, np.float32)
    spread[telling["feature"]] = weights[telling["column"]]
    return SeverityModel(spread, thresholds)


def graded(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """``severity`` (the expected grade) and ``grade`` (the highest that is more likely than not)."""
    sent = spark.sparkContext.broadcast((model.weights, model.thresholds))

    @F.arrow_udf("severity double, grade int")
    def grade(texts: pa.Array) -> pa.Array:
        weights, thresholds = sent.value
        scores = [np.zeros(0)]
        for part in slices(pa.record_batch([texts], ["text"])):
            rows, found = _distinct(split(part["text"], ALPHANUMERIC, lower=True), weights != 0)
            scores.append(np.bincount(rows, weights[found], part.num_rows))
        chance = 1 / (1 + np.exp(thresholds - np.concatenate(scores)[:, None]))
        severity, worse = pa.array(chance.sum(1)), pa.array((chance >= 0.5).sum(1), pa.int32())
        return pa.StructArray.from_arrays([severity, worse], ["severity", "grade"])

    return grade(text)


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: doc_id, severity, grade, toxic (grade 1 or worse).

    Null and empty texts have no features and get the lowest severity. Rows with a null or
    repeated doc_id are graded like any other; other columns are ignored.
    """
    return (
        docs.select("doc_id", graded(docs.sparkSession, model).alias("graded"))
        .select("doc_id", "graded.*")
        .withColumn("toxic", F.col("grade") > 0)
    )
