"""Corpus jobs over landed tables: each takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake.llm import codebooks, decontamination, exact, near, packing, passages, sharding, toxicity, urls

#: Hosts and paths that a crawl keeps or leaves out.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts, in reproducible random order."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page by the crawl's rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark's passages in all documents."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents with equal texts, whatever the case of A-Z."""
    return exact.deduplicate_table(_table(spark, data_dir, "documents"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and grade the toxicity of all."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, _table(spark, data_dir, "labels"))
    return toxicity.grade_toxicity(docs, model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that have four fifths of their pairs of neighbouring words in common."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document has; kept words as digests."""
    kept = passages.remove_passages(_table(spark, data_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to eight half-byte codes; codes in hexadecimal digits."""
    made = codebooks.compress(_table(spark, data_dir, "embeddings"))
    if made is None:
        schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], schema)
    codes, books = made
    return codebooks.with_label_error(codes).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )
