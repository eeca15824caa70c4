"""Clean the ``documents`` table and pack it into training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before
kept. Its result is written before the next stage starts. All but the last return the
columns of ``documents``.

Documents with a null or empty text are never toxic, near copies or contaminated; of several
one stays, as of other equal texts. Of rows that share an id and a text one stays too. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake.llm import bloom, decontamination, exact, near, packing, toxicity
from valuelake.llm.jobs import tokenizer_path
from valuelake.sources.staging import staged


#: Texts that Python tasks get at once. Spark's usual 10,000 can take a good part of an executor.
TEXTS_AT_ONCE = 2_000


def _in_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size for Python tasks, if it is larger. It stays so afterwards."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= TEXTS_AT_ONCE:
        spark.conf.set(setting, TEXTS_AT_ONCE)


def _without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """Documents less those whose verdict fulfils ``rejected``."""
    return bloom.without(docs, staged(verdicts.where(rejected).select("doc_id", "text_key"), "rejected"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop all that are toxic."""
    _in_small_batches(spark)
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.graded(spark, model)["grade"] == 0)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one with the largest id."""
    _in_small_batches(spark)
    verdicts = staged(exact.deduplicate_table(docs).where("group_size > 1"), "copies")
    left = _without(docs, verdicts, "not kept")
    # The largest id can stand on several rows: a document was delivered twice, or none has an id.
    kept = verdicts.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    repeated = bloom.build(kept.select(F.xxhash64("doc_id").alias("hash")), "hash")
    perhaps = bloom.perhaps(spark, F.xxhash64("doc_id"), repeated)
    one = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("one")
    digest = F.sha2(exact.normalized(F.col("text")), 256).alias("digest")
    return left.where(~perhaps).unionByName(left.where(perhaps).groupBy("doc_id", digest).agg(one).select("one.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one document with the smallest id."""
    _in_small_batches(spark)
    return _without(docs, near.near_duplicates(docs), "not kept")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    _in_small_batches(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, items), "contaminated")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into token sequences."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
