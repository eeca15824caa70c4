"""A versioned Parquet fact store with key-based upserts.

Spark cannot safely overwrite a folder it is reading, so every merge writes a new
version folder ``v=000001, v=000002, ...`` next to the old ones. Each version is
partitioned by form (a filter on form prunes whole folders), and each of its files
holds a sorted range of companies (statistics let a filter on cik skip files);
partitioning by company would make many tiny files. A version counts
only once its ``_SUCCESS`` marker exists (written by Spark's output committer at
job commit), so a job that dies half-way leaves the previous version in force.
One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.operators.statements import statement_rank

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def written_versions(spark: SparkSession, root: str, prefix: str = _PREFIX) -> list[int]:
    """Numbers of all ``<prefix><number>`` folders under ``root``, unfinished ones included."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of the folder at ``path`` completed."""
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


class FactStore:
    """Fact store at ``root``; one row per ``key`` after every merge.

    ``key`` defaults to (cik, form, statement_type, concept_id, end_date). The
    older four-column key (cik, concept_id, end_date, form) is available with
    ``by_statement=True``, where the statement order breaks ties within a filing.
    """

    def __init__(self, spark: SparkSession, root: str,
                 key: Sequence[str] = tuple(schemas.FACT_KEY), by_statement: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.by_statement = by_statement
        self.columns = schemas.FACTS.fieldNames()
        self.schema = schemas.FACTS

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def latest_version(self) -> int | None:
        """Number of the newest committed version; older folders are not looked at."""
        newest_first = reversed(written_versions(self.spark, self.root))
        return next((v for v in newest_first if is_committed(self.spark, self.version_path(v))), None)

    def read(self) -> DataFrame:
        """The newest committed version; an empty typed table when there is none."""
        return self.read_all().select(*schemas.FACTS.fieldNames())

    def read_all(self) -> DataFrame:
        """The newest committed version with every stored column."""
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).parquet(self.version_path(v))
                .select(*self.columns))

    def _order(self, tag: int, with_source: bool):
        cols = [F.lit(tag).alias("tag")]
        if with_source:
            cols += [F.col("filed"), F.col("accession")]
            if self.by_statement:
                cols.append(statement_rank().alias("stmt_rank"))
            cols.append(F.col("line_no"))
        else:
            cols += [F.lit(None).cast("date").alias("filed"),
                     F.lit(None).cast("string").alias("accession")]
            if self.by_statement:
                cols.append(F.lit(None).cast("int").alias("stmt_rank"))
            cols.append(F.lit(None).cast("int").alias("line_no"))
        return F.struct(*cols)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merged rows of the store and ``batch`` (not written).

        ``batch`` holds fact columns plus ``filed`` and ``accession`` of the filing
        each row came from. Within the batch the newest filing, then (four-column
        key only) the later statement, then the largest line_no wins; batch rows
        replace stored rows of equal key. One aggregate does both, so there is a
        single shuffle on the key with map-side combining.
        """
        fields = self.columns
        payload = [c for c in fields if c not in self.key]
        stored = self.read_all().select(*fields, self._order(0, False).alias("_o"))
        fresh = batch.select(*fields, self._order(1, True).alias("_o"))
        both = stored.unionByName(fresh)
        agg = both.groupBy(*self.key).agg(
            F.max_by(F.struct(*payload), F.col("_o")).alias("_row"))
        return agg.select(*self.key, "_row.*").select(*fields)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` into the store as a new version and return the store.

        An empty batch leaves the store as it was: nothing is written when a store
        exists, and a first version of an empty batch is an empty table. Merging
        the same batch again yields the same rows.
        """
        current = self.latest_version()
        if current is not None and batch.isEmpty():
            return self.read()
        merged = self.merge(batch)
        # A write that died keeps its number, so the next one goes beyond it.
        target = self.version_path(max([0, *written_versions(self.spark, self.root)]) + 1)
        # Each file holds a range of companies, so a filter on cik skips the others.
        (merged.repartitionByRange("form", "cik", "statement_type", "concept_id")
         .sortWithinPartitions("form", "cik", "statement_type", "concept_id", "end_date")
         .write.mode("errorifexists").partitionBy("form").parquet(target))
        return self.read()


def register_facts(spark: SparkSession, root: str, view: str = "facts") -> DataFrame:
    """Expose the newest committed version of the store at ``root`` to SQL as ``view``.

    With no committed version the view is an empty table with the fact schema.
    """
    df = FactStore(spark, root).read()
    df.createOrReplaceTempView(view)
    return df
