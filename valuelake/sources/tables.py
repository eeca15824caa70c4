"""Typed readers for the landed tables.

Each table is one Parquet file or folder ``<data_dir>/<name>.parquet``. Readers
pass an explicit schema, so Spark neither samples nor infers, and Parquet gets
column pruning and filter pushdown from whatever the caller selects.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelake import schemas

PERIOD_COLUMN = re.compile(r"^p_\d{4}_\d{2}_\d{2}$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    if name == "statement_lines":
        return read_statements(spark, table_path(data_dir, name))
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def read_statement_ids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Only the id columns of wide statements (no footer read needed)."""
    schema = T.StructType([T.StructField(n, t, True) for n, t in schemas.STATEMENT_ID_FIELDS])
    return spark.read.format(fmt).schema(schema).load(path)


def statement_schema(file_schema: T.StructType) -> T.StructType:
    """Explicit schema of a wide statement file: typed id columns, text cells.

    The id columns keep their declared types; every other column in the file is
    a cell column read as text. Which cell columns are periods is decided later
    by name (``period_columns``).
    """
    fields = [T.StructField(n, t, True) for n, t in schemas.STATEMENT_ID_FIELDS]
    ids = set(schemas.STATEMENT_ID_COLUMNS)
    fields += [T.StructField(f.name, T.StringType(), True)
               for f in file_schema.fields if f.name not in ids]
    return T.StructType(fields)


def read_statements(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read wide statements: the files' footers name the columns, we fix the types.

    Only footers are read to learn the column names (merged over all files, as
    companies report different periods); the scan itself uses the explicit
    schema built from them.
    """
    if fmt == "csv":
        return _read_csv_statements(spark, path)
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return spark.read.format(fmt).schema(statement_schema(reader.load(path).schema)).load(path)


def _read_csv_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV statements, whose columns match by position: files of one header at a time."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        header = tuple(spark.read.option("header", "true").csv(file).columns)
        groups.setdefault(header, []).append(file)
    ids = {name: kind for name, kind in schemas.STATEMENT_ID_FIELDS}
    parts = []
    for header, files in groups.items():
        schema = T.StructType([T.StructField(c, ids.get(c, T.StringType()), True) for c in header])
        parts.append(spark.read.option("header", "true").schema(schema).csv(files))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast(k).alias(c) for c, k in ids.items()],
                      *[c for c in out.columns if c not in ids])


def files_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of every file under ``path``: changes when the input does."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    out = []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def cell_columns(df: DataFrame, carry: tuple[str, ...] = ()) -> list[str]:
    """All columns of a wide statement that hold cell text.

    ``carry`` names extra non-cell columns joined onto the statement.
    """
    ids = set(schemas.STATEMENT_ID_COLUMNS) | set(carry)
    return [c for c in df.columns if c not in ids]


def period_columns(df: DataFrame, carry: tuple[str, ...] = ()) -> list[str]:
    """Cell columns named exactly ``p_YYYY_MM_DD``."""
    return [c for c in cell_columns(df, carry) if PERIOD_COLUMN.match(c)]
