"""Small fixed tables (rules, name lists) as in-plan literal relations.

A literal relation is planned as a local table scan: broadcasting it needs no
Spark job, and the optimizer can fold work over it. Use only for tables whose
size is fixed by code or configuration, never for data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _arg(value):
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return value


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, planned as a local table scan."""
    if not rows:
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    args, tuples = {}, []
    for i, row in enumerate(rows):
        marks = []
        for j, value in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = _arg(value)
            marks.append(f":{key}")
        tuples.append("(" + ", ".join(marks) + ")")
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                     for f in schema.fields)
    aliases = ", ".join(f"`{n}`" for n in names)
    return spark.sql(f"SELECT {cols} FROM VALUES {', '.join(tuples)} AS t({aliases})", args=args)
