"""Append-only sinks for the news and post tables, with fixed schemas.

Rows are cast to the table schema before writing, so a feed whose inferred
types drift cannot change the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelake import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; missing columns are null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append(df: DataFrame, target: str, schema: T.StructType, fmt: str = "parquet") -> None:
    conform(df, schema).write.mode("append").format(fmt).save(target)


def read_sink(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(target)


def append_news(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append rows to the news table (uuid, title, publisher, link, date, ticker, newsBody)."""
    append(df, target, schemas.NEWS_TABLE, fmt)


def append_posts(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append rows to the post table (ticker, title, upvotes, link, textBody)."""
    append(df, target, schemas.POSTS_TABLE, fmt)
