"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from valuelake.session import run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from the written rows: they are computed once, and a lost
    executor costs no more than the tasks that it ran.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
