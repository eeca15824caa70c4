"""Follow statement lines through the years although companies rename them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelake.functions import normalize_label, strip_spaces
from valuelake.operators.components import connected
from valuelake.operators.statements import statement_facts
from valuelake.sources.staging import staged

STATEMENT = ["cik", "statement_type"]


def _same_amount(lines: DataFrame) -> DataFrame:
    """Pairs of labels under which filings give one amount for one date: a < b."""
    facts = statement_facts(lines).select(
        *STATEMENT, "end_date", F.round("value").alias("amount"), normalize_label("concept_id").alias("label"))
    known = facts.filter((F.col("amount") != 0) & (F.col("label") != "")).distinct()
    labels = known.groupBy(*STATEMENT, "end_date", "amount").agg(F.sort_array(F.collect_set("label")).alias("labels"))
    # Nearly every amount has one label; only the others are paired.
    several = labels.filter(F.size("labels") > 1).select(*STATEMENT, "labels", F.posexplode("labels").alias("i", "a"))
    later = F.slice("labels", F.col("i") + 2, F.size("labels"))
    return several.select(*STATEMENT, "a", F.explode(later).alias("b")).distinct()


def label_lineage(lines: DataFrame) -> DataFrame:
    """One row per company, statement and normalized label, with the line's current label.

    ``lines`` are wide statement lines with their filing's ``filed``. Two labels belong to one
    line when different filings give the same amount for the same date under them, and no
    filing has both. Amounts are compared in whole units; zero says nothing. Labels that are
    connected over others are one line too.

    Companies are dealt over a fixed number of tasks (``spark.sql.shuffle.partitions``): lines
    repeat so much that, by their compressed size, Spark would give far too many to one task.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(parts, "cik")
    label = normalize_label(strip_spaces("label")).alias("label")
    held = lines.select(*STATEMENT, "accession", "filed", label).filter(F.col("label") != "")
    labels = staged(held.groupBy(*STATEMENT, "label").agg(
        F.collect_set("accession").alias("filings"), F.max(F.struct("filed", "accession")).alias("last")), "labels")
    pairs = _same_amount(lines)
    for side in ("a", "b"):
        pairs = pairs.hint("shuffle_hash").join(labels.select(*STATEMENT, F.col("label").alias(side), F.col("filings").alias(f"in_{side}")),
                           [*STATEMENT, side])
    apart = pairs.filter(~F.arrays_overlap("in_a", "in_b"))
    nodes = [F.struct(*STATEMENT, F.col(side).alias("label")).alias(side) for side in ("a", "b")]
    rooted = (labels.withColumn("node", F.struct(*STATEMENT, "label"))
              .join(connected(apart.select(*nodes)), "node", "left")
              .withColumn("line", F.coalesce("root", "node")))
    line = Window.partitionBy("line")
    return (rooted.withColumn("newest", F.max("last").over(line))
            .select(*STATEMENT, F.col("label").alias("normalized"),
                    F.min(F.when(F.col("last") == F.col("newest"), F.col("label"))).over(line).alias("current_label"),
                    F.count(F.lit(1)).over(line).alias("n_labels"), F.col("last.filed").alias("last_filed")))
