"""Label keys and vocabularies over the fact store.

Exact matching compares ``match_key`` forms; fuzzy matching compares word sets of
``normalize_label`` forms. Both are plain Column expressions, so label work stays
inside the JVM and is computed once per distinct label or vocabulary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.functions import match_key, normalize_label


def label_match_keys(facts: DataFrame) -> DataFrame:
    """One row per distinct concept_id with its exact-match key."""
    return (facts.select("concept_id").distinct()
            .select("concept_id", match_key("concept_id").alias("match_key")))


def normalized_labels(facts: DataFrame) -> DataFrame:
    """One row per distinct concept_id with its fuzzy-matching normal form."""
    return (facts.select("concept_id").distinct()
            .select("concept_id", normalize_label("concept_id").alias("normalized")))


def label_vocabulary(facts: DataFrame, per_statement: bool = True,
                     with_match_keys: bool = False) -> DataFrame:
    """Distinct labels per company (and statement), one raw label per normal form.

    ``concept_id`` is the greatest raw label with the normal form and ``n_labels``
    the number of distinct raw labels sharing it. Empty normal forms are kept.
    With ``per_statement=False`` the vocabulary spans all statements and
    ``statement_type`` is null. With ``with_match_keys`` a ``match_keys`` column
    lists the exact-match keys of all raw labels sharing the normal form.
    """
    keys = ["cik", "form", "statement_type"] if per_statement else ["cik", "form"]
    aggs = [F.max("concept_id").alias("concept_id"),
            F.size(F.collect_set("concept_id")).cast("long").alias("n_labels")]
    if with_match_keys:
        aggs.append(F.collect_set(match_key("concept_id")).alias("match_keys"))
    vocab = (facts.select(*keys, "concept_id", normalize_label("concept_id").alias("normalized"))
             .groupBy(*keys, "normalized").agg(*aggs))
    if not per_statement:
        vocab = vocab.withColumn("statement_type", F.lit(None).cast("string"))
    extra = ["match_keys"] if with_match_keys else []
    return vocab.select("cik", "form", "statement_type", "normalized", "concept_id", "n_labels", *extra)
