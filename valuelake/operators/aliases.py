"""Find labels that stand for a standard metric but are missing from its aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake import schemas
from valuelake.functions import match_key, strip_spaces
from valuelake.rules import MetricRules
from valuelake.sources.literal import literal_frame

_ALIAS = schemas.struct(("metric", schemas.S), ("match_key", schemas.S), ("statement_type", schemas.S))


def missing_aliases(lines: DataFrame, resolved: DataFrame, rules: MetricRules) -> DataFrame:
    """Labels that the concept tags of statement lines give to a metric, but its aliases don't.

    A tag means the metric whose aliases most companies use on lines with this tag, in the
    metric's home statement; metrics without one are left out. Every other label on such
    lines is a row. ``n_companies`` have it in that statement. ``n_gained`` of them are not
    in ``resolved`` (cik, metric), which holds the companies whose metric has an alias already.
    """
    keys = {(metric, key, statement) for metric, key, statement, _ in rules.exact_keys() if statement is not None}
    aliases = F.broadcast(literal_frame(lines.sparkSession, sorted(keys), _ALIAS))
    held = lines.select("cik", "statement_type", match_key(strip_spaces("label")).alias("match_key"), "concept").distinct()
    tagged = held.filter(F.col("concept") != "")
    label, tag = ["statement_type", "match_key"], ["statement_type", "concept"]
    users = (tagged.join(aliases, label).select(*tag, "metric", "cik").distinct()
             .groupBy(*tag, "metric").agg(F.count(F.lit(1)).alias("users")))
    meaning = users.groupBy(*tag).agg(F.min_by("metric", F.struct(-F.col("users"), "metric")).alias("metric"))
    missing = (tagged.select(*label, "concept").distinct().join(meaning, tag).select(*label, "metric").distinct()
               .join(aliases, [*label, "metric"], "left_anti"))
    found = (held.select(*label, "cik").distinct().join(missing, label)
             .join(resolved.select("cik", "metric", F.lit(True).alias("resolved")).distinct(), ["cik", "metric"], "left"))
    return found.groupBy("metric", "match_key").agg(
        F.count(F.lit(1)).alias("n_companies"), F.count_if(F.col("resolved").isNull()).alias("n_gained"))
