"""Allow or block URLs by a list of hosts and path prefixes.

Each URL is looked up under every name that a rule for it could have: each parent host,
with each path prefix of a listed length. A blocked Bloom filter of the listed names drops
almost all of these look-ups inside the task; the rest meet the list in an exact join,
which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelake.llm import bloom

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def _names(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Each parent host (the host too) of up to ``labels`` labels, with each prefix of the path."""
    parts = F.split(host, r"\.", -1)
    n = F.size(parts)
    parents = F.transform(
        F.sequence(F.greatest(F.lit(1), n - labels + 1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), ".")
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda size: size <= F.char_length(path)),
        lambda size: F.substring(path, F.lit(1), size),
    )
    return F.flatten(F.transform(parents, lambda parent: F.transform(prefixes, lambda p: F.concat(parent, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", blocks: int = bloom.BLOCKS) -> DataFrame:
    """One row per page: page_id, host, path, the ``rule`` that decides (else null), verdict.

    ``rules`` has ``rule`` (host and path prefix, like ``example.com/en/``) and ``verdict``.
    A rule fits its host and all subdomains if the path starts with the rule's path; the
    longest rule wins, then the alphabetically first. Pages that no rule fits, null and
    malformed URLs among them, get the verdict ``otherwise``. A rule listed twice counts
    once, with its alphabetically last verdict (``block``); null rules are ignored.
    """
    listed = (
        rules.where(F.col("rule").isNotNull())
        .select(F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER).alias("parent"), "rule", "verdict")
        .withColumn("tail", F.expr("substring(rule, char_length(parent) + 1)"))
        .groupBy(F.concat("parent", "tail").alias("name"))
        .agg(
            F.max("verdict").alias("verdict"),
            F.max(F.size(F.split("parent", r"\.", -1))).alias("labels"),
            F.max(F.char_length("tail")).alias("length"),
        )
    )
    # Path lengths of rules: no more than a URL has characters.
    shape = listed.agg(F.max("labels"), F.sort_array(F.collect_set("length"))).first()
    labels, lengths = shape[0] or 1, list(shape[1]) or [0]
    bits = bloom.build(listed.select(F.xxhash64("name").alias("hash")), "hash", blocks)

    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    names = F.explode(_names(F.col("host"), F.col("path"), labels, lengths))
    looked_up = judged.select("host", "path").distinct().select("host", "path", names.alias("name"))
    found = (
        bloom.screened(looked_up, F.xxhash64("name"), bits)
        .join(listed.select("name", "verdict"), "name")
        .groupBy("host", "path")
        .agg(F.min_by(F.struct("name", "verdict"), F.struct(-F.char_length("name"), "name")).alias("found"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"),
    )
