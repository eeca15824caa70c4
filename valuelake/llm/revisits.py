"""Fill in web captures that say "not modified" from the capture they refer to.

A crawler that gets status 304 stores a revisit record: headers, but no body. Its content
is that of the latest earlier full response for the same URL, provided the validators
(ETag, Last-Modified) agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelake.llm.urls import host_and_path

#: Headers that a 304 response may update in the stored one.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Host (A-Z in lower case), path (``/`` if empty) and query; null without a host.

    A port that the scheme has anyway is left out.
    """
    host, path = host_and_path(url)
    usual = F.when(url.rlike("(?i)^https:"), ":443$").when(url.rlike("(?i)^http:"), ":80$")
    host = F.coalesce(F.regexp_replace(host, usual, ""), host)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query))


def _header_names(headers: Column) -> Column:
    """Headers with names in lower case; of a repeated name, the first value stays."""
    entries = F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"])
    )


def _latest_earlier(captures: DataFrame) -> DataFrame:
    """Add to each capture the latest response (``found``) of its URL up to its time.

    A URL's captures are looked through day by day; each day starts with the latest
    response of the days before. One task so never needs all captures of a busy URL.
    """
    response = F.struct("date", "record_id", "etag", "modified")
    days = captures.groupBy("url", "day").agg(F.max(F.when(F.col("full"), response)).alias("last"))
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Of captures at one time, responses come first, so that a revisit can refer to them.
    within = Window.partitionBy("url", "day").orderBy("date", F.desc("full"), "record_id")
    latest = F.last(F.when(F.col("full"), response), ignorenulls=True).over(within)
    return (
        captures.withColumn("today", latest)
        .join(carried, ["url", "day"])
        .withColumn("found", F.coalesce("today", "carried"))
        .drop("today", "carried")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, date, outcome, response_id, status, headers, body.

    ``captures`` has record_id, url, date, type (``response`` or ``revisit``),
    status, headers (a map) and body. The outcome is ``resolved``; ``changed`` if the
    latest earlier response has another ETag (weak or strong alike) or, where the revisit
    has no ETag, another Last-Modified; or ``no response``. Only resolved revisits have
    the last four columns: the response's status and body, and its headers with those that
    a 304 may update taken from the revisit. A revisit without validators is taken at its
    word. Only responses with status 200 count as full. Captures without url or date are
    never matched. Rows that share a record_id are copies and count once. Other columns are
    ignored.
    """
    named = captures.select(
        "record_id",
        canonical_url(F.col("url")).alias("url"),
        "date",
        "type",
        "status",
        "body",
        _header_names(F.col("headers")).alias("headers"),
    )
    etag = F.regexp_replace(F.try_element_at("headers", F.lit("etag")), "^W/", "")
    narrow = named.where("type = 'revisit' or type = 'response' and status = 200").select(
        "record_id",
        "url",
        "date",
        F.to_date("date").alias("day"),
        (F.col("type") == "response").alias("full"),
        etag.alias("etag"),
        F.try_element_at("headers", F.lit("last-modified")).alias("modified"),
    )
    timed = F.col("url").isNotNull() & F.col("date").isNotNull()
    same = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("etag").isNull() & F.col("modified").isNull())
    same = same | (F.col("etag").isNull() & F.coalesce(F.col("modified") == F.col("found.modified"), F.lit(False)))
    outcome = F.when(F.col("found").isNull(), "no response").when(same, "resolved").otherwise("changed")
    matched = _latest_earlier(narrow.where(timed)).where(~F.col("full")).withColumn("outcome", outcome)
    response_id = F.when(F.col("outcome") == "resolved", F.col("found.record_id"))
    links = matched.select("record_id", "outcome", response_id.alias("response_id")).dropDuplicates(["record_id"])

    updates = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    revisits = named.where("type = 'revisit'").select("record_id", "url", "date", updates.alias("updates"))
    revisits = revisits.dropDuplicates(["record_id"])
    stored = named.where("type = 'response' and status = 200").select(
        F.col("record_id").alias("response_id"), "status", F.col("headers").alias("stored"), "body"
    ).dropDuplicates(["response_id"])
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys("updates"), name))
    return (
        revisits.join(links, "record_id", "left")
        .join(stored, "response_id", "left")
        .select(
            "record_id",
            "url",
            "date",
            F.coalesce("outcome", F.lit("no response")).alias("outcome"),
            "response_id",
            "status",
            F.when(F.col("response_id").isNotNull(), F.map_concat(kept, "updates")).alias("headers"),
            "body",
        )
    )
