"""Time and id expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DAY = _dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (1704153599 -> 2024-01-01) in any zone.

    Seconds too far out for a date give null instead of failing the job.
    """
    days = F.floor(_col(seconds) / F.lit(86400)).try_cast("int")
    return F.date_add(F.lit(_EPOCH_DAY), days)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return epoch_to_utc_date(F.unix_seconds(_col(ts)))


def week_start(date: Column | str) -> Column:
    """Monday of the week holding ``date``."""
    d = _col(date)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def utc_epoch(value: str | _dt.datetime) -> int:
    """Epoch seconds of an ISO instant such as '2025-01-01T00:00:00Z'."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp())


def stable_id(*parts: Column | str) -> Column:
    """A 36-character id in UUID layout that depends only on ``parts``.

    Each part is length-prefixed before hashing, so ('ab', 'c') and ('a', 'bc')
    differ; equal inputs give the same id in every run.
    """
    pieces = []
    for p in parts:
        c = F.coalesce(_col(p), F.lit(""))
        pieces += [F.length(c).cast("string"), F.lit(":"), c]
    h = F.md5(F.concat(*pieces))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
