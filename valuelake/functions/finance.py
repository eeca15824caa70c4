"""Discounted-cash-flow arithmetic as Column expressions.

Division goes through ``try_divide`` so that a zero divisor gives null for that
row instead of failing the whole job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def fade(start: Column | str | float, end: Column | str | float,
         t: Column | str | int, n: Column | str | int) -> Column:
    """Linear fade from ``start`` towards ``end``: start - (start - end) * (t / n)."""
    a, b = _col(start), _col(end)
    t = t if isinstance(t, Column) else (F.col(t) if isinstance(t, str) else F.lit(t))
    n = n if isinstance(n, Column) else (F.col(n) if isinstance(n, str) else F.lit(n))
    return a - (a - b) * (t.cast("double") / n.cast("double"))


def present_value(x: Column | str, rate: Column | str | float, t: Column | str | int) -> Column:
    """x / (1 + rate) ** t, discounting at the end of year t."""
    t = t if isinstance(t, Column) else (F.col(t) if isinstance(t, str) else F.lit(t))
    return F.try_divide(_col(x), F.pow(F.lit(1.0) + _col(rate), t.cast("double")))


def terminal_value(fcf: Column | str, wacc: Column | str | float,
                   growth: Column | str | float) -> Column:
    """Gordon growth value fcf * (1 + g) / (wacc - g); null when wacc equals g."""
    g = _col(growth)
    return F.try_divide(_col(fcf) * (F.lit(1.0) + g), _col(wacc) - g)


def share_price(ev: Column | str, cash: Column | str, debt: Column | str,
                shares: Column | str) -> Column:
    """(ev + cash - debt) / shares when shares > 0, else 0; null when ev is null."""
    ev, sh = _col(ev), _col(shares)
    equity = ev + _col(cash) - _col(debt)
    return (F.when(ev.isNull(), F.lit(None).cast("double"))
            .when(sh > 0, equity / sh)
            .otherwise(F.lit(0.0)))
