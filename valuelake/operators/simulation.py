"""Ranges of share prices when a valuation's assumptions vary together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.operators.valuation import SCENARIO_COLUMNS, YEARS, scenario_array

PERCENTILES = (5, 25, 50, 75, 95)

#: Draws for each company. The share of draws below a price is then off by 0.003 at most, as a rule of thumb.
DRAWS = 32_768


def simulate_prices(profiles: DataFrame, draws: int = DRAWS, years: int = YEARS, seed: int = 1) -> DataFrame:
    """Percentiles of the price of every ok company, one row each.

    Each assumption is drawn evenly between its pessimistic and its optimistic value,
    apart from the others. All companies share one set of draws, made anew from ``seed`` in
    each task, so a run can be repeated. Companies without shares have a price of 0.
    """
    names = ["last_revenue", "cash", "debt", "shares"]

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = np.random.default_rng(seed).random((len(SCENARIO_COLUMNS), draws))
        for batch in batches:
            low, high = (np.array(batch[side].to_pylist(), float).reshape(-1, len(SCENARIO_COLUMNS))
                         for side in ("low", "high"))
            known = np.array([batch[n].to_pylist() for n in names], float).T
            found = np.zeros((batch.num_rows, len(PERCENTILES)))
            for i, (revenue, cash, debt, shares) in enumerate(known):
                if not shares > 0:
                    continue
                wacc, growth, margin, last_margin, last_growth = low[i][:, None] + (high[i] - low[i])[:, None] * unit
                revenue, worth = np.full(draws, revenue), np.full(draws, cash - debt)
                for year in range(1, years + 1):
                    past = year / years
                    revenue *= 1 + growth + (last_growth - growth) * past
                    flow = revenue * (margin + (last_margin - margin) * past) / (1 + wacc) ** year
                    worth += flow
                worth += flow * (1 + last_growth) / (wacc - last_growth)
                found[i] = np.percentile(worth / shares, PERCENTILES)
            columns = [batch["cik"], batch["form"], *map(pa.array, found.T)]
            yield pa.record_batch(columns, ["cik", "form", *(f"p{p}" for p in PERCENTILES)])

    def side(scenario: str):
        chosen = F.filter(scenario_array(), lambda s: s["scenario"] == scenario)[0]
        return F.array(*[chosen[c] for c in SCENARIO_COLUMNS])

    ok = profiles.filter(F.col("status") == "ok")
    rows = ok.select("cik", "form", *names, side("Pessimistic").alias("low"), side("Optimistic").alias("high"))
    return rows.mapInArrow(price, "cik string, form string, " + ", ".join(f"p{p} double" for p in PERCENTILES))
