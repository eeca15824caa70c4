"""Built-in metric rules: aliases, home statement, excluded words and value bounds.

The rules are data. ``rules_frame`` turns them into a small DataFrame, which joins
broadcast everywhere: its size is fixed by this file (a few hundred rows at most),
never by the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valuelake.sources.literal import literal_frame

INCOME, BALANCE, CASH_FLOW = "Income Statement", "Balance Sheet", "Cash Flow"
STATEMENT_TYPES = (INCOME, BALANCE, CASH_FLOW)

# Standard metric -> label aliases, in priority order (first is preferred).
METRIC_ALIASES: dict[str, list[str]] = {
    "revenue": [
        "Contract Revenue", "Total net revenue", "Revenue", "Net sales", "Net revenue",
        "Total net sales",
        "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet",
    ],
    "operating_income": [
        "operating_income", "Operating Income", "Operating income",
        "Operating Income (Loss)", "OperatingIncomeLoss",
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxes",
    ],
    "net_income": [
        "Profit or Loss", "Net Income", "Net income",
        "Net Income from Continuing Operations",
        "Basic Net Income Available to Common Shareholders", "NetIncomeLoss",
    ],
    "operating_cash_flow": [
        "operating_cash_flow",
        "Net Cash from Operating Activitie",
        "Net cash provided by (used in) operating activities",
        "Cash generated by operating activities",
        "Cash Provided by (Used in) Operating Activity, Continuing Operation, Total",
        "Net cash provided by operating activities",
    ],
    "capex": [
        "capex",
        "Capital expenditures",
        "Additions to property and equipment",
        "Payments to acquire property, plant and equipment",
        "Purchases of property, plant and equipment",
        "Purchases of property and equipment",
        "PaymentsToAcquirePropertyPlantAndEquipment",
        "Capital expenditures, including internal-use software",
    ],
    "interest_expense": [
        "Interest expense",
        "Interest expense, net", "Interest Expense (non-operating)",
        "InterestPaid",
    ],
    "tax_expense": [
        "tax_expense", "Income Tax Expense", "Income tax provision (benefit)",
        "Provision for Income Taxes", "Provision for (benefit from) income taxes",
        "IncomeTaxExpenseBenefit", "IncomeTaxPaid",
    ],
    "cash": [
        "cash", "Cash and cash equivalents", "Cash and Cash Equivalents",
        "Cash, cash equivalents and restricted cash",
        "CashAndCashEquivalentsAtCarryingValue",
    ],
    "equity": [
        "equity", "Total stockholders' equity", "Total stockholders’ equity",
        "Total equity", "Total shareholders' equity", "Shareholders' equity",
        "StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
    ],
    "long_term_debt": [
        "long_term_debt", "Long Term Debt", "Long-Term Debt", "Long-term debt",
        "Long-term debt, net of current portion", "LongTermDebt", "LongTermDebtAndCapitalLeaseObligations",
    ],
    "short_term_debt": [
        "short_term_debt", "Short-term debt", "Short-term debt",
        "Current portion of long-term debt", "ShortTermDebt", "DebtCurrent",
    ],
    "shares_outstanding": [
        "shares_outstanding",
        "Diluted (in shares)",
        "Weighted average shares outstanding - diluted",
        "Weighted-average shares outstanding - diluted",
        "Shares Outstanding (Diluted)", "EntityCommonStockSharesOutstanding",
        "CommonStockSharesOutstanding", "WeightedAverageNumberOfDilutedSharesOutstanding",
        "Weighted average shares outstanding, diluted",
    ],
}

# Statement each metric is read from, so a label on another statement never matches.
METRIC_STATEMENT: dict[str, str] = {
    "revenue": INCOME,
    "operating_income": INCOME,
    "net_income": INCOME,
    "interest_expense": INCOME,
    "tax_expense": INCOME,
    "operating_cash_flow": CASH_FLOW,
    "capex": CASH_FLOW,
    "cash": BALANCE,
    "equity": BALANCE,
    "long_term_debt": BALANCE,
    "short_term_debt": BALANCE,
    "shares_outstanding": INCOME,
}

# Substrings of a normalised label that rule it out of fuzzy matching for a metric.
METRIC_EXCLUDES: dict[str, list[str]] = {
    "shares_outstanding": ["per share", "earnings", "eps", "per common"],
    "capex": ["depreciation", "accumulated", "net"],
    "net_income": ["per share", "eps"],
    "operating_income": ["per share"],
}

# Plausible magnitude of a metric's value: (min, max) on |value|, None = unbounded.
METRIC_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "shares_outstanding": (100_000.0, None),
}

STANDARD_METRICS: list[str] = list(METRIC_ALIASES)

RULES_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType(), False),
    T.StructField("aliases", T.ArrayType(T.StringType(), False), False),
    T.StructField("statement_type", T.StringType(), True),
    T.StructField("excludes", T.ArrayType(T.StringType(), False), False),
    T.StructField("min_abs", T.DoubleType(), True),
    T.StructField("max_abs", T.DoubleType(), True),
])


def alias_key(alias: str) -> str:
    """Exact-match key of an alias: deletes ' ’ and - (same rule as ``functions.match_key``)."""
    return alias.translate(str.maketrans("", "", "'’-"))


class MetricRequest:
    """A caller's request for one metric, optionally overriding the built-in rule.

    ``aliases``: replaces the built-in list unless empty or None.
    ``statement_type``: None keeps the metric's home statement, "" removes the
    statement filter, any other value sets it. A metric without a built-in rule
    uses its own name as its only alias, no statement filter, no exclusions and
    no bounds.
    """

    def __init__(self, metric: str, aliases: Sequence[str] | None = None,
                 statement_type: str | None = None):
        self.metric = metric
        self.aliases = list(aliases) if aliases else None
        self.statement_type = statement_type

    def resolve(self) -> tuple:
        known = self.metric in METRIC_ALIASES
        aliases = self.aliases or (METRIC_ALIASES[self.metric] if known else [self.metric])
        if self.statement_type is None:
            statement = METRIC_STATEMENT.get(self.metric)
        else:
            statement = self.statement_type or None
        excludes = METRIC_EXCLUDES.get(self.metric, [])
        lo, hi = METRIC_BOUNDS.get(self.metric, (None, None))
        return (self.metric, list(aliases), statement, list(excludes), lo, hi)


class MetricRules:
    """Resolved rules of a set of metric requests (default: the twelve standard ones)."""

    def __init__(self, requests: Iterable[MetricRequest | str] | None = None):
        if requests is None:
            requests = STANDARD_METRICS
        self.rows = [(r if isinstance(r, MetricRequest) else MetricRequest(r)).resolve()
                     for r in requests]

    @property
    def metrics(self) -> list[str]:
        return [r[0] for r in self.rows]

    @property
    def max_aliases(self) -> int:
        """Length of the longest alias list."""
        return max((len(r[1]) for r in self.rows), default=1)

    @property
    def any_unscoped(self) -> bool:
        """True when some metric matches on every statement."""
        return any(r[2] is None for r in self.rows)

    @property
    def any_scoped(self) -> bool:
        return any(r[2] is not None for r in self.rows)

    def bounds(self) -> dict[str, tuple[float | None, float | None]]:
        return {r[0]: (r[4], r[5]) for r in self.rows if r[4] is not None or r[5] is not None}

    def exact_keys(self) -> list[tuple]:
        """(metric, match_key, statement_type, priority) per distinct alias key.

        Aliases of one metric sharing a key keep the largest position, so a fact
        matches a metric at most once.
        """
        best: dict[tuple, int] = {}
        for metric, aliases, stmt, _excl, _lo, _hi in self.rows:
            for i, a in enumerate(aliases):
                k = (metric, alias_key(a), stmt)
                best[k] = max(best.get(k, -1), i)
        return [(m, k, st, p) for (m, k, st), p in best.items()]

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per metric with its rule; small and fixed, so joins broadcast it.

        Built once per session and rules object, then reused by every join.
        """
        cache = self.__dict__.setdefault("_frames", {})
        key = id(spark)
        if key not in cache:
            cache[key] = literal_frame(spark, self.rows, RULES_SCHEMA)
        return cache[key]


def rules_frame(spark: SparkSession,
                requests: Iterable[MetricRequest | str] | None = None) -> DataFrame:
    """One row per requested metric with its resolved rule (default: the twelve)."""
    return MetricRules(requests).frame(spark)
