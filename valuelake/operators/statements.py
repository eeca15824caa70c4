"""Filing index and wide statements -> long cells and typed facts.

Wide statements carry one text column per period end (``p_YYYY_MM_DD``). They are
unpivoted into one row per line and period; only cells that are plain decimal
numbers become facts. Every function takes and returns DataFrames covering all
companies; nothing loops over companies on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelake import rules
from valuelake.functions import plain_number, strip_spaces
from valuelake.sources.tables import cell_columns, period_columns

FILING_COLUMNS = ["accession", "cik", "form", "filed"]


def distinct_filings(filings: DataFrame) -> DataFrame:
    """The filing index with repeated rows counted once."""
    return filings.select(*FILING_COLUMNS).dropDuplicates()


def latest_filings(filings: DataFrame, n: int | None = 5,
                   forms: Sequence[str] | None = None) -> DataFrame:
    """Newest ``n`` filings per (cik, form) by filed, then accession, descending.

    ``forms`` restricts the forms compared exactly ('10-K' is not '10-K/A').
    Adds ``rank`` (1 = newest); the literal limit lets Spark keep only ``n`` rows
    per company before the shuffle. ``n=None`` keeps every filing, unranked.
    """
    f = distinct_filings(filings)
    if forms is not None:
        f = f.filter(F.col("form").isin(list(forms)))
    if n is None:
        return f
    w = Window.partitionBy("cik", "form").orderBy(F.col("filed").desc(), F.col("accession").desc())
    return f.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def statement_cells(wide: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per statement line and period column whose cell is not null.

    Only columns named exactly ``p_YYYY_MM_DD`` are periods; ``concept_id`` is the
    label without leading or trailing whitespace (no-break space included).
    Columns named in ``carry`` (for example a filing's ``filed``) ride along.
    """
    periods = period_columns(wide, carry)
    cells = set(cell_columns(wide, carry))
    keep = [c for c in wide.columns if c not in cells]
    base = wide.withColumn("concept_id", strip_spaces("label"))
    ids = [c for c in keep if c not in ("label", "concept", "ticker")] + ["concept_id"]
    if not periods:
        return (base.select(*ids, F.lit(None).cast("date").alias("end_date"),
                            F.lit(None).cast("string").alias("cell"))
                .filter(F.lit(False)))
    long = base.unpivot(ids, periods, "header", "cell")
    # A header shaped like a date but naming none (p_2024_02_30) yields no rows
    # rather than failing the job.
    end_date = F.try_to_date(F.substring("header", 3, 10), "yyyy_MM_dd")
    return (long.filter(F.col("cell").isNotNull())
            .withColumn("end_date", end_date)
            .filter(F.col("end_date").isNotNull())
            .drop("header"))


def statement_facts(wide: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed facts of every line and period: cells that are plain decimal numbers."""
    cells = statement_cells(wide, carry)
    return (cells.withColumn("value", plain_number("cell"))
            .filter(F.col("value").isNotNull())
            .drop("cell"))


def rejected_cells(wide: DataFrame) -> DataFrame:
    """Non-null cells that parsing drops, with the reason, for data-quality review.

    'not_a_number' under a period column whose text is not a plain number;
    'bad_header' for any cell under a column that names no period.
    """
    periods = set(period_columns(wide))
    cells = cell_columns(wide)
    if not cells:
        return wide.select("accession", "statement_type", "line_no",
                           F.lit(None).cast("string").alias("header"),
                           F.lit(None).cast("string").alias("cell"),
                           F.lit(None).cast("string").alias("reason")).filter(F.lit(False))
    long = (wide.select("accession", "statement_type", "line_no", *cells)
            .unpivot(["accession", "statement_type", "line_no"], cells, "header", "cell")
            .filter(F.col("cell").isNotNull()))
    # A date that does not exist is no period: its cells give no facts either.
    dated = F.try_to_date(F.substring("header", 3, 10), "yyyy_MM_dd").isNotNull()
    is_period = F.col("header").isin(sorted(periods)) & dated if periods else F.lit(False)
    reason = (F.when(~is_period, F.lit("bad_header"))
              .when(plain_number("cell").isNull(), F.lit("not_a_number")))
    return long.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def filing_facts(wide: DataFrame, filings: DataFrame) -> DataFrame:
    """Facts of the given filings, carrying each filing's ``filed`` date.

    The filing set is joined to the lines before the unpivot, so only wanted
    lines are widened. The filing form replaces the line's own form.
    """
    f = filings.select("accession", F.col("form").alias("_form"), "filed")
    lines = wide.drop("form").join(f, "accession").withColumnRenamed("_form", "form")
    return statement_facts(lines, carry=("filed",))


def statement_rank(c: str = "statement_type"):
    """Statement order used where one key spans statements: IS, BS, then CF."""
    col = F.col(c)
    return (F.when(col == rules.INCOME, 1).when(col == rules.BALANCE, 2)
            .when(col == rules.CASH_FLOW, 3).otherwise(4))


def annual_facts(wide: DataFrame, filings: DataFrame, form: str = "10-K",
                 n_filings: int | None = 5) -> DataFrame:
    """Facts of each company's ``n_filings`` newest filings of ``form``, with ``filed``."""
    chosen = latest_filings(filings, n=n_filings, forms=[form])
    return filing_facts(wide, chosen)


def scope_facts(facts: DataFrame, ciks: DataFrame | Sequence[str] | None = None,
                form: str = "10-K", statement_type: str | None = None) -> DataFrame:
    """Facts of the given companies, one form and optionally one statement.

    ``ciks`` is a list of ids or a one-column (``cik``) table; a table is applied
    as a semi join, so it is never collected to the driver.
    """
    out = facts.filter(F.col("form") == form)
    if statement_type:
        out = out.filter(F.col("statement_type") == statement_type)
    if ciks is None:
        return out
    if isinstance(ciks, DataFrame):
        return out.join(ciks.select("cik"), "cik", "left_semi")
    return out.filter(F.col("cik").isin(list(ciks)))
