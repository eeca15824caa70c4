"""Column expressions over identifiers, labels and cell text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes: \s also matches the no-break space and friends.
_UNI_SPACE_EDGES = r"(?U)^\s+|\s+$"
_UNI_SPACE_RUNS = r"(?U)\s+"
# Characters that fuzzy matching treats as word breaks: ‘ ’ ' " ( ) - , .
_LABEL_PUNCTUATION = "[‘’'\"()\\-,.]"
# Characters the exact-match key deletes: ' ’ -
_MATCH_KEY_DELETES = "'’-"
# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, including the no-break space."""
    return F.regexp_replace(_col(c), _UNI_SPACE_EDGES, "")


def pad_cik(c: Column | str) -> Column:
    """Left-pad a company id with zeros to 10 characters; longer ids stay whole."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(10)), "0")


def clean_ticker(c: Column | str) -> Column:
    """Trim and upper-case a ticker; null stays null."""
    return F.upper(strip_spaces(c))


def match_key(c: Column | str) -> Column:
    """Exact-match key of a label: deletes ' ’ and -, keeps case and spacing."""
    return F.translate(_col(c), _MATCH_KEY_DELETES, "")


def normalize_label(c: Column | str) -> Column:
    """Normal form for fuzzy matching.

    Lower-case, turn each of ‘ ’ ' " ( ) - , . into a space, collapse whitespace
    runs (any Unicode space) to one space, trim.
    """
    c = F.lower(_col(c))
    c = F.regexp_replace(c, _LABEL_PUNCTUATION, " ")
    c = F.regexp_replace(c, _UNI_SPACE_RUNS, " ")
    return F.trim(c)


def words(normal: Column | str) -> Column:
    """Distinct words of a normal form (an empty form has no words)."""
    return F.array_distinct(F.array_remove(F.split(_col(normal), " "), ""))


def token_overlap(words_a: Column | str, words_b: Column | str) -> Column:
    """Shared distinct words over the size of the smaller set; 0 when either is empty."""
    a, b = _col(words_a), _col(words_b)
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller > 0, shared / smaller).otherwise(F.lit(0.0))


def label_score(norm_a: Column | str, norm_b: Column | str,
                words_a: Column | str, words_b: Column | str) -> Column:
    """Token overlap, raised to at least 0.85 when one normal form contains the other."""
    a, b = _col(norm_a), _col(norm_b)
    overlap = token_overlap(words_a, words_b)
    contained = a.contains(b) | b.contains(a)
    return F.when(contained, F.greatest(overlap, F.lit(0.85))).otherwise(overlap)


def plain_number(c: Column | str) -> Column:
    """The cell as a double when its text is a plain decimal number, else null.

    Empty text, NaN, thousands separators, parentheses and dashes give null, and so
    does a number too large for a double.
    """
    c = _col(c)
    number = c.try_cast("double")
    return F.when(c.rlike(PLAIN_NUMBER) & (F.abs(number) < float("inf")), number)


def any_contains(text: Column | str, needles: Column | str) -> Column:
    """True when ``text`` contains any element of the array ``needles``."""
    t = _col(text)
    return F.exists(_col(needles), lambda n: F.instr(t, n) > 0)
