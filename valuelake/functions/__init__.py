"""Column functions: labels, identifiers, dates and DCF arithmetic."""

from valuelake.functions.dates import (
    epoch_to_utc_date, stable_id, utc_date, utc_epoch, week_start,
)
from valuelake.functions.finance import fade, present_value, share_price, terminal_value
from valuelake.functions.text import (
    any_contains, clean_ticker, label_score, match_key, normalize_label, pad_cik,
    plain_number, strip_spaces, token_overlap, words,
)

__all__ = [
    "any_contains", "clean_ticker", "epoch_to_utc_date", "fade", "label_score",
    "match_key", "normalize_label", "pad_cik", "plain_number", "present_value",
    "share_price", "stable_id", "strip_spaces", "terminal_value", "token_overlap",
    "utc_date", "utc_epoch", "week_start", "words",
]
