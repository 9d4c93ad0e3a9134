"""Column-level building blocks: dates and weeks, text parsing, the shrinkage grid."""

from biasfit.functions.dates import (
    epoch_day,
    utc_date,
    week_of_date,
    week_of_epoch,
    week_of_local_timestamp,
)
from biasfit.functions.grid import DEFAULT_GRID, Grid
from biasfit.functions.text import (
    double_text,
    signed_long,
    split_fixed,
    strip_trailing_cr,
    trim_blanks,
)

__all__ = [
    "DEFAULT_GRID",
    "Grid",
    "double_text",
    "epoch_day",
    "signed_long",
    "split_fixed",
    "strip_trailing_cr",
    "trim_blanks",
    "utc_date",
    "week_of_date",
    "week_of_epoch",
    "week_of_local_timestamp",
]
