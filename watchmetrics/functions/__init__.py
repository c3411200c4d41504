"""Column expressions shared by the operators. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from watchmetrics.functions.numeric import round_half_even, ratio, percent_text
from watchmetrics.functions.time import (
    epoch_bucket,
    seconds_between,
    utc_date,
    utc_midnight,
    date_spine,
)

__all__ = [
    "round_half_even", "ratio", "percent_text",
    "epoch_bucket", "seconds_between", "utc_date", "utc_midnight", "date_spine",
]
