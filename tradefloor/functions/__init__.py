"""Column expressions and window specifications shared by the jobs."""

from tradefloor.functions.columns import (
    blank_to_null,
    digits_only,
    local_date,
    nan_to_null,
    safe_div,
)
from tradefloor.functions.windows import series_window, trailing_rows

__all__ = [
    "blank_to_null",
    "digits_only",
    "local_date",
    "nan_to_null",
    "safe_div",
    "series_window",
    "trailing_rows",
]
