"""Window specifications over per-symbol daily series.

Windows count rows (bars), never calendar days, and every rolling value is
NULL until its frame is full; callers pair ``trailing_rows`` with a
``count(...) == n`` guard.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def series_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing_rows(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    return series_window(key, order).rowsBetween(-(n - 1), 0)


def running(key: str = "symbol", order: str = "date") -> WindowSpec:
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole_series(key: str = "symbol") -> WindowSpec:
    return Window.partitionBy(key)
