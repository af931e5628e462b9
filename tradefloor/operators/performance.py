"""Cross-symbol comparison: rebased performance, top gainers, comparison table.

The panel's first and last dates are scalar subqueries: Spark evaluates each
once and inlines the value, so no join or driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.columns import safe_div
from tradefloor.functions.lineage import materialize
from tradefloor.functions.ordering import dense_index
from tradefloor.functions.windows import series_window
from tradefloor.operators.indicators import full_mean, full_std
from tradefloor.operators.smoothing import with_recurrences

# Comparison default: the 365 days up to this as-of date.
COMPARE_AS_OF = "2026-01-21"
COMPARE_DAYS = 365


def panel(bars: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    out = bars
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def _rebase(p: DataFrame, base: str) -> DataFrame:
    if base not in ("strict", "first_valid"):
        raise ValueError("base must be 'strict' or 'first_valid'")
    d0 = p.select(F.min("date")).scalar()
    if base == "strict":
        base_close = F.max(F.when(F.col("date") == d0, F.col("close"))).over(Window.partitionBy("symbol"))
    else:
        whole = series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        base_close = F.first("close").over(whole)
    return p.select("symbol", "date", "close", base_close.alias("base_close"))


def rebased_performance(bars: DataFrame, start: str | None = None, end: str | None = None, base: str = "strict") -> DataFrame:
    """perf = (close / base close - 1) * 100 for every panel bar."""
    p = panel(bars.select("symbol", "date", "close"), start, end)
    r = _rebase(p, base)
    perf = (safe_div(F.col("close"), F.col("base_close")) - 1) * 100
    return r.select("symbol", "date", perf.alias("perf"))


def top_gainers(bars: DataFrame, start: str | None = None, end: str | None = None, base: str = "strict") -> DataFrame:
    """Symbols ranked by perf on the panel's last date, NULL last, ties by symbol.

    One pass reduces the panel to one row per symbol (first and last bar),
    which is checkpointed; the panel's first and last dates and the global
    numbering (per partition plus offsets) then run on that small table, so
    neither the bar pipeline is recomputed nor any task holds every symbol.
    """
    if base not in ("strict", "first_valid"):
        raise ValueError("base must be 'strict' or 'first_valid'")
    p = panel(bars.select("symbol", "date", "close"), start, end)
    ends = p.groupBy("symbol").agg(
        F.min_by(F.struct("date", "close"), "date").alias("first"),
        F.max_by(F.struct("date", "close"), "date").alias("last"),
    )
    ends = materialize(ends)
    d0 = ends.select(F.min("first.date")).scalar()
    d1 = ends.select(F.max("last.date")).scalar()
    base_close = F.col("first.close") if base == "first_valid" else F.when(F.col("first.date") == d0, F.col("first.close"))
    perf = F.when(F.col("last.date") == d1, (safe_div(F.col("last.close"), base_close) - 1) * 100)
    last = ends.select("symbol", perf.alias("perf"))
    ranked = dense_index(last, [F.col("perf").desc_nulls_last(), F.col("symbol").asc()], "rank")
    return ranked.select("symbol", "perf", F.col("rank").cast("int").alias("rank"))


def compare_symbols(bars: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Comparison table on each symbol's last panel bar with charting-library indicators.

    Bollinger bands use the population deviation; RSI uses Wilder smoothing;
    the MACD line starts on bar 26 and its signal on bar 34.
    """
    end = end or COMPARE_AS_OF
    if start is None:
        start_col = F.date_sub(F.to_date(F.lit(end)), COMPARE_DAYS)
        p = bars.where((F.col("date") >= start_col) & (F.col("date") <= F.to_date(F.lit(end))))
    else:
        p = panel(bars, start, end)
    p = p.select("symbol", "date", "close")
    d1 = p.select(F.max("date")).scalar()
    r = _rebase(p, "strict")
    perf = (safe_div(F.col("close"), F.col("base_close")) - 1) * 100
    sd = full_std("close", 20, sample=False)
    mid = full_mean("close", 20)
    ind = r.select(
        "symbol", "date", "close",
        F.when(F.col("date") == d1, perf).alias("perf"),
        mid.alias("sma20"),
        full_mean("close", 50).alias("sma50"),
        (mid + 2 * sd).alias("bb_upper"),
        (mid - 2 * sd).alias("bb_lower"),
    )
    ind = with_recurrences(
        ind, ["rsi_wilder", "macd_lib", "signal_lib"],
        names={"rsi_wilder": "rsi", "macd_lib": "macd", "signal_lib": "signal"},
    )
    last = ind.groupBy("symbol").agg(
        F.max("perf").alias("perf"),
        F.max_by(F.struct("sma20", "sma50", "bb_upper", "bb_lower", "rsi", "macd", "signal"), "date").alias("b"),
    )
    return last.select("symbol", "perf", "b.*")


def sector_performance(bars: DataFrame, fundamentals: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rebased performance on the panel's last date summarised per sector.

    Symbols without a profile or sector fall in the NULL sector; symbols
    without a performance value (no bar on the first or last panel date)
    are counted but do not enter the averages.
    """
    perf = top_gainers(bars, start, end).select("symbol", "perf")
    sectors = fundamentals.select("symbol", F.trim("sector").alias("sector"))
    joined = perf.join(sectors, "symbol", "left")
    return joined.groupBy("sector").agg(
        F.count("*").alias("symbols"),
        F.count("perf").alias("with_perf"),
        F.avg("perf").alias("mean_perf"),
        F.percentile("perf", 0.5).alias("median_perf"),
        F.max_by("symbol", "perf").alias("best_symbol"),
        F.max("perf").alias("best_perf"),
    )
