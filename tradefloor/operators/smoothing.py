"""Recursive smoothing (EMA, MACD, Wilder RSI) per symbol in one Arrow pass.

No window aggregate expresses a recursive average, and closed forms with
``pow(1 - a, -t)`` overflow on long series.  The recurrences therefore run in
one ``applyInPandas`` call grouped by symbol, which computes every requested
recurrence from a single sort of the group.  After conforming, a symbol holds
at most one bar per trading date, so a group is bounded by the calendar
(about 250 rows a year), not by the size of the data.  Callers select only the
columns they need before this step, because column pruning cannot pass
through a Python function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradefloor.functions.columns import nan_to_null

# Standard MACD spans (fast, slow, signal) and the Wilder RSI period.
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
WILDER_PERIOD = 14


def ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """e[0] = x[0]; e[t] = (1 - alpha) * e[t-1] + alpha * x[t], skipping leading NaN."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def span_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def _macd_lines(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    line = ema(x, span_alpha(MACD_FAST)) - ema(x, span_alpha(MACD_SLOW))
    return line, ema(line, span_alpha(MACD_SIGNAL))


def _library_macd(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MACD as charting libraries show it: the line from bar 26, the signal
    seeded on bar 26 and shown from bar 34."""
    line, _ = _macd_lines(x)
    line = line.copy()
    line[: MACD_SLOW - 1] = np.nan
    signal = pd.Series(line).ewm(alpha=span_alpha(MACD_SIGNAL), adjust=False, min_periods=MACD_SIGNAL).mean()
    return line, signal.to_numpy()


def _wilder_rsi(x: np.ndarray, period: int = WILDER_PERIOD) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) < period:
        return out
    d = np.diff(x)
    gains = ema(np.clip(d, 0, None), 1.0 / period)
    losses = ema(np.clip(-d, 0, None), 1.0 / period)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(losses == 0, 100.0, 100.0 - 100.0 / (1.0 + gains / losses))
    out[1:] = rsi
    out[: period - 1] = np.nan
    return out


KERNELS = {
    "ema12": lambda x: ema(x, span_alpha(MACD_FAST)),
    "ema26": lambda x: ema(x, span_alpha(MACD_SLOW)),
    "macd": lambda x: _macd_lines(x)[0],
    "signal": lambda x: _macd_lines(x)[1],
    "hist": lambda x: np.subtract(*_macd_lines(x)),
    "macd_lib": lambda x: _library_macd(x)[0],
    "signal_lib": lambda x: _library_macd(x)[1],
    "rsi_wilder": _wilder_rsi,
}


def with_recurrences(
    df: DataFrame,
    outputs: list[str],
    price: str = "close",
    key: str = "symbol",
    order: str = "date",
    names: dict[str, str] | None = None,
    previous: tuple[str, ...] = (),
) -> DataFrame:
    """Append recursive indicators computed per ``key`` in ``order`` of ``price``.

    ``outputs`` picks from ``KERNELS``; ``names`` optionally renames them.
    ``previous`` lists outputs whose value on the prior bar is also wanted
    (as ``prev_<name>``): the pass's output carries no partitioning Spark can
    see, so a later ``lag`` window would cost a second shuffle.
    """
    unknown = set(outputs) - set(KERNELS)
    if unknown:
        raise ValueError(f"unknown recurrences: {sorted(unknown)}")
    names = names or {}
    out_names = [names.get(o, o) for o in outputs]
    prev_names = [f"prev_{names.get(o, o)}" for o in previous]
    schema = StructType(
        df.schema.fields + [StructField(n, DoubleType(), True) for n in out_names + prev_names]
    )

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[price].to_numpy(dtype="float64")
        cache: dict[str, np.ndarray] = {}
        if {"macd", "signal", "hist"} & set(outputs):
            line, sig = _macd_lines(x)
            cache.update(macd=line, signal=sig, hist=line - sig)
        if {"macd_lib", "signal_lib"} & set(outputs):
            line, sig = _library_macd(x)
            cache.update(macd_lib=line, signal_lib=sig)
        for o, n in zip(outputs, out_names):
            pdf[n] = cache[o] if o in cache else KERNELS[o](x)
        for o in previous:
            n = names.get(o, o)
            pdf[f"prev_{n}"] = pdf[n].shift(1)
        return pdf

    smoothed = df.groupBy(key).applyInPandas(per_symbol, schema)
    return smoothed.select(
        *[c for c in df.columns], *[nan_to_null(n).alias(n) for n in out_names + prev_names]
    )


def ema_lines(bars: DataFrame) -> DataFrame:
    return with_recurrences(bars.select("symbol", "date", "close"), ["ema12", "ema26"]).select(
        "symbol", "date", "ema12", "ema26"
    )


def macd(bars: DataFrame) -> DataFrame:
    return with_recurrences(bars.select("symbol", "date", "close"), ["macd", "signal", "hist"]).select(
        "symbol", "date", "macd", "signal", "hist"
    )


def rsi_wilder(bars: DataFrame) -> DataFrame:
    out = with_recurrences(bars.select("symbol", "date", "close"), ["rsi_wilder"], names={"rsi_wilder": "rsi"})
    return out.select("symbol", "date", "rsi")


def macd_crossovers(bars: DataFrame) -> DataFrame:
    """Golden and death crosses of MACD over its signal, from each symbol's second bar."""
    m = with_recurrences(
        bars.select("symbol", "date", "close"), ["macd", "signal"], previous=("macd", "signal")
    )
    prev_m, prev_s = F.col("prev_macd"), F.col("prev_signal")
    return m.where(prev_m.isNotNull()).select(
        "symbol",
        "date",
        ((F.col("macd") > F.col("signal")) & (prev_m <= prev_s)).alias("golden"),
        ((F.col("macd") < F.col("signal")) & (prev_m >= prev_s)).alias("death"),
        (F.col("macd") > F.col("signal")).alias("above"),
    )
