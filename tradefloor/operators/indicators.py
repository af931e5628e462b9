"""Window indicators over per-symbol daily bars, all JVM-side built-ins.

Every function adds columns to a DataFrame keyed by (symbol, date).  Windows
share one partitioning and ordering, so Catalyst evaluates them after a
single shuffle and sort.  Rolling values stay NULL until their frame holds
the full number of bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.columns import safe_div
from tradefloor.functions.windows import series_window, trailing_rows

ANNUAL_BARS = 252


def full_mean(c: str | Column, n: int) -> Column:
    """Mean of the last ``n`` values, NULL unless all ``n`` are present."""
    x = F.col(c) if isinstance(c, str) else c
    w = trailing_rows(n)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def full_std(c: str | Column, n: int, sample: bool = True) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    w = trailing_rows(n)
    sd = F.stddev_samp(x) if sample else F.stddev_pop(x)
    return F.when(F.count(x).over(w) == n, sd.over(w))


def daily_return(price: str = "close") -> Column:
    return safe_div(F.col(price), F.lag(price).over(series_window())) - F.lit(1.0)


def with_returns(df: DataFrame, price: str = "close") -> DataFrame:
    """ret = price / previous price - 1 (NULL first); direction = ret > 0 as 0/1."""
    out = df.withColumn("ret", daily_return(price))
    return out.withColumn("direction", F.when(F.col("ret") > 0, 1).otherwise(0))


def with_lags(df: DataFrame, col: str = "ret", lags: tuple[int, ...] = (1, 2)) -> DataFrame:
    w = series_window()
    return df.select("*", *[F.lag(col, k).over(w).alias(f"lag{k}") for k in lags])


def with_sma(df: DataFrame, windows: tuple[int, ...], price: str = "close") -> DataFrame:
    return df.select("*", *[full_mean(price, n).alias(f"sma{n}") for n in windows])


def rsi_simple_col(price: str = "close", n: int = 14, epsilon: float = 0.0) -> Column:
    """RSI from simple n-bar means of gains G and losses L.

    The first difference counts as 0, so the first value is on bar n.  With
    epsilon 0: NULL when G = L = 0 and 100 when only L = 0; with epsilon > 0
    the loss mean is shifted by epsilon instead.
    """
    d = F.coalesce(F.col(price) - F.lag(price).over(series_window()), F.lit(0.0))
    w = trailing_rows(n)
    full = F.count(d).over(w) == n
    g = F.avg(F.greatest(d, F.lit(0.0))).over(w)
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(w)
    if epsilon > 0:
        rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / (loss + F.lit(epsilon)))
    else:
        rsi = (
            F.when(loss == 0, F.when(g > 0, F.lit(100.0)))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / loss))
        )
    return F.when(full, rsi)


def with_rsi_simple(df: DataFrame, n: int = 14, epsilon: float = 0.0, price: str = "close", name: str = "rsi") -> DataFrame:
    return df.withColumn(name, rsi_simple_col(price, n, epsilon))


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, sample: bool = True, price: str = "close") -> DataFrame:
    mid = full_mean(price, n)
    sd = full_std(price, n, sample)
    out = df.select("*", mid.alias("mid"), sd.alias("_sd"))
    out = out.withColumn("upper", F.col("mid") + F.lit(k) * F.col("_sd")).withColumn(
        "lower", F.col("mid") - F.lit(k) * F.col("_sd")
    )
    width = safe_div(F.col("upper") - F.col("lower"), F.col("mid"))
    pos = F.when(F.col("upper") != F.col("lower"), safe_div(F.col(price) - F.col("lower"), F.col("upper") - F.col("lower")))
    return out.withColumn("bb_width", width).withColumn("bb_position", pos).drop("_sd")


def with_volume_ratio(df: DataFrame, n: int = 20) -> DataFrame:
    """volume / (n-bar mean volume including today + 1); NULL unless all n volumes exist."""
    return df.withColumn("vol_ratio", F.col("volume") / (full_mean("volume", n) + F.lit(1.0)))


def with_volatility(df: DataFrame, n: int = 14, col: str = "ret") -> DataFrame:
    return df.withColumn(f"volatility_{n}", full_std(col, n, sample=True))


def with_calendar(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0 ... Sunday 6) and month of the exchange-local date."""
    return df.withColumn("weekday", F.weekday("date")).withColumn("month", F.month("date"))


# Query-shaped views --------------------------------------------------------


def daily_returns(bars: DataFrame) -> DataFrame:
    out = with_lags(with_returns(bars.select("symbol", "date", "close")))
    return out.select("symbol", "date", "ret", "direction", "lag1", "lag2")


def moving_averages(bars: DataFrame) -> DataFrame:
    out = with_sma(bars.select("symbol", "date", "close"), (5, 20, 50, 200))
    return out.select(
        "symbol", "date", "sma5", "sma20", "sma50", "sma200",
        safe_div(F.col("close"), F.col("sma50")).alias("ratio_sma50"),
        safe_div(F.col("close"), F.col("sma200")).alias("ratio_sma200"),
    )


def rolling_volatility(bars: DataFrame) -> DataFrame:
    out = with_volatility(with_returns(bars.select("symbol", "date", "close")))
    return out.select("symbol", "date", "volatility_14")


def bollinger_bands(bars: DataFrame, sigma: str = "sample") -> DataFrame:
    if sigma not in ("sample", "population"):
        raise ValueError("sigma must be 'sample' or 'population'")
    out = with_bollinger(bars.select("symbol", "date", "close"), sample=sigma == "sample")
    return out.select("symbol", "date", "mid", "upper", "lower", "bb_width", "bb_position")


def rsi_simple(bars: DataFrame, epsilon: float = 0.0) -> DataFrame:
    return with_rsi_simple(bars.select("symbol", "date", "close"), epsilon=epsilon).select("symbol", "date", "rsi")


def volume_ratio(bars: DataFrame) -> DataFrame:
    return with_volume_ratio(bars.select("symbol", "date", "volume")).select("symbol", "date", "vol_ratio")


def calendar_features(bars: DataFrame) -> DataFrame:
    return with_calendar(bars.select("symbol", "date")).select("symbol", "date", "weekday", "month")


def direction_label(bars: DataFrame, horizon: int = 1) -> DataFrame:
    """label = direction of the bar ``horizon`` bars later (NULL past the end)."""
    out = with_returns(bars.select("symbol", "date", "close"))
    label = F.col("direction") if horizon == 0 else F.lead("direction", horizon).over(series_window())
    return out.select("symbol", "date", label.cast("int").alias("label"))
