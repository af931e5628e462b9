"""Per-bar feature tables: the dashboard table, the model table and the screener inputs.

Each table is built with the recurrence pass first (one shuffle by symbol),
then window columns that reuse that partitioning, so a table costs one
shuffle after the bar de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.columns import safe_div
from tradefloor.functions.windows import running, series_window
from tradefloor.operators.indicators import (
    full_mean,
    with_bollinger,
    with_calendar,
    with_lags,
    with_returns,
    with_rsi_simple,
    with_sma,
    with_volatility,
    with_volume_ratio,
)
from tradefloor.operators.smoothing import with_recurrences

# RSI loss offset used by the dashboard and the model table.
DASHBOARD_RSI_EPSILON = 0.0001
DASHBOARD_MIN_BARS = 20
MODEL_MIN_BARS = 50

DASHBOARD_COLUMNS = [
    "symbol", "date", "close", "ret", "direction", "sma5", "sma20", "sma50",
    "rsi", "macd", "signal", "hist", "vol_ratio", "weekday",
]
MODEL_COLUMNS = [
    "symbol", "date", "ret", "direction", "sma5", "sma20", "sma50", "rsi", "macd", "signal",
    "hist", "vol_ratio", "bb_upper", "bb_lower", "weekday", "month",
]
SCREENER_INPUTS = [
    "lag1", "lag2", "rsi", "ratio_sma50", "ratio_sma200", "volatility_14",
    "bb_width", "bb_position", "macd", "macd_hist",
]


def _whole() -> Window:
    return series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def fill_gaps(c: str) -> Column:
    """Carry the last earlier value forward; fill leading gaps from the first value.

    Both frames are linear: a running frame for the forward fill and one
    whole-series frame (evaluated once per symbol) for the leading gap.
    """
    return F.coalesce(F.last(c, ignorenulls=True).over(running()), F.first(c, ignorenulls=True).over(_whole()))


def dashboard_features(bars: DataFrame, previous: bool = False, min_bars: int = DASHBOARD_MIN_BARS, with_count: bool = False) -> DataFrame:
    """Indicator table of the dashboard, gaps filled, for symbols with >= 20 bars.

    Window columns come first and the recurrence pass last, so the table
    costs one shuffle by symbol.  MACD lines start on the first bar and need
    no filling.  ``previous`` adds the prior bar's MACD and signal;
    ``with_count`` adds the symbol's bar count as ``n_bars``.
    """
    base = bars.select("symbol", "date", "close", "volume")
    n_bars = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    out = with_returns(base).select("*", n_bars.alias("_n"), F.row_number().over(series_window()).alias("_rn"))
    out = out.where(F.col("_n") >= min_bars)
    out = with_sma(out, (5, 20))
    short_sma50 = F.when(F.col("_rn") == F.col("_n"), F.avg("close").over(Window.partitionBy("symbol")))
    out = out.withColumn("sma50", F.when(F.col("_n") >= 50, full_mean("close", 50)).otherwise(short_sma50))
    out = with_rsi_simple(out, epsilon=DASHBOARD_RSI_EPSILON)
    out = with_volume_ratio(out)
    out = out.withColumn("weekday", F.weekday("date"))
    recursive = ("macd", "signal", "hist")
    filled = [c for c in DASHBOARD_COLUMNS if c not in ("symbol", "date") + recursive]
    count = [F.col("_n").alias("n_bars")] if with_count else []
    out = out.select("symbol", "date", *[fill_gaps(c).alias(c) for c in filled], *count)
    prev = ("macd", "signal") if previous else ()
    out = with_recurrences(out, list(recursive), previous=prev)
    extra = (["prev_macd", "prev_signal"] if previous else []) + (["n_bars"] if with_count else [])
    return out.select(*DASHBOARD_COLUMNS, *extra)


def dashboard_history(bars: DataFrame) -> DataFrame:
    """Each bar's indicators as the dashboard would show them if the symbol's history ended on that bar.

    Gaps are only filled from earlier bars: on a series' last bar, filling from
    later ones can't occur.  ``prob_up`` is the share of up days so far, where
    returns missing before the first one count like it.
    """
    so_far = running()
    latest = lambda c: F.last(c, ignorenulls=True).over(so_far)
    out = with_returns(bars.select("symbol", "date", "close", "volume")).withColumn("n_bars", F.row_number().over(series_window()))
    out = with_volume_ratio(with_rsi_simple(with_sma(out, (5, 20)), epsilon=DASHBOARD_RSI_EPSILON))
    out = out.withColumn("sma50", F.when(F.col("n_bars") >= 50, full_mean("close", 50)).otherwise(F.avg("close").over(so_far)))
    out = out.select("symbol", "date", "close", "n_bars", F.col("ret").alias("day_ret"), *(latest(c).alias(c) for c in ("ret", "rsi", "vol_ratio", "sma20", "sma50")))
    up, missing = F.sum((F.col("ret") > 0).cast("int")).over(so_far), F.count_if(F.col("ret").isNull()).over(so_far)
    first_up = (F.first("ret", ignorenulls=True).over(so_far) > 0).cast("int")
    out = out.withColumn("prob_up", (F.coalesce(up, F.lit(0)) + F.coalesce(missing * first_up, F.lit(0))) / F.col("n_bars"))
    return with_recurrences(out, ["macd", "signal"], previous=("macd", "signal"))


def model_features(bars: DataFrame, horizon: int | None = None, keep_close: bool = False) -> DataFrame:
    """Unfilled feature table for the direction models; incomplete rows dropped.

    With ``horizon``, ``label`` is the direction of the bar ``horizon`` bars
    later, taken from the full bar series before incomplete rows are dropped
    (NULL on the last bars, which stay in the table for prediction).
    """
    base = bars.select("symbol", "date", "close", "volume")
    n_bars = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    out = with_returns(base).withColumn("_n", n_bars).where(F.col("_n") >= MODEL_MIN_BARS)
    out = with_sma(out, (5, 20, 50))
    out = with_rsi_simple(out, epsilon=DASHBOARD_RSI_EPSILON)
    out = with_volume_ratio(out)
    out = with_bollinger(out, sample=True).withColumnRenamed("upper", "bb_upper").withColumnRenamed("lower", "bb_lower")
    out = with_calendar(out)
    extra = []
    if horizon is not None:
        out = out.withColumn("label", _future_direction(horizon))
        extra.append("label")
    pre = [c for c in MODEL_COLUMNS if c not in ("macd", "signal", "hist")]
    out = with_recurrences(out.select(*pre, "close", *extra), ["macd", "signal", "hist"])
    kept = out.select(*MODEL_COLUMNS, *(["close"] if keep_close else []), *extra)
    return kept.na.drop(how="any", subset=MODEL_COLUMNS)


def _future_direction(horizon: int) -> Column:
    if horizon == 0:
        return F.col("direction").cast("int")
    return F.lead("direction", horizon).over(series_window()).cast("int")


def screener_features(bars: DataFrame, price: str | None = None, horizon: int | None = None) -> DataFrame:
    """The screener's ten inputs per bar from the model price (adjusted close when present).

    With ``horizon``, adds ``label`` as in ``model_features``.
    """
    basis = price or ("adj_close" if "adj_close" in bars.columns else "close")
    base = bars.select("symbol", "date", F.col(basis).alias("price"))
    out = with_lags(with_returns(base, price="price"))
    out = with_rsi_simple(out, price="price")
    out = with_sma(out, (50, 200), price="price")
    out = out.withColumn("ratio_sma50", safe_div(F.col("price"), F.col("sma50")))
    out = out.withColumn("ratio_sma200", safe_div(F.col("price"), F.col("sma200")))
    out = with_volatility(out)
    out = with_bollinger(out, sample=True, price="price")
    extra = []
    if horizon is not None:
        out = out.withColumn("label", _future_direction(horizon))
        extra.append("label")
    pre = ["symbol", "date", "price", "direction", "ret", *[c for c in SCREENER_INPUTS if c not in ("macd", "macd_hist")]]
    out = with_recurrences(out.select(*pre, *extra), ["macd", "hist"], price="price", names={"hist": "macd_hist"})
    cols = ["ret", *SCREENER_INPUTS]
    return out.select("symbol", "date", "price", "direction", *cols, *extra).na.drop(how="any", subset=cols)


def usable_features(bars: DataFrame) -> DataFrame:
    """Which model columns may enter a model: none may hold an infinity."""
    feats = model_features(bars)
    excluded = {"symbol", "date", "open", "high", "low", "close", "volume", "ret", "direction"}
    candidates = [c for c in feats.columns if c not in excluded]
    counts = feats.agg(
        *[F.count_if(F.abs(F.col(c).cast("double")) == F.lit(float("inf"))).alias(c) for c in candidates]
    )
    long = counts.unpivot([], candidates, "feature", "n_infinite")
    return long.select("feature", (F.col("n_infinite") == 0).alias("usable"), F.col("n_infinite").cast("bigint"))


def last_n_bars(bars: DataFrame, n: int = 100) -> DataFrame:
    """Each symbol's last ``n`` bars after indicators are computed on its full history."""
    feats = dashboard_features(bars)
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    return feats.select("symbol", "date", "close", "rsi", rn.alias("_rn")).where(F.col("_rn") <= n).drop("_rn")


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """Last bar of each symbol with its change, RSI and MACD."""
    feats = dashboard_features(bars)
    last = feats.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "ret", "rsi", "macd", "signal"), "date").alias("b")
    )
    return last.select(
        "symbol",
        F.col("b.date").alias("last_date"),
        F.col("b.close").alias("close"),
        (F.col("b.ret") * 100).alias("change_pct"),
        F.col("b.rsi").alias("rsi"),
        F.col("b.macd").alias("macd"),
        F.col("b.signal").alias("signal"),
    )
