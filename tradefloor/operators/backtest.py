"""Long-or-cash strategy evaluation from a probability column.

A position is held on a bar when the up-probability of the bar ``delay``
bars earlier is strictly above the threshold (a missing probability means no
position).  Equity curves are running products; summaries are per-symbol
aggregates over the same frame, which is already partitioned by symbol.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.columns import safe_div
from tradefloor.functions.windows import running, series_window
from tradefloor.operators.indicators import ANNUAL_BARS, with_returns

DEFAULT_THRESHOLD = 0.60
DEFAULT_CAPITAL = 100_000_000


def standin_probability(bars: DataFrame) -> DataFrame:
    """A fixed, tied score derived from volume, used where no model output exists.

    prob_up = (floor(volume / 100) mod 100) / 100, keyed by (symbol, date).
    """
    prob = (F.pmod(F.floor(F.col("volume") / 100), F.lit(100)) / 100).cast("double")
    return bars.where(F.col("volume").isNotNull()).select("symbol", "date", prob.alias("prob_up"))


def align_predictions(bars: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each bar's return with the prediction for the same (symbol, date), if any."""
    rets = with_returns(bars.select("symbol", "date", "close")).where(F.col("ret").isNotNull())
    return rets.join(predictions.select("symbol", "date", "prob_up"), ["symbol", "date"], "left").select(
        "symbol", "date", "ret", "prob_up"
    )


def strategy_frame(
    returns: DataFrame, threshold: float = DEFAULT_THRESHOLD, delay: int = 1
) -> DataFrame:
    """position and strat per bar from (symbol, date, ret, prob_up) rows of all bars.

    The delay is applied over all bars before bars without a return are left
    out, so the first return can trade on the first bar's probability.
    """
    prob = F.col("prob_up") if delay == 0 else F.lag("prob_up", delay).over(series_window())
    pos = F.when(prob > F.lit(threshold), 1).otherwise(0)
    out = returns.select("symbol", "date", "ret", pos.alias("position"))
    out = out.where(F.col("ret").isNotNull())
    return out.withColumn("strat", F.col("ret") * F.col("position"))


def standin_strategy(bars: DataFrame, threshold: float = DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    prob = (F.pmod(F.floor(F.col("volume") / 100), F.lit(100)) / 100).cast("double")
    rets = with_returns(bars.select("symbol", "date", "close", "volume")).select(
        "symbol", "date", "ret", prob.alias("prob_up")
    )
    return strategy_frame(rets, threshold, delay)


def with_equity(strat: DataFrame) -> DataFrame:
    w = running()
    return strat.select(
        "*",
        F.product(1 + F.col("strat")).over(w).alias("equity"),
        F.product(1 + F.col("ret")).over(w).alias("market"),
    )


def equity_curves(strat: DataFrame) -> DataFrame:
    return with_equity(strat).select("symbol", "date", "equity", "market")


def total_returns(strat: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    agg = strat.groupBy("symbol").agg(
        F.product(1 + F.col("strat")).alias("_eq"), F.product(1 + F.col("ret")).alias("_mk")
    )
    return agg.select(
        "symbol",
        (F.col("_eq") - 1).alias("strategy_return"),
        (F.col("_mk") - 1).alias("market_return"),
        (F.col("_eq") - F.col("_mk")).alias("excess"),
        (F.lit(float(capital)) * F.col("_eq")).alias("final_capital"),
    )


def win_rate(strat: DataFrame) -> DataFrame:
    held = F.col("position") == 1
    agg = strat.groupBy("symbol").agg(
        F.count_if(held).alias("trades"), F.count_if(held & (F.col("ret") > 0)).alias("wins")
    )
    rate = F.coalesce(safe_div(F.col("wins"), F.col("trades")).cast("double"), F.lit(0.0))
    return agg.select("symbol", "trades", "wins", rate.alias("win_rate"))


def max_drawdown(strat: DataFrame) -> DataFrame:
    eq = with_equity(strat)
    dd = F.col("equity") / F.max("equity").over(running()) - 1
    return eq.select("symbol", dd.alias("_dd")).groupBy("symbol").agg(F.min("_dd").alias("max_drawdown"))


def cagr(strat: DataFrame) -> DataFrame:
    agg = strat.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.product(1 + F.col("strat")).alias("_eq"),
        F.product(1 + F.col("ret")).alias("_mk"),
    )
    years = F.lit(float(ANNUAL_BARS)) / F.col("n")
    return agg.select(
        "symbol", "n",
        (F.pow(F.col("_eq"), years) - 1).alias("strategy_cagr"),
        (F.pow(F.col("_mk"), years) - 1).alias("market_cagr"),
    )


def sharpe(strat: DataFrame) -> DataFrame:
    agg = strat.groupBy("symbol").agg(
        F.avg("strat").alias("_ms"), F.stddev_samp("strat").alias("_ss"),
        F.avg("ret").alias("_mm"), F.stddev_samp("ret").alias("_sm"),
    )
    root = math.sqrt(ANNUAL_BARS)
    strategy = F.when(F.col("_ss") > 0, F.col("_ms") / F.col("_ss") * root).otherwise(F.lit(0.0))
    market = F.when(F.col("_sm") > 0, F.col("_mm") / F.col("_sm") * root)
    return agg.select("symbol", strategy.alias("strategy_sharpe"), market.alias("market_sharpe"))


def risk_summary(strat: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """All strategy figures of a symbol in one aggregation over one frame."""
    eq = with_equity(strat)
    dd = F.col("equity") / F.max("equity").over(running()) - 1
    held = F.col("position") == 1
    agg = eq.select("*", dd.alias("_dd")).groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.product(1 + F.col("strat")).alias("_eq"),
        F.product(1 + F.col("ret")).alias("_mk"),
        F.count_if(held).alias("trades"),
        F.count_if(held & (F.col("ret") > 0)).alias("wins"),
        F.min("_dd").alias("max_drawdown"),
        F.avg("strat").alias("_ms"), F.stddev_samp("strat").alias("_ss"),
    )
    years = F.lit(float(ANNUAL_BARS)) / F.col("n")
    root = math.sqrt(ANNUAL_BARS)
    return agg.select(
        "symbol", "n", "trades", "wins",
        (F.col("_eq") - 1).alias("strategy_return"),
        (F.col("_mk") - 1).alias("market_return"),
        F.coalesce(safe_div(F.col("wins"), F.col("trades")).cast("double"), F.lit(0.0)).alias("win_rate"),
        (F.pow(F.col("_eq"), years) - 1).alias("strategy_cagr"),
        (F.pow(F.col("_mk"), years) - 1).alias("market_cagr"),
        "max_drawdown",
        F.when(F.col("_ss") > 0, F.col("_ms") / F.col("_ss") * root).otherwise(F.lit(0.0)).alias("sharpe"),
    )
