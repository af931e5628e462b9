"""Rule-based daily recommendation and chart flags.

The recommendation scores each symbol's last bar on five components and
turns the total into a label.  Components give their reasons in order; ordinary
volume, history and trend give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.windows import series_window
from tradefloor.operators.backtest import risk_summary
from tradefloor.operators.features import DASHBOARD_MIN_BARS, dashboard_features, dashboard_history
from tradefloor.operators.indicators import daily_return, rsi_simple_col
from tradefloor.operators.smoothing import with_recurrences

# Score thresholds of the labels, strongest first.
LABELS = [(6, "STRONG BUY"), (2, "BUY")]
SELL_LABELS = [(-6, "STRONG SELL"), (-2, "SELL")]
INSUFFICIENT = "INSUFFICIENT_DATA"


def _first_match(rules: list[tuple[Column, int, str]], default: tuple[int, str | None]) -> tuple[Column, Column]:
    """(points, reason) of the first rule whose condition holds."""
    points = F.lit(default[0])
    reason = F.lit(default[1]).cast("string")
    for cond, pts, text in reversed(rules):
        points = F.when(cond, F.lit(pts)).otherwise(points)
        reason = F.when(cond, text if isinstance(text, Column) else F.lit(text)).otherwise(reason)
    return points, reason


def score_components(prob_up: Column) -> list[tuple[Column, Column]]:
    rsi, macd, sig = F.col("rsi"), F.col("macd"), F.col("signal")
    rsi_txt = F.format_string("%.1f", rsi)
    rsi_part = _first_match(
        [
            (rsi < 30, 3, F.concat(F.lit("RSI "), rsi_txt, F.lit(" oversold (+3)"))),
            (rsi < 40, 2, F.concat(F.lit("RSI "), rsi_txt, F.lit(" near oversold (+2)"))),
            (rsi > 70, -3, F.concat(F.lit("RSI "), rsi_txt, F.lit(" overbought (-3)"))),
            (rsi > 60, -1, F.concat(F.lit("RSI "), rsi_txt, F.lit(" near overbought (-1)"))),
        ],
        (0, "RSI neutral (0)"),
    )
    golden = (macd > sig) & (F.col("prev_macd") <= F.col("prev_signal"))
    death = (macd < sig) & (F.col("prev_macd") >= F.col("prev_signal"))
    macd_part = _first_match(
        [
            (golden, 4, "MACD golden cross (+4)"),
            (death, -4, "MACD death cross (-4)"),
            (macd > sig, 1, "MACD above signal (+1)"),
        ],
        (-1, "MACD at or below signal (-1)"),
    )
    vol_high = F.col("vol_ratio") > 1.5
    volume_part = _first_match(
        [
            (vol_high & (F.col("ret") > 0), 2, "High volume on a rising day (+2)"),
            (vol_high, -2, "High volume on a falling day (-2)"),
        ],
        (0, None),
    )
    pct = prob_up * 100
    pct_txt = F.format_string("%.1f%%", pct)
    hist_part = _first_match(
        [
            (pct >= 55, 2, F.concat(F.lit("Up-day probability "), pct_txt, F.lit(" (+2)"))),
            (pct <= 45, -1, F.concat(F.lit("Up-day probability "), pct_txt, F.lit(" (-1)"))),
        ],
        (0, None),
    )
    close, s20, s50 = F.col("close"), F.col("sma20"), F.col("sma50")
    trend_part = _first_match(
        [
            ((close > s20) & (close > s50), 2, "Close above SMA20 and SMA50 (+2)"),
            ((close < s20) & (close < s50), -2, "Close below SMA20 and SMA50 (-2)"),
        ],
        (0, None),
    )
    return [rsi_part, macd_part, volume_part, hist_part, trend_part]


def label_of(score: Column) -> Column:
    out = F.lit("HOLD")
    for threshold, name in reversed(SELL_LABELS):
        out = F.when(score <= threshold, F.lit(name)).otherwise(out)
    for threshold, name in reversed(LABELS):
        out = F.when(score >= threshold, F.lit(name)).otherwise(out)
    return out


def recommendation(bars: DataFrame) -> DataFrame:
    """Today's score, label and reasons for every symbol.

    Symbols with fewer than 20 bars get the label INSUFFICIENT_DATA and a NULL
    score.  The history component uses the share of up days over the filled
    return column of the whole series.  One pipeline: the indicator table of
    every symbol, then one per-symbol aggregate for its last two bars.
    """
    feats = dashboard_features(bars, previous=True, min_bars=1, with_count=True)
    last = feats.groupBy("symbol").agg(
        F.max_by(F.struct(*[c for c in feats.columns if c != "symbol"]), "date").alias("b"),
        F.avg(F.when(F.col("ret") > 0, 1.0).otherwise(0.0)).alias("prob_up"),
    ).select("symbol", "b.*", "prob_up")
    parts = score_components(F.col("prob_up"))
    total = sum((p for p, _ in parts[1:]), parts[0][0])
    enough = F.col("n_bars") >= DASHBOARD_MIN_BARS
    score = F.when(enough, total).cast("int")
    label = F.when(enough, label_of(total)).otherwise(F.lit(INSUFFICIENT))
    short_reason = F.array(F.format_string("Only %d bars; at least 20 are needed", F.col("n_bars").cast("int")))
    reasons = F.when(enough, F.array_compact(F.array(*[r for _, r in parts]))).otherwise(short_reason)
    return last.select("symbol", "date", score.alias("score"), label.alias("label"), reasons.alias("reasons"))


def recommendation_history(bars: DataFrame) -> DataFrame:
    """Score and label of every bar, as ``recommendation`` would have given them on that day; NULL on the first 19 bars."""
    history = dashboard_history(bars)
    parts = score_components(F.col("prob_up"))
    total = sum((p for p, _ in parts[1:]), parts[0][0])
    enough = F.col("n_bars") >= DASHBOARD_MIN_BARS
    return history.select(
        "symbol", "date", "close", F.col("day_ret").alias("ret"), "n_bars", F.when(enough, total).cast("int").alias("score"), F.when(enough, label_of(total)).alias("label")
    )


def recommendation_backtest(bars: DataFrame) -> DataFrame:
    """What holding each symbol on the days after a buy label would have earned, against always holding it.

    Days count from the 21st bar, the first whose previous bar has a label.
    """
    bought = F.lag("label").over(series_window()).isin(*(name for _, name in LABELS))
    days = recommendation_history(bars).withColumn("position", F.coalesce(bought, F.lit(False)).cast("int"))
    days = days.where((F.col("n_bars") > DASHBOARD_MIN_BARS) & F.col("ret").isNotNull())
    found = risk_summary(days.select("symbol", "date", "ret", "position", (F.col("ret") * F.col("position")).alias("strat")))
    return found.select(
        "symbol", F.col("n").alias("days"), "trades", "win_rate", "strategy_return", "market_return", "max_drawdown", F.col("sharpe").alias("strategy_sharpe")
    )


def watchlist_report(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Each category's symbols ranked by today's score, with the latest close and its change in percent.

    ``members`` holds (category, symbol).  Symbols without a usable bar are left out.
    The change is NULL on a symbol's first bar and after a close of 0.
    """
    last = bars.select("symbol", "date", "close", (daily_return() * 100).alias("change_pct")).groupBy("symbol").agg(
        F.max_by(F.struct("close", "change_pct"), "date").alias("last")
    )
    today = recommendation(bars).join(last, "symbol").select("symbol", "date", "last.*", "score", "label")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("score"), "symbol"))
    return members.select("category", "symbol").join(today, "symbol").select("category", "symbol", rank.alias("rank"), "date", "close", "change_pct", "score", "label")


def write_recommendation_report(report: DataFrame, path: str) -> None:
    """Write the recommendation report as CSV with a header, replacing earlier output."""
    flat = report.select(
        "symbol", "date", "score", "label", F.array_join("reasons", "; ").alias("reasons")
    ).orderBy("symbol")
    flat.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def bar_flags(bars: DataFrame) -> DataFrame:
    """Down candle, MACD histogram sign and RSI band per bar."""
    rsi = rsi_simple_col("close", 14, 0.0)
    out = bars.select("symbol", "date", "open", "close", rsi.alias("rsi"))
    out = with_recurrences(out, ["hist"])
    band = (
        F.when(F.col("rsi") < 30, F.lit("oversold"))
        .when(F.col("rsi") > 70, F.lit("overbought"))
        .when(F.col("rsi").isNotNull(), F.lit("neutral"))
    )
    return out.select(
        "symbol", "date",
        (F.col("close") < F.col("open")).alias("down"),
        (F.col("hist") >= 0).alias("hist_up"),
        band.alias("rsi_band"),
    )
