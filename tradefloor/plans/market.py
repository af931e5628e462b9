"""Market jobs: each takes (spark, tables folder) and returns a lazy DataFrame.

Every job starts from the conformed bar table (latest fetch per symbol and
exchange-local date, NaN as NULL, rows without a close dropped).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradefloor.operators import backtest as bt
from tradefloor.operators import evaluation, features, indicators, performance, signals, smoothing, stats
from tradefloor.sources.bars import load_bars
from tradefloor.sources.universe import universe_members


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Return, direction and the two previous returns of every bar."""
    return indicators.daily_returns(load_bars(spark, base))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """5/20/50/200-bar averages of close and the price-to-average ratios."""
    return indicators.moving_averages(load_bars(spark, base))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of the last 14 daily returns."""
    return indicators.rolling_volatility(load_bars(spark, base))


def bollinger_bands(spark: SparkSession, base: str, sigma: str = "sample") -> DataFrame:
    """Twenty-bar bands (sample or population deviation), width and position."""
    return indicators.bollinger_bands(load_bars(spark, base), sigma)


def rsi_simple(spark: SparkSession, base: str, epsilon: float = 0.0) -> DataFrame:
    """Fourteen-bar RSI from simple means of gains and losses."""
    return indicators.rsi_simple(load_bars(spark, base), epsilon)


def rsi_wilder(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen-bar RSI with Wilder smoothing."""
    return smoothing.rsi_wilder(load_bars(spark, base))


def ema_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exponential averages of close, spans 12 and 26."""
    return smoothing.ema_lines(load_bars(spark, base))


def macd(spark: SparkSession, base: str) -> DataFrame:
    """MACD line, signal and histogram from the first bar."""
    return smoothing.macd(load_bars(spark, base))


def macd_crossovers(spark: SparkSession, base: str) -> DataFrame:
    """Upward and downward crossings of MACD over its signal."""
    return smoothing.macd_crossovers(load_bars(spark, base))


def volume_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Volume over its 20-bar mean plus one."""
    return indicators.volume_ratio(load_bars(spark, base))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Weekday (Monday 0) and month of each exchange-local date."""
    return indicators.calendar_features(load_bars(spark, base))


def direction_label(spark: SparkSession, base: str, horizon: int = 1) -> DataFrame:
    """Direction of the bar ``horizon`` bars later."""
    return indicators.direction_label(load_bars(spark, base), horizon)


def dashboard_features(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's filled indicator table (symbols with 20+ bars)."""
    return features.dashboard_features(load_bars(spark, base))


def model_features(spark: SparkSession, base: str) -> DataFrame:
    """Unfilled feature table for the models, complete rows only."""
    return features.model_features(load_bars(spark, base))


def screener_features(spark: SparkSession, base: str) -> DataFrame:
    out = features.screener_features(load_bars(spark, base))
    return out.select("symbol", "date", "ret", *features.SCREENER_INPUTS)


def usable_features(spark: SparkSession, base: str) -> DataFrame:
    """Which model columns are free of infinities."""
    return features.usable_features(load_bars(spark, base))


def last_n_bars(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Each symbol's last ``n`` bars with close and RSI."""
    return features.last_n_bars(load_bars(spark, base), n)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's last bar with change, RSI and MACD."""
    return features.latest_snapshot(load_bars(spark, base))


def recommendation(spark: SparkSession, base: str) -> DataFrame:
    """Today's score, label and reasons per symbol."""
    return signals.recommendation(load_bars(spark, base))


def recommendation_report(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Compute the recommendation and write it as a CSV report, replacing earlier output."""
    report = recommendation(spark, base)
    signals.write_recommendation_report(report, out_path)
    return report


def bar_flags(spark: SparkSession, base: str) -> DataFrame:
    """Down candle, histogram sign and RSI band per bar."""
    return signals.bar_flags(load_bars(spark, base))


def return_stats(spark: SparkSession, base: str) -> DataFrame:
    """Up/down counts, probabilities, mean and deviation of returns."""
    return stats.return_stats(load_bars(spark, base))


def transition_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Chance of an up day after an up and after a non-up day."""
    return stats.transition_probabilities(load_bars(spark, base))


def streak_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Chance of an up day after at least 2 or 3 up days."""
    return stats.streak_probabilities(load_bars(spark, base))


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Up-day share and return statistics per weekday."""
    return stats.weekday_profile(load_bars(spark, base))


def probability_profile(spark: SparkSession, base: str) -> DataFrame:
    """All return statistics of a symbol in one row."""
    return stats.probability_profile(load_bars(spark, base))


def min_history(spark: SparkSession, base: str) -> DataFrame:
    """Whether each symbol has enough bars for each job."""
    return stats.min_history(load_bars(spark, base))


def rebased_performance(spark: SparkSession, base: str, start: str | None = None, end: str | None = None, base_rule: str = "strict") -> DataFrame:
    """Close as percent change from the panel's first date."""
    return performance.rebased_performance(load_bars(spark, base, start, end), start, end, base_rule)


def top_gainers(spark: SparkSession, base: str, start: str | None = None, end: str | None = None, base_rule: str = "strict") -> DataFrame:
    """Symbols ranked by rebased performance on the last date."""
    return performance.top_gainers(load_bars(spark, base, start, end), start, end, base_rule)


def compare_symbols(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Comparison table with charting-library indicator conventions."""
    last = end or performance.COMPARE_AS_OF
    first = start or (date.fromisoformat(last) - timedelta(days=performance.COMPARE_DAYS)).isoformat()
    return performance.compare_symbols(load_bars(spark, base, first, last), first, last)


def align_predictions(spark: SparkSession, base: str) -> DataFrame:
    bars = load_bars(spark, base)
    return bt.align_predictions(bars, bt.standin_probability(bars))


def _strategy(spark: SparkSession, base: str, threshold: float, delay: int) -> DataFrame:
    return bt.standin_strategy(load_bars(spark, base), threshold, delay)


def strategy_returns(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Position and strategy return per bar."""
    return _strategy(spark, base, threshold, delay).select("symbol", "date", "position", "strat")


def equity_curves(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Strategy and buy-and-hold equity per bar."""
    return bt.equity_curves(_strategy(spark, base, threshold, delay))


def total_returns(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1, capital: float = bt.DEFAULT_CAPITAL) -> DataFrame:
    """Total strategy and market returns and final capital."""
    return bt.total_returns(_strategy(spark, base, threshold, delay), capital)


def win_rate(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Days held and the share that gained."""
    return bt.win_rate(_strategy(spark, base, threshold, delay))


def max_drawdown(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Largest fall of strategy equity from its running peak."""
    return bt.max_drawdown(_strategy(spark, base, threshold, delay))


def cagr(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Annual growth of strategy and market, 252 bars a year."""
    return bt.cagr(_strategy(spark, base, threshold, delay))


def sharpe(spark: SparkSession, base: str, threshold: float = bt.DEFAULT_THRESHOLD, delay: int = 1) -> DataFrame:
    """Annualised Sharpe ratios, no risk-free rate."""
    return bt.sharpe(_strategy(spark, base, threshold, delay))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and rates of the stand-in forecast."""
    return evaluation.classification_metrics(load_bars(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the stand-in forecast."""
    return evaluation.roc_auc(load_bars(spark, base))


def sector_performance(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    from tradefloor.sources.tables import read_table

    return performance.sector_performance(load_bars(spark, base), read_table(spark, base, "fundamentals"), start, end)


def recommendation_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The buy labels of the past, followed day by day."""
    return signals.recommendation_backtest(load_bars(spark, base))


def recommendation_history_job(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the score and label of every bar that has one."""
    signals.recommendation_history(load_bars(spark, base)).where("label IS NOT NULL").select("symbol", "date", "score", "label").write.mode("overwrite").parquet(out_path)


def watchlist_report(spark: SparkSession, base: str) -> DataFrame:
    """Every watchlist's symbols, best score first."""
    return signals.watchlist_report(load_bars(spark, base), universe_members(spark, base))


def watchlist_report_job(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the watchlists as CSV with a header, replacing earlier output."""
    watchlist_report(spark, base).orderBy("category", "rank").write.mode("overwrite").option("header", True).csv(out_path)
