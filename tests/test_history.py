"""Labels of past days depend on nothing that came later."""

from datetime import date, timedelta

import pytest
from helpers import bars_frame
from pyspark.sql import functions as F

from tradefloor.operators import signals
from tradefloor.plans import market
from tradefloor.sources.bars import load_bars


@pytest.mark.parametrize("tables", ["sf001", "odd_tables"])
def test_each_past_label_is_that_days_recommendation(spark, request, tables):
    bars = load_bars(spark, request.getfixturevalue(tables)).withColumn("n", F.expr("row_number() OVER (PARTITION BY symbol ORDER BY date)")).cache()
    history = signals.recommendation_history(bars).where("label IS NOT NULL").select("symbol", "date", "score", "label").cache()
    for last in (19, 20, 21, 49, 50, 51, 130, 10**6):
        then = signals.recommendation(bars.where(F.col("n") <= last)).where("score IS NOT NULL").select("symbol", "date", "score", "label").cache()
        assert then.exceptAll(history).isEmpty()
        assert then.isEmpty() == (last == 19)


def test_following_the_labels(spark, sf001):
    bars = load_bars(spark, sf001)
    history = signals.recommendation_history(bars).toPandas().sort_values(["symbol", "date"])
    found = market.recommendation_backtest(spark, sf001).toPandas().set_index("symbol")
    for symbol, days in history.groupby("symbol"):
        held = days["label"].shift().isin(["BUY", "STRONG BUY"])[20:]
        ret = days["close"].pct_change()[20:]
        if len(ret):
            row = found.loc[symbol]
            assert (row["days"], row["trades"]) == (len(ret), held.sum())
            assert row["strategy_return"] == pytest.approx((1 + ret * held).prod() - 1) and row["market_return"] == pytest.approx((1 + ret).prod() - 1)
        else:
            assert symbol not in found.index


def test_watchlists_rank_by_score(spark, sf001):
    rows = market.watchlist_report(spark, sf001).toPandas()
    today = market.recommendation(spark, sf001).toPandas().set_index("symbol")["score"]
    for _, group in rows.groupby("category"):
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, len(group) + 1))
        keys = [(-today[s] if today[s] == today[s] else 99, s) for s in group["symbol"]]
        assert keys == sorted(keys)
    start = date(2025, 1, 1)
    bars = spark.createDataFrame([("AAAA.JK", start + timedelta(i), 100.0 + 10 * i, 5) for i in range(2)] + [("BBBB.JK", start, 7.0, 5)], "symbol STRING, date DATE, close DOUBLE, volume BIGINT")
    members = spark.createDataFrame([("x", "AAAA.JK"), ("x", "BBBB.JK"), ("x", "CCCC.JK")], "category STRING, symbol STRING")
    found = [(r.symbol, r.rank, r.close, r.change_pct and round(r.change_pct, 6), r.score, r.label) for r in signals.watchlist_report(bars, members).collect()]
    assert sorted(found) == [("AAAA.JK", 1, 110.0, 10.0, None, "INSUFFICIENT_DATA"), ("BBBB.JK", 2, 7.0, None, None, "INSUFFICIENT_DATA")]


def test_watchlists_keep_symbols_whose_close_was_zero(spark):
    closes = {"AAAA.JK": [5.0, 0.0, 2.0], "BBBB.JK": [0.0, 2.0, 3.0], "CCCC.JK": [1.0, 0.0, 0.0], "DDDD.JK": [4.0, 2.0, 0.0]}
    members = spark.createDataFrame([("x", symbol) for symbol in closes], "category STRING, symbol STRING")
    found = {r.symbol: (r.rank, r.close, r.change_pct) for r in signals.watchlist_report(bars_frame(spark, closes), members).collect()}
    assert found == {"AAAA.JK": (1, 2.0, None), "BBBB.JK": (2, 3.0, 50.0), "CCCC.JK": (3, 0.0, None), "DDDD.JK": (4, 0.0, -100.0)}
