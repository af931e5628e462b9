"""Strategy evaluation on a worked example and edge cases."""

from datetime import date, timedelta

import pytest

from tradefloor.operators import backtest as bt


def _returns(spark, rets, probs):
    rows = [("A", date(2024, 1, 1) + timedelta(days=i), r, p) for i, (r, p) in enumerate(zip(rets, probs))]
    return spark.createDataFrame(rows, "symbol STRING, date DATE, ret DOUBLE, prob_up DOUBLE")


def test_worked_example_same_day_signal(spark):
    strat = bt.strategy_frame(_returns(spark, [0.10, -0.05, 0.02, -0.10], [0.70, 0.65, 0.60, 0.90]), 0.60, delay=0)
    curve = [(r["equity"], r["market"]) for r in bt.equity_curves(strat).orderBy("date").collect()]
    want = [(1.1, 1.1), (1.045, 1.045), (1.045, 1.0659), (0.9405, 0.95931)]
    for (e, m), (we, wm) in zip(curve, want):
        assert e == pytest.approx(we) and m == pytest.approx(wm)
    wr = bt.win_rate(strat).collect()[0]
    assert wr["trades"] == 3 and wr["win_rate"] == pytest.approx(1 / 3)
    assert bt.max_drawdown(strat).collect()[0]["max_drawdown"] == pytest.approx(-0.145)


def test_delay_shifts_the_signal_by_one_bar(spark):
    strat = bt.strategy_frame(_returns(spark, [0.10, -0.05, 0.02, -0.10], [0.70, 0.65, 0.60, 0.90]), 0.60, delay=1)
    assert [r["position"] for r in strat.orderBy("date").collect()] == [0, 1, 1, 0]


def test_never_in_the_market(spark):
    strat = bt.strategy_frame(_returns(spark, [0.1, -0.2, 0.3], [0.1, 0.1, None]), 0.60, delay=0)
    s = bt.risk_summary(strat).collect()[0]
    assert s["trades"] == 0 and s["win_rate"] == 0 and s["sharpe"] == 0 and s["max_drawdown"] == 0


def test_first_day_loss_then_cash_has_no_drawdown(spark):
    strat = bt.strategy_frame(_returns(spark, [-0.1, 0.05, 0.02], [0.9, 0.1, 0.1]), 0.60, delay=0)
    assert bt.max_drawdown(strat).collect()[0]["max_drawdown"] == pytest.approx(0.0)
