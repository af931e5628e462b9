"""Hand-computed cases for the window and recurrence indicators."""

import math

import pytest
from helpers import bars_frame
from pyspark.sql import functions as F

from tradefloor.operators import indicators, smoothing
from tradefloor.operators.features import dashboard_features

CLOSES = [10, 11, 12, 11, 11, 13]


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx_list(got, want, tol=1e-4):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=tol)


def test_three_bar_sma_rsi_and_direction(spark):
    df = bars_frame(spark, {"A": CLOSES})
    out = indicators.with_rsi_simple(indicators.with_sma(indicators.with_returns(df), (3,)), n=3)
    approx_list(_col(out, "sma3"), [None, None, 11, 11.3333, 11.3333, 11.6667])
    approx_list(_col(out, "rsi"), [None, None, 100, 66.6667, 50, 66.6667])
    assert _col(out, "direction") == [0, 1, 1, 0, 0, 1]


def test_ema_recurrence_span_three():
    got = smoothing.ema([float(c) for c in CLOSES], smoothing.span_alpha(3))
    approx_list(list(got), [10, 10.5, 11.25, 11.125, 11.0625, 12.03125], tol=1e-12)


def test_spark_ema_matches_sequential_recurrence(spark):
    closes = [100 + 3 * math.sin(i / 3) + i * 0.1 for i in range(80)]
    df = bars_frame(spark, {"A": closes, "B": list(reversed(closes))})
    out = smoothing.ema_lines(df).where("symbol = 'A'")
    e12 = e26 = None
    want12, want26 = [], []
    for c in closes:
        e12 = c if e12 is None else (1 - 2 / 13) * e12 + 2 / 13 * c
        e26 = c if e26 is None else (1 - 2 / 27) * e26 + 2 / 27 * c
        want12.append(e12)
        want26.append(e26)
    approx_list(_col(out, "ema12"), want12, tol=1e-9)
    approx_list(_col(out, "ema26"), want26, tol=1e-9)


def test_wilder_rsi_warm_up_and_flat_losses(spark):
    rising = [float(i) for i in range(1, 30)]
    out = smoothing.rsi_wilder(bars_frame(spark, {"A": rising}))
    vals = _col(out, "rsi")
    assert all(v is None for v in vals[:13])
    assert all(v == 100.0 for v in vals[13:])


def test_volatility_needs_fourteen_returns(spark):
    closes = [100 + (i % 3) for i in range(20)]
    out = indicators.rolling_volatility(bars_frame(spark, {"A": closes}))
    vals = _col(out, "volatility_14")
    assert all(v is None for v in vals[:14]) and vals[14] is not None


def test_dashboard_short_series_takes_mean_of_all_closes(spark):
    closes = [float(10 + (i % 4)) for i in range(20)]
    df = bars_frame(spark, {"A": closes, "B": closes[:19]})
    out = dashboard_features(df)
    assert out.where("symbol = 'B'").count() == 0
    sma50 = [r["sma50"] for r in out.where("symbol = 'A'").collect()]
    assert len(sma50) == 20 and all(v == pytest.approx(sum(closes) / 20) for v in sma50)


def test_dashboard_fills_leading_gaps_from_first_value(spark):
    closes = [float(10 + (i % 5)) for i in range(30)]
    rows = dashboard_features(bars_frame(spark, {"A": closes})).orderBy("date").collect()
    assert rows[0]["ret"] == rows[1]["ret"]
    assert rows[0]["direction"] == 0
    assert rows[0]["sma20"] == rows[19]["sma20"]
    assert all(r[c] is not None for r in rows for c in ("sma5", "sma20", "rsi", "vol_ratio"))


def test_symbols_do_not_affect_each_other(spark):
    a = [float(10 + (i * 7) % 5) for i in range(40)]
    b = [float(50 - (i * 3) % 7) for i in range(40)]
    alone = indicators.moving_averages(bars_frame(spark, {"A": a}))
    together = indicators.moving_averages(bars_frame(spark, {"A": a, "B": b})).where("symbol = 'A'")
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_appending_bars_leaves_earlier_ema_unchanged(spark):
    closes = [float(20 + (i * 5) % 9) for i in range(60)]
    short = smoothing.ema_lines(bars_frame(spark, {"A": closes[:40]}))
    longer = smoothing.ema_lines(bars_frame(spark, {"A": closes})).join(short.select("date"), "date", "left_semi")
    s = {r["date"]: r["ema26"] for r in short.collect()}
    for r in longer.collect():
        assert r["ema26"] == pytest.approx(s[r["date"]], rel=1e-12)


def test_weekday_is_monday_zero(spark):
    df = bars_frame(spark, {"A": CLOSES})
    out = indicators.calendar_features(df).where(F.col("date") == "2024-01-01").collect()[0]
    assert out["weekday"] == 0 and out["month"] == 1


def test_sector_performance_matches_a_pandas_summary(spark, sf001):
    from tradefloor.operators.performance import sector_performance, top_gainers
    from tradefloor.sources.bars import load_bars
    from tradefloor.sources.tables import read_table

    bars = load_bars(spark, sf001)
    fund = read_table(spark, sf001, "fundamentals")
    perf = top_gainers(bars).toPandas()
    sectors = fund.select("symbol", "sector").toPandas()
    sectors["sector"] = sectors["sector"].str.strip()
    merged = perf.merge(sectors, on="symbol", how="left")
    got = {r["sector"]: r for r in sector_performance(bars, fund).collect()}
    for sector, grp in merged.groupby(merged["sector"].fillna("<none>")):
        row = got[None if sector == "<none>" else sector]
        assert row["symbols"] == len(grp) and row["with_perf"] == grp["perf"].notna().sum()
        if grp["perf"].notna().any():
            assert row["mean_perf"] == pytest.approx(grp["perf"].mean())


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    from tradefloor.sources.bars import conform_bars, read_raw_bars

    raw = read_raw_bars(spark, sf001)
    a = indicators.daily_returns(conform_bars(raw))
    shuffled = raw.orderBy(F.rand(3)).repartition(5)
    b = indicators.daily_returns(conform_bars(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m1 = smoothing.macd(conform_bars(raw))
    m2 = smoothing.macd(conform_bars(raw.repartition(7, "fetched_at")))
    assert m1.exceptAll(m2).count() == 0
