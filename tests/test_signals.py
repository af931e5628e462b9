"""Recommendation rules, thresholds and labels."""

from helpers import bars_frame
from pyspark.sql import functions as F

from tradefloor.operators.signals import INSUFFICIENT, label_of, recommendation, score_components


def test_flat_series_scores_one_and_holds(spark):
    out = recommendation(bars_frame(spark, {"A": [100.0] * 60})).collect()[0]
    assert out["score"] == 1 and out["label"] == "HOLD"
    assert len(out["reasons"]) == 3


def test_short_series_is_insufficient(spark):
    out = recommendation(bars_frame(spark, {"A": [float(i) for i in range(1, 20)]})).collect()[0]
    assert out["label"] == INSUFFICIENT and out["score"] is None


def test_rsi_thresholds_at_exact_boundaries(spark):
    rows = [(30.0,), (40.0,), (60.0,), (70.0,)]
    df = spark.createDataFrame(rows, "rsi DOUBLE").select(
        "rsi", F.lit(1.0).alias("macd"), F.lit(1.0).alias("signal"), F.lit(1.0).alias("prev_macd"),
        F.lit(1.0).alias("prev_signal"), F.lit(1.0).alias("vol_ratio"), F.lit(0.0).alias("ret"),
        F.lit(1.0).alias("close"), F.lit(1.0).alias("sma20"), F.lit(1.0).alias("sma50"), F.lit(0.5).alias("prob_up"),
    )
    points, _ = score_components(F.col("prob_up"))[0]
    got = [r[0] for r in df.orderBy("rsi").select(points).collect()]
    assert got == [2, 0, 0, -1]


def test_labels(spark):
    df = spark.createDataFrame([(s,) for s in (-7, -6, -5, -2, -1, 1, 2, 5, 6, 13)], "score INT")
    got = [r[0] for r in df.orderBy("score").select(label_of(F.col("score"))).collect()]
    assert got == ["STRONG SELL", "STRONG SELL", "SELL", "SELL", "HOLD", "HOLD", "BUY", "BUY", "STRONG BUY", "STRONG BUY"]
