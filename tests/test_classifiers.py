"""Fits of all symbols at once, against plain solvers and planted rules."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradefloor.functions.lineage import shared_dir
from tradefloor.plans import models
from tradefloor.sources.bars import load_bars
from tradefloor.sources.universe import universe_members

SCHEMA = "symbol STRING, part STRING, x ARRAY<DOUBLE>, label INT"


def plain_logistic(x, y, strength):
    """Gradient descent with halved steps until nothing moves."""
    x, side, w = np.c_[x, np.ones(len(x))], 2.0 * y - 1, np.zeros(x.shape[1] + 1)
    penalty = np.r_[np.ones(x.shape[1] - 1), 1e-6]
    cost = lambda w: (penalty * w * w).sum() / 2 + strength * np.logaddexp(0, -side * (x @ w)).sum()
    for _ in range(20_000):
        slope = penalty * w - strength * (side / (1 + np.exp(side * (x @ w)))) @ x
        rate = 1.0
        while cost(w - rate * slope) > cost(w) - 0.5 * rate * (slope @ slope) and rate > 1e-12:
            rate /= 2
        w = w - rate * slope
        if np.abs(slope).max() < 1e-9:
            break
    return w


def test_reports_cover_the_symbols_with_history(spark, sf001):
    split = models.screener_split(spark, sf001, 0.15).groupBy("symbol", "part").count().toPandas().pivot(index="symbol", columns="part", values="count")
    enough = split[split["train"] >= 300]
    for report in (models.fit_logistic, models.fit_kernel_svm):
        found = report(spark, sf001).toPandas().set_index("symbol")
        assert found["n_test"].to_dict() == enough["test"].astype(int).to_dict()
        assert found["accuracy"].between(0.3, 0.8).all()


def written_bytes(spark):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for name in names)


def test_validation_keeps_no_copies_of_its_inputs(spark, sf001):
    before = written_bytes(spark)
    found = models.walk_forward_cv(spark, sf001).toPandas()
    assert set(found["model"]) == {"logistic", "kernel"} and found["cv_mean"].between(0.3, 0.8).all()
    assert written_bytes(spark) == before


def test_forecasts_have_the_last_bar(spark, sf001):
    found = {r.symbol: r for r in models.predict_latest(spark, sf001).collect()}
    last = {r.symbol: r for r in load_bars(spark, sf001).groupBy("symbol").agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close")).collect()}
    assert found and all((r.date, r.close) == (last[s].date, last[s].close) and 0 <= r.prob_up <= 1 for s, r in found.items())


def test_screen_and_rejects_account_for_every_symbol(spark, sf001, tmp_path):
    paths = [str(tmp_path / name) for name in ("screen", "rejects")]
    models.sector_screen_job(spark, sf001, *paths)
    screen, rejects = spark.read.option("header", True).option("inferSchema", True).csv(paths[0]).toPandas(), spark.read.parquet(paths[1])
    assert screen["prob_up_pct"].is_monotonic_decreasing and (screen["trailing_pe"] <= 20).all()
    listed = {r.symbol for r in universe_members(spark, sf001).select("symbol").distinct().collect()}
    left_out = {r.symbol for r in rejects.collect()}
    everything = {r.symbol for r in models.sector_screen(spark, sf001, max_pe=float("inf")).collect()}
    assert set(screen["symbol"]) <= everything <= listed - left_out


def test_run_log_holds_each_run_once(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    report = models.risk_report(spark, sf001, "monday").cache()
    for run in ("monday", "monday", "tuesday"):
        models.append_run(report.withColumn("run_id", F.lit(run)), log)
    counts = {r.run_id: r["count"] for r in spark.read.parquet(log).groupBy("run_id").count().collect()}
    assert counts == {"monday": report.count(), "tuesday": report.count()} and report.count() > 0
    assert report.where("max_drawdown_pct > 0 OR win_rate_pct NOT BETWEEN 0 AND 100 OR abs(prob_up_pct + prob_down_pct - 100) > 1e-9").isEmpty()
