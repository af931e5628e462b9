"""Forests grown for all symbols at once find planted rules and nothing in noise."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tradefloor.operators.trees import fit_forest, forest_model, input_gains

SCHEMA = "symbol STRING, date DATE, part STRING, x ARRAY<DOUBLE>, label INT"


def rows_of(spark, n=700):
    """Made-up rows: RULE rises when exactly one of two inputs is high, NOISE at random, ONE always."""
    rng, out = np.random.default_rng(3), []
    for symbol in ("RULE", "NOISE", "ONE"):
        x = rng.normal(size=(n, 5))
        label = {"RULE": (x[:, 1] > 0.2) ^ (x[:, 3] > 0), "NOISE": rng.random(n) > 0.5, "ONE": np.ones(n)}[symbol]
        out += [(symbol, date(2014, 6, 1) + timedelta(i), "train" if i < 0.8 * n else "test", row.tolist(), int(up)) for i, (row, up) in enumerate(zip(x, label))]
    return spark.createDataFrame(out, SCHEMA)


def test_planted_rules_are_found_and_noise_is_not(spark):
    rows = rows_of(spark)
    scored = forest_model(rows, ["symbol"], 5, trees=30)
    assert scored.count() == rows.count()
    right = F.avg(((F.col("prob_up") > 0.5).cast("int") == F.col("label")).cast("int"))
    found = {r.symbol: r[1] for r in scored.where("part = 'test'").groupBy("symbol").agg(right).collect()}
    assert found["RULE"] > 0.85 and 0.3 < found["NOISE"] < 0.7 and found["ONE"] == 1


def test_planted_inputs_matter_most(spark):
    _, trees = fit_forest(rows_of(spark).where("symbol = 'RULE'"), ["symbol"], 5, trees=10)
    gains = input_gains(trees, ["symbol"], list("abcde")).orderBy(F.desc("importance")).collect()
    assert {r.feature for r in gains[:2]} == {"b", "d"} and abs(sum(r.importance for r in gains) - 1) < 1e-9
