"""Direction models: exact splits and scaling."""

from datetime import date


def test_scaling_uses_training_medians(spark, sf001):
    from tradefloor.plans.models import robust_scale

    rows = robust_scale(spark, sf001).where("feature = 'rsi'").groupBy("symbol").agg({"value": "median"}).collect()
    assert rows and all(abs(r[1]) < 1 for r in rows if r[1] is not None)
