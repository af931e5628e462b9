"""Small DataFrames built by the tests."""

from datetime import date, timedelta

BAR_SCHEMA = "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT"


def bars_frame(spark, series: dict[str, list[float]], volume: int = 1000, start: date = date(2024, 1, 1)):
    """One bar per day per symbol from lists of closes (open = previous close)."""
    rows = []
    for symbol, closes in series.items():
        prev = closes[0]
        for i, c in enumerate(closes):
            rows.append((symbol, start + timedelta(days=i), float(prev), float(max(prev, c)), float(min(prev, c)), float(c), float(c), volume))
            prev = c
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
