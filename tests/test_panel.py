from pyspark.sql import functions as F

from tradefloor.sources import bars


def test_panel_holds_more_symbols_than_columns_could(spark, tmp_path):
    n = 10_001
    raw = spark.range(2 * n).select(
        F.concat(F.lit("S"), (F.col("id") % n).cast("string")).alias("symbol"),
        F.timestamp_seconds(1_700_000_000 + 86_400 * F.floor(F.col("id") / n)).alias("ts"),
        *(F.col("id").cast("double").alias(c) for c in ("open", "high", "low", "close", "adj_close")),
        F.col("id").alias("volume"), F.timestamp_seconds(F.lit(1_800_000_000)).alias("fetched_at"),
    )
    raw.write.parquet(f"{tmp_path}/bars.parquet")
    found = bars.reshape_panel(spark, str(tmp_path)).collect()
    assert len(found) == 2 * n and {(r.symbol, r.close) for r in found} == {(f"S{i % n}", float(i)) for i in range(2 * n)}


def test_wide_and_mapped_panels_hold_the_same_cells(spark):
    rows = [("A", "2024-01-01", 1.0), ("A", "2024-01-02", None), ("B.X", "2024-01-01", 2.0), ("B.X", "2024-01-03", 3.0)]
    table = spark.createDataFrame(rows, "symbol STRING, date STRING, close DOUBLE")
    cells = {r for r in rows if r[2] is not None}
    assert {tuple(r) for r in bars.unpivot_panel(bars.pivot_panel(table, ["A", "B.X"])).collect()} == cells
    assert {tuple(r) for r in bars.unmap_panel(bars.map_panel(table, blocks=1)).collect()} == cells
