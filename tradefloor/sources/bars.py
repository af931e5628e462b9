"""Daily bars: conform raw downloaded quotes into one clean row per symbol and date.

Raw quotes arrive dirty: exact repeats, the same session fetched again later
with a corrected value, late rows out of order and NaN prices.  Conforming
keeps, per (symbol, trading date), the row with the latest ``fetched_at``.
The de-duplication is a hash aggregate with a map-side partial step, so a
symbol or session that was fetched very many times is collapsed before the
shuffle; afterwards a symbol holds at most one row per trading date, which
bounds every per-symbol group by the calendar rather than by data volume.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.columns import EXCHANGE_UTC_OFFSET_HOURS, local_date, nan_to_null
from tradefloor.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
# Blocks that a date's symbols are dealt into when a panel holds all of them.
SYMBOL_BLOCKS = 64
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]

# Period tokens of the dashboard and their length in calendar months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60}


def read_raw_bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bars")


def latest_fetch(raw: DataFrame) -> DataFrame:
    """One row per (symbol, exchange-local date): the latest fetch, NaN as NULL.

    Rows with equal (symbol, ts, fetched_at) are copies, so ``max_by`` per
    column picks the same row for every column.  Each ``max_by`` keeps a
    fixed-width buffer, which keeps the aggregate a code-generated hash
    aggregate with partial aggregation before the exchange.
    """
    prices = [c for c in PRICE_COLUMNS if c in raw.columns]
    cleaned = raw.select(
        "symbol",
        local_date("ts").alias("date"),
        *[nan_to_null(c).alias(c) for c in prices],
        F.col("volume"),
        F.col("fetched_at"),
    )
    return cleaned.groupBy("symbol", "date").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in prices + ["volume"]],
        F.max("fetched_at").alias("fetched_at"),
    )


def conform_bars(raw: DataFrame) -> DataFrame:
    """Clean daily bars: latest fetch per (symbol, date), rows without a close dropped."""
    latest = latest_fetch(raw)
    cols = [c for c in BAR_COLUMNS if c in latest.columns]
    return latest.where(F.col("close").isNotNull()).select(*cols)


def load_bars(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read and conform the bar table of a folder of Parquet tables.

    ``start`` / ``end`` (inclusive exchange-local dates) become bounds on the
    raw ``ts`` column, which Parquet can use to skip row groups.  A trading
    date is a function of ``ts``, so filtering before de-duplication keeps
    exactly the bars of those dates.
    """
    return conform_bars(restrict_sessions(read_raw_bars(spark, base), start, end))


def session_start(day: str) -> datetime:
    """The UTC instant at which an exchange-local date begins."""
    d = date.fromisoformat(day)
    local_midnight = datetime(d.year, d.month, d.day, tzinfo=timezone(timedelta(hours=EXCHANGE_UTC_OFFSET_HOURS)))
    return local_midnight.astimezone(timezone.utc)


def restrict_sessions(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw bars whose exchange-local date lies in [start, end] (either bound optional)."""
    out = raw
    if start is not None:
        out = out.where(F.col("ts") >= F.lit(session_start(start)))
    if end is not None:
        following = (date.fromisoformat(end) + timedelta(days=1)).isoformat()
        out = out.where(F.col("ts") < F.lit(session_start(following)))
    return out


def _reject_reasons(b: DataFrame) -> Column:
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    any_price_non_positive = F.lit(False)
    for p in PRICE_COLUMNS:
        any_price_non_positive = any_price_non_positive | F.coalesce(F.col(p) <= 0, F.lit(False))
    rules = [
        ("missing_close", c.isNull()),
        ("high_below_low", F.coalesce(h < lo, F.lit(False))),
        ("high_below_body", F.coalesce(h < F.greatest(o, c), F.lit(False))),
        ("low_above_body", F.coalesce(lo > F.least(o, c), F.lit(False))),
        ("non_positive_price", any_price_non_positive),
        ("negative_volume", F.coalesce(F.col("volume") < 0, F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def classify_bars(raw: DataFrame) -> DataFrame:
    """Latest fetch per (symbol, date) with the list of validity rules it breaks."""
    latest = latest_fetch(raw)
    return latest.select(*BAR_COLUMNS, "fetched_at", _reject_reasons(latest).alias("reasons"))


def ingest_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean bar table: valid latest fetches, one row per (symbol, date)."""
    classified = classify_bars(read_raw_bars(spark, base))
    return classified.where(F.size("reasons") == 0).select(*BAR_COLUMNS)


def run_ingest(spark: SparkSession, base: str, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write the clean bar table (partitioned by year) and the quarantine table.

    Both writes overwrite, so a rerun after a stop replaces earlier output and
    never appends to it.  The classified rows are persisted once so the two
    writes share one scan and one aggregation.
    """
    classified = classify_bars(read_raw_bars(spark, base)).persist()
    try:
        clean = classified.where(F.size("reasons") == 0).select(
            *BAR_COLUMNS, F.year("date").alias("year")
        )
        rejected = classified.where(F.size("reasons") > 0).select(
            *BAR_COLUMNS, "fetched_at", F.col("reasons")[0].alias("reason"), "reasons"
        )
        clean.write.mode("overwrite").partitionBy("year").parquet(clean_path)
        rejected.write.mode("overwrite").parquet(quarantine_path)
        return {
            "clean": spark.read.parquet(clean_path).count(),
            "rejected": spark.read.parquet(quarantine_path).count(),
        }
    finally:
        classified.unpersist()


def price_basis(bars: DataFrame) -> DataFrame:
    """The models' price per bar: ``adj_close`` when the table has it, else ``close``.

    The choice is made once per table from its schema, never per row, so a
    NULL adjusted close stays NULL.
    """
    basis = "adj_close" if "adj_close" in bars.columns else "close"
    if basis not in bars.columns:
        raise ValueError("bars need a close or adj_close column")
    return bars.select("symbol", "date", F.col(basis).alias("price"))


def trailing_period(bars: DataFrame, as_of: str = "2026-01-21", period: str = "2y") -> DataFrame:
    """Bars in (as_of - period, as_of]; calendar months with end-of-month clamping."""
    if period not in PERIOD_MONTHS:
        raise ValueError(f"period must be one of {sorted(PERIOD_MONTHS)}")
    end = F.to_date(F.lit(as_of))
    start = F.add_months(end, -PERIOD_MONTHS[period])
    return bars.where((F.col("date") > start) & (F.col("date") <= end)).select("symbol", "date", "close")


def complete_rows(bars: DataFrame) -> DataFrame:
    """Bars with no NULL among open, high, low, close and volume."""
    cols = ["open", "high", "low", "close", "volume"]
    return bars.select("symbol", "date", *cols).na.drop(how="any", subset=cols)


def pivot_panel(bars: DataFrame, symbols: list[str], field: str = "close") -> DataFrame:
    """Wide date-by-symbol panel of one field, with a column for each of ``symbols``.

    For all symbols of a table, however many, use ``map_panel``.
    """
    return bars.groupBy("date").pivot("symbol", symbols).agg(F.first(field, ignorenulls=True))


def unpivot_panel(panel: DataFrame, field: str = "close") -> DataFrame:
    """Long (symbol, date, value) rows back from a wide panel; missing cells dropped."""
    symbols = [F.col(f"`{c}`").alias(c) for c in panel.columns if c != "date"]
    long = panel.unpivot("date", symbols, "symbol", field)
    return long.where(F.col(field).isNotNull()).select("symbol", "date", field)


def map_panel(bars: DataFrame, field: str = "close", blocks: int = SYMBOL_BLOCKS) -> DataFrame:
    """Date-by-symbol panel of one field as maps from symbol to value, one per date and block of symbols.

    ``bars`` has one row per symbol and date.  A symbol's hash decides its
    block, so no list of symbols is needed and no row holds a whole date.
    """
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block")
    cells = bars.where(F.col("symbol").isNotNull() & F.col(field).isNotNull())
    return cells.groupBy("date", block).agg(F.map_from_entries(F.collect_list(F.struct("symbol", field))).alias(field))


def unmap_panel(panel: DataFrame, field: str = "close") -> DataFrame:
    """Long (symbol, date, value) rows back from the maps of ``map_panel``."""
    return panel.select("date", F.explode(field).alias("symbol", field)).select("symbol", "date", field)


def reshape_panel(spark: SparkSession, base: str, field: str = "close") -> DataFrame:
    """Round trip of one field of all symbols through the date-by-symbol panel, back to long form."""
    return unmap_panel(map_panel(load_bars(spark, base), field), field)


def ingest_bars_query(spark: SparkSession, base: str) -> DataFrame:
    return ingest_bars(spark, base)


def price_basis_query(spark: SparkSession, base: str) -> DataFrame:
    return price_basis(load_bars(spark, base))


def trailing_period_query(spark: SparkSession, base: str, as_of: str = "2026-01-21", period: str = "2y") -> DataFrame:
    """Bars of the trailing period; the period's bounds also prune the scan."""
    first = _months_before(date.fromisoformat(as_of), PERIOD_MONTHS[period]) + timedelta(days=1)
    return trailing_period(load_bars(spark, base, first.isoformat(), as_of), as_of, period)


def _months_before(d: date, months: int) -> date:
    """Calendar months back, clamping to the month's last day (as ``add_months``)."""
    import calendar

    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(d.day, last))


def complete_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return complete_rows(load_bars(spark, base))
