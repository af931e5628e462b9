"""Symbol lists as users type them, resolved against the listed symbols.

Entries may be lower case, padded, comma separated, blank, repeated or lack
the exchange suffix.  Each piece resolves to ``PIECE.JK`` when that symbol
has bars, else to the bare piece when that has bars, else to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.columns import local_date, strip
from tradefloor.sources.tables import read_table

# Exchange suffix tried first when resolving a typed code.
EXCHANGE_SUFFIX = ".JK"


def listed_symbols(raw_bars: DataFrame) -> DataFrame:
    return raw_bars.select("symbol").distinct()


def resolve_entries(universe: DataFrame, listed: DataFrame) -> DataFrame:
    """(category, piece, symbol) for every distinct typed piece; symbol NULL when unknown."""
    pieces = (
        universe.select("category", F.explode(F.split("entry", ",")).alias("piece"))
        .select("category", F.upper(strip("piece")).alias("piece"))
        .where(F.length("piece") > 0)
        .distinct()
    )
    suffixed = F.when(F.col("piece").endswith(EXCHANGE_SUFFIX), F.col("piece")).otherwise(
        F.concat(F.col("piece"), F.lit(EXCHANGE_SUFFIX))
    )
    with_suffix = listed.select(F.col("symbol").alias("_s1"))
    bare = listed.select(F.col("symbol").alias("_s2"))
    out = (
        pieces.withColumn("_try1", suffixed)
        .join(with_suffix, F.col("_try1") == F.col("_s1"), "left")
        .join(bare, F.col("piece") == F.col("_s2"), "left")
    )
    return out.select("category", "piece", F.coalesce("_s1", "_s2").alias("symbol"))


def resolve_symbols(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "bars")
    return resolve_entries(read_table(spark, base, "universe"), listed_symbols(raw))


def universe_members(spark: SparkSession, base: str) -> DataFrame:
    """Each category's listed symbols once, with the symbol's count of trading dates."""
    raw = read_table(spark, base, "bars")
    resolved = resolve_entries(read_table(spark, base, "universe"), listed_symbols(raw))
    members = resolved.where(F.col("symbol").isNotNull()).select("category", "symbol").distinct()
    n_bars = raw.select("symbol", local_date("ts").alias("date")).groupBy("symbol").agg(
        F.count_distinct("date").alias("n_bars")
    )
    return members.join(n_bars, "symbol").select("category", "symbol", "n_bars")


def member_symbols(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    """Distinct resolved symbols of one category, or of all categories."""
    members = universe_members(spark, base)
    if category is not None:
        members = members.where(F.col("category") == category)
    return members.select("symbol").distinct()
