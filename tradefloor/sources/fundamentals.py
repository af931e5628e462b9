"""Company profiles for display, from the fundamentals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.sources.tables import read_table


def company_profile_of(fundamentals: DataFrame) -> DataFrame:
    """price = current, else previous close; zero cap or yield is unknown; rating tidied."""
    rating = F.upper(F.regexp_replace(F.col("rating"), "_", " "))
    return fundamentals.select(
        "symbol",
        F.coalesce("current_price", "previous_close").alias("price"),
        "sector",
        F.nullif(F.col("market_cap"), F.lit(0)).alias("market_cap"),
        "trailing_pe",
        (F.nullif(F.col("dividend_yield"), F.lit(0.0)) * 100).alias("dividend_pct"),
        F.when(rating != "NONE", rating).alias("rating"),
        "summary",
    )


def company_profile(spark: SparkSession, base: str) -> DataFrame:
    return company_profile_of(read_table(spark, base, "fundamentals"))
