"""Catalogue analytics: validation, discounts, search, category labels and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.columns import blank_to_null

DEFAULT_RATING = 4.5
STORE_TABLES = ["products", "customers", "shop_orders", "staff", "referral_codes", "categories"]


def rule_errors(rules: list[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def clean_products(products: DataFrame) -> DataFrame:
    """Validated catalogue rows with defaults applied and their failed rules."""
    name = blank_to_null("name")
    errors = rule_errors(
        [
            ("name", name.isNull()),
            ("category", blank_to_null("category").isNull()),
            ("price", F.coalesce(F.col("price"), F.lit(0)) == 0),
            ("stock", F.coalesce(F.col("stock"), F.lit(0)) == 0),
        ]
    )
    out = products.select(
        "id",
        name.alias("name"),
        errors.alias("errors"),
        F.coalesce("original_price", "price").alias("original_price"),
        F.coalesce(F.col("rating"), F.lit(DEFAULT_RATING)).alias("rating"),
    )
    return out.select("id", "name", (F.size("errors") == 0).alias("valid"), "errors", "original_price", "rating")


def write_product_quarantine(cleaned: DataFrame, path: str) -> None:
    """Invalid catalogue rows with their errors, replacing earlier output."""
    cleaned.where(~F.col("valid")).write.mode("overwrite").parquet(path)


def product_discounts(products: DataFrame) -> DataFrame:
    """Discount percent (half up) when the original price is above the price; sold-out flag."""
    pct = F.expr("(200 * (original_price - price) + original_price) div (2 * original_price)")
    discount = F.when(F.col("original_price") > F.col("price"), pct).otherwise(F.lit(0))
    return products.select("id", discount.cast("int").alias("discount_pct"), (F.col("stock") == 0).alias("sold_out"))


def search_products(products: DataFrame, category: str = "all", q: str = "", limit: int | None = None) -> DataFrame:
    """Products of a category whose name or description contains ``q``, ignoring case.

    ``contains`` is a plain substring test, so ``%`` and ``_`` in ``q`` are
    literal.  ``limit`` keeps the first matches by id.
    """
    needle = F.lit(q.lower())
    text_match = F.coalesce(F.lower("name").contains(needle), F.lit(False)) | F.coalesce(
        F.lower("description").contains(needle), F.lit(False)
    )
    text_match = text_match | F.lit(q == "")
    cond = text_match if category == "all" else (F.col("category") == category) & text_match
    out = products.where(cond).select("id", "name", "category", "price")
    if limit is not None:
        out = out.orderBy("id").limit(limit)
    return out


def label_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category display name per product, falling back to the category id.

    Spark broadcasts the category table if its size allows that.
    """
    cats = categories.select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    joined = products.select("id", "category").join(cats, F.col("category") == F.col("_cid"), "left")
    return joined.select("id", "category", F.coalesce("_cname", "category").alias("category_name"))


def catalog_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Products per category (NULL is its own group) plus the total, and rows per store table."""
    per_category = (
        tables["products"].rollup("category").agg(F.count("*").alias("n"))
        .select(F.lit("category").alias("kind"), F.col("category").alias("name"), "n")
    )
    out = per_category
    for name in STORE_TABLES:
        out = out.unionByName(tables[name].agg(F.count("*").alias("n")).select(
            F.lit("table").alias("kind"), F.lit(name).alias("name"), "n"
        ))
    return out
