"""Documents rearranged for fill-in-the-middle training.

A text is cut into units, words of letters and single other characters.  Two
cut points drawn from the document's id part it into prefix, middle and suffix,
and markers show the parts in their new order, so that a model learns to write
the middle last.  One match per text finds the parts: the pattern counts its
units.  All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.sources.tables import read_table

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
ANY_MARK = "|".join(MARKS)
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


def draws(doc_id: Column, seed: int, count: int) -> list[Column]:
    """``count`` (8 at most) even numbers below 2**32 that depend on the seed and the id alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(count)]


def rearranged(text: Column, form: Column, prefix_units: Column, middle_units: Column) -> Column:
    """The text with its parts behind their markers, in the order of ``form``: psm or spm; plain leaves it as it is.

    The counted groups are possessive: they never give a unit back, so a text
    of any length is matched in one pass and without recursion.
    """
    counted = lambda units: F.concat(F.lit(f"((?:{UNIT.replace('+', '++')}){{"), units.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), counted(prefix_units), counted(middle_units), F.lit(r"([\s\S]*+)\z"))
    order = F.when(form == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    return F.when(form == "plain", text).otherwise(F.regexp_replace(text, pattern, order))


def parts(output: Column, form: Column) -> Column:
    """Struct of prefix, middle and suffix of a rearranged text; null for a plain one."""
    pieces = F.when(form != "plain", F.split(output, ANY_MARK))
    first = F.when(form == "spm", 2).otherwise(1)
    return F.when(pieces.isNotNull(), F.struct(
        F.get(pieces, first).alias("prefix"), F.get(pieces, F.lit(3)).alias("middle"), F.get(pieces, 3 - first).alias("suffix"),
    ))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    found = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(found["prefix"], found["middle"], found["suffix"]))


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = REARRANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_units, form and output.

    A text without units or with a marker of its own stays plain, as does the
    share of documents that isn't to be rearranged.  A null text counts as
    empty.  Rows of one doc_id draw the same numbers; repeated rows give equal
    results.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    units = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("bigint").alias("n_units"))
    cut, other_cut, kept, order = draws(F.col("doc_id"), seed, 4)
    plain = (F.col("n_units") == 0) | F.col("text").rlike(ANY_MARK) | (kept % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    places = [x % (F.col("n_units") + 1) for x in (cut, other_cut)]
    cuts = units.select("*", form.alias("form"), F.least(*places).alias("start"), F.greatest(*places).alias("end"))
    output = rearranged(F.col("text"), F.col("form"), F.col("start"), F.col("end") - F.col("start"))
    return cuts.select("doc_id", "n_units", "form", output.alias("output"))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, sf_dir, "documents"))
    cut = parts(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form",
        F.length(cut["prefix"]).cast("bigint").alias("prefix_chars"), F.length(cut["middle"]).cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
