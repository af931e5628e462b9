"""From raw documents to packed training sequences.

Quality rules drop poor documents, SimHash keeps one of each group of near
copies, passages that occurred before are cut out, and what remains is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradefloor.functions.lineage import written
from tradefloor.llm import packing, quality, repeats, simhash
from tradefloor.llm.tokens import vocabulary_path
from tradefloor.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.kept_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that already occurred in an earlier document, or earlier in the same one."""
    return repeats.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    with open(vocabulary_path("byte_bpe_50k.json"), "rb") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
