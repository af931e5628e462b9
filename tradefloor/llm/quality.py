"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one measure of a text with a cutoff.  Per stratum
(language), cutoffs are chosen on labelled documents: starting from the
loosest, a stricter one is taken as long as an exact binomial test shows that
it rejects at most the allowed share of good documents.  Testing in a fixed
order and stopping at the first failure keeps the error level over all cutoffs
of a rule; the level is divided by the number of rules and strata, so all
guarantees hold together.  Of the cutoffs that pass, the one that best parts
poor from good documents is used.  Where labels prove nothing, nothing is
rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of good documents that all rules together may reject, and the chance that a guarantee fails.
FALSE_REJECTION = 0.04
ERROR_LEVEL = 0.05
# How many shares of poor documents a cutoff must catch for each equal share of good ones that it rejects.
GOOD_WEIGHT = 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _rules(counts: str = "") -> dict[str, tuple[Column, list[float]]]:
    """Measure and cutoffs, loosest first, of each rule; a document is rejected above the cutoff."""
    words, chars, symbols, lines, repeats = (F.col(f"{counts}{c}") for c in COUNTS)
    return {
        "symbols": (F.try_divide(symbols, chars), [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01]),
        "repeated_lines": (F.try_divide(lines, words), [0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02]),
        "repeated_words": (F.try_divide(repeats, words), [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05]),
        "long_words": (F.try_divide(chars, words), [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0, 9.0]),
    }


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS; words are runs of anything but ASCII white space, and a null text has none."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(text.count(c) for c in SPACES)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen = Counter(triples)
        again = np.zeros(len(words), dtype=bool)
        at = np.fromiter((seen[t] > 1 for t in triples), dtype=bool, count=len(triples))
        for k in range(3):
            again[k : k + len(at)] |= at
        repeated = int(again.sum())
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the values of COUNTS in a column _counts and the language in _stratum."""

    @F.pandas_udf(", ".join(f"{c} BIGINT" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.withColumns({"_counts": counts(F.col("text").cast("string")), "_stratum": lang})


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the values of COUNTS for every row of ``docs``."""
    return _counted(docs.select("doc_id", "text", *(["lang"] if "lang" in docs.columns else []))).select(
        F.col("doc_id").cast("bigint"), F.col("_stratum").alias("lang"), "_counts.*"
    )


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i))]) + np.arange(k + 1) * np.log(p) + (n - np.arange(k + 1)) * np.log1p(-p)
    top = logs.max()
    return float(min(1.0, np.exp(top) * np.exp(logs - top).sum()))


def best_cutoff(good_over: np.ndarray, good: int, poor_over: np.ndarray, poor: int, share: float, level: float) -> int | None:
    """Place of the cutoff to use, or None.

    ``good_over`` and ``poor_over`` count the documents above each cutoff, from
    the loosest on.  Only those before the first that isn't shown to reject at
    most ``share`` of good documents can be used.
    """
    shown = 0
    while shown < len(good_over) and binomial_at_most(int(good_over[shown]), good, share) <= level:
        shown += 1
    gain = poor_over[:shown] / max(poor, 1) - GOOD_WEIGHT * good_over[:shown] / max(good, 1)
    return int(np.argmax(gain)) if shown and gain.max() > 0 else None


def base_failed(counts: str = "") -> Column:
    """Whether a text is too short or mostly repeats itself."""
    words, repeats = F.col(f"{counts}n_words"), F.col(f"{counts}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)


def certified_cutoffs(counts: DataFrame, labels: DataFrame, share: float = FALSE_REJECTION, level: float = ERROR_LEVEL) -> DataFrame:
    """One row per language with labelled good documents: lang and each rule's cutoff, null where none is certified.

    ``labels`` (doc_id, quality): 1 marks good documents, 0 poor ones.  An id
    that is labelled several times is good if all its labels say so.
    """
    rules = _rules()
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("_quality")).where("_quality IS NOT NULL")
    held = counts.where(~base_failed()).join(known, "doc_id")
    over = [
        F.array(*(F.count_if((measure > cut) & (F.col("_quality") == quality)) for cut in cuts)).alias(f"{name}_{quality}")
        for name, (measure, cuts) in rules.items()
        for quality in (0, 1)
    ]
    strata = held.groupBy("lang").agg(F.count_if(F.col("_quality") == 1).alias("good"), F.count_if(F.col("_quality") == 0).alias("poor"), *over)
    strata = strata.withColumn("strata", strata.select(F.count("*")).scalar())
    each_share, cuts_of = share / len(rules), {name: cuts for name, (_, cuts) in rules.items()}

    def certify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = {"lang": frame["lang"]}
            for name, cuts in cuts_of.items():
                places = [
                    best_cutoff(np.asarray(row[f"{name}_1"]), row["good"], np.asarray(row[f"{name}_0"]), row["poor"], each_share, level / (len(cuts_of) * row["strata"]))
                    for row in frame.to_dict("records")
                ]
                out[name] = pd.Series([None if p is None else cuts[p] for p in places], dtype="float64")
            yield pd.DataFrame(out)

    return strata.mapInPandas(certify, "lang STRING, " + ", ".join(f"{name} DOUBLE" for name in cuts_of))


def _with_verdict(counted: DataFrame, lang: str, counts: str, cutoffs: DataFrame) -> DataFrame:
    """``counted`` with a column _kept: not failed and above no certified cutoff of its language."""
    cutoffs = cutoffs.withColumnsRenamed({name: f"_cut_{name}" for name in cutoffs.columns})
    over = F.lit(False)
    for name, (measure, _) in _rules(counts).items():
        over = over | F.coalesce(measure > F.col(f"_cut_{name}"), F.lit(False))
    return counted.join(cutoffs, F.col(lang).eqNullSafe(F.col("_cut_lang")), "left").withColumn("_kept", ~base_failed(counts) & ~over)


def judged_documents(docs: DataFrame, labels: DataFrame, share: float = FALSE_REJECTION, level: float = ERROR_LEVEL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): its counts, base_failed and kept.

    Languages without certified cutoffs, null among them, only have the base
    rules; so has everything if ``labels`` is empty.  Null, empty and blank
    texts have no words and fail the base.  Repeated rows are judged alike.
    Other columns are ignored; an empty table gives no rows.
    """
    counts = written(document_counts(docs), "document-counts")
    judged = _with_verdict(counts, "lang", "", certified_cutoffs(counts, labels, share, level))
    return judged.select("doc_id", *COUNTS, base_failed().alias("base_failed"), F.col("_kept").alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame, share: float = FALSE_REJECTION, level: float = ERROR_LEVEL) -> DataFrame:
    """The rows of ``docs`` that judged_documents keeps, with all their columns.

    Texts are counted again instead of being moved to their verdicts.
    """
    cutoffs = written(certified_cutoffs(written(document_counts(docs), "document-counts"), labels, share, level), "cutoffs")
    return _with_verdict(_counted(docs), "_stratum", "_counts.", cutoffs).where("_kept").select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return judged_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
