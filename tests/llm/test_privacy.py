import re

import pytest
from pyspark.sql import functions as F

from tradefloor.llm.privacy import KINDS, labelled_proposals, personal_data, redacted, trained_judge

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_strict(text):
    """(start, kind, end) by the definitions, one pattern after the other."""
    out = []
    for kind, name in enumerate(KINDS):
        for m in re.finditer(PATTERNS[name], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")), "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[name]():
                out.append((m.start(), kind, m.end()))
    return sorted(out)


# Made up for the test.
ODD = [
    (1, None), (2, ""), (3, "a@b.c_d@e.f x@y a@b..c @b.c a@-.-"), (4, "1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.0.1 1.2.3"), (5, "é😀 4111 1111 1111 1111 4111-1111-1111-1112"),
    (6, "+1 (555) 010-9999 +12 ((( 3 +123456789012345678"), (7, "9" * 4_000), (8, "a." * 2_000 + "@"), (9, "x@y.zz " * 3000), (10, "+62 812 3456 789\n+62\n1 2"),
    (10, "+62 812 3456 789\n+62\n1 2"), (None, "me@home.example"), (11, "4111111111111111+49 30 1234567"), (12, "1 " * 20_000),
]


@pytest.fixture(scope="module")
def judge(spark):
    return trained_judge(spark)


def test_strict_spans_follow_their_patterns(spark, documents, judge, sf001):
    rows = ODD + [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = personal_data(documents(rows), judge).select("doc_id", "strict").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, [tuple(s) for s in r.strict]) for r in found), key=key) == sorted(((i, plain_strict(t)) for i, t in rows), key=key)


def test_judge_tells_unseen_proposals_apart(spark, judge):
    limit = F.get(F.array(*map(F.lit, judge.thresholds)), F.col("kind"))
    unseen = labelled_proposals(spark, 1500, seed=77).select("kind", "label", (judge.score(F.col("features")) >= limit).cast("int").alias("accepted"))
    for r in unseen.groupBy("kind").agg(F.avg(F.when(F.col("accepted") == 1, F.col("label"))).alias("precision"), F.avg(F.when(F.col("label") == 1, F.col("accepted"))).alias("recall")).collect():
        assert r.precision > 0.95 and r.recall > 0.8, r


def test_added_spans_are_what_strict_patterns_miss(documents, judge):
    texts = {
        1: "xu 4539 5787 6362 1486 4111 1111 1111 1111 re", 2: "ta +1 (377) 555-0271 4111111111111111 to", 3: "mail ines.34 (at) lorun.com",
        4: "ro me@home.example and 10.0.0.1", 5: "version 2 at the end. And 20240131120000 too", 6: "nothing here",
    }
    found = {r.doc_id: r for r in personal_data(documents(list(texts.items())), judge).collect()}
    added = {i: [texts[i][s.start : s.end] for s in r.added] for i, r in found.items()}
    assert added == {
        1: ["4539 5787 6362 1486", "4111 1111 1111 1111"], 2: ["+1 (377) 555-0271"] + ["4111111111111111"] * (not found[2].strict), 3: ["ines.34 (at) lorun.com"], 4: [], 5: [], 6: [],
    }


def test_redaction_and_clashing_columns(spark, judge):
    docs = spark.createDataFrame([(1, "é to a@b.cc, +1 (377) 555-0271.", 5, 6), (2, "none", 5, 6)], "doc_id BIGINT, text STRING, strict INT, kind INT")
    found = personal_data(docs, judge).select("doc_id", F.array_sort(F.concat("strict", "added")).alias("found")).join(docs, "doc_id")
    assert {r[0] for r in found.select(redacted(F.col("text"), F.col("found"))).collect()} == {"é to [email], [phone].", "none"}
    assert personal_data(docs.limit(0), judge).collect() == []
