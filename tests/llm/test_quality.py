import math
import random
import re

import numpy as np

from tradefloor.llm.quality import best_cutoff, binomial_at_most, judged_documents, kept_documents, text_counts


def plain_counts(text):
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = find(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if find(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


def test_counts_follow_their_definitions():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n x\nx", "é # b|c\x0bd", "a a a a"]
    texts += ["".join(rng.choice("ab #\n") for _ in range(120)) for _ in range(30)]
    for text in texts:
        assert text_counts(text) == plain_counts(text)


def test_binomial_bound_is_exact():
    for k, n, p in [(0, 10, 0.1), (3, 50, 0.05), (20, 400, 0.04), (10, 10, 0.5)]:
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(binomial_at_most(k, n, p), want, rel_tol=1e-9)


def test_cutoffs_need_proof_and_gain():
    poor = np.array([50, 80, 80, 90])
    assert best_cutoff(np.array([0, 0, 0, 40]), 1000, poor, 100, 0.01, 0.01) == 1  # the loosest of equals
    assert best_cutoff(np.array([0, 0, 0, 0]), 100, poor, 100, 0.01, 0.01) is None  # 100 labels prove nothing
    assert best_cutoff(np.array([0, 0, 0, 0]), 1000, poor * 0, 100, 0.01, 0.01) is None


def test_junk_goes_and_good_documents_stay(spark):
    rng = random.Random(8)
    text = lambda junk: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + ("##%" if junk else "") for _ in range(70))
    rows = [(i, text(i % 5 == 0), "en", "s") for i in range(4000)]
    odd = [(9001, None, None, None), (9002, "", "en", None), (9003, text(True), None, "x"), (9004, "few words", "en", "x"), (9001, None, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id BIGINT, text STRING, lang STRING, kept STRING")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 4000)] + [(None, 1), (9002, None)], "doc_id BIGINT, quality INT")
    found = judged_documents(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] == (i % 5 > 0) for i in range(4000))
    assert [kept[i] for i in (9001, 9002, 9003, 9004)] == [False, False, True, False]
    assert all(r.kept != r.base_failed for r in judged_documents(docs, labels.where("false")).collect())
    stay = kept_documents(docs, labels)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(r.doc_id for r in found if r.kept)
    assert judged_documents(docs.where("false"), labels).collect() == []
