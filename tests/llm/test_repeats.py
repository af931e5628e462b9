import hashlib
import random

from pyspark.sql import functions as F

from tradefloor.llm.repeats import CHUNK, _digest, map_repeats, without_repeats

SCHEMA = "n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING"


def brute_force(docs, window):
    seen, out = set(), {}
    for doc, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone[i : i + window] = [True] * window
            seen.add(data[i : i + window])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(documents, docs, window=100):
    rows = map_repeats(documents(list(docs.items())), _digest, SCHEMA, window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute_force(docs, window)


def test_equals_brute_force_on_shared_passages(documents):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(12)]
    docs = {}
    for i in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        docs[i * 3] = " ".join(parts)
    docs |= {1: None, 2: "", 4: "short", 5: "a" * 99, 7: "a" * 100, 8: "a" * 350, 10: "ab" * 200, 11: "abc" * 100}
    docs |= {1000 + i: docs[rng.choice([0, 3, 6])] for i in range(20)}
    check(documents, docs)
    check(documents, docs, 20)


def test_long_text_is_judged_across_its_pieces(documents):
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh ") for _ in range(CHUNK + 5000))
    check(documents, {1: long, 2: long[CHUNK - 300 : CHUNK + 300], 3: "x" + long[7:], 4: long[: CHUNK // 2] + "!" + long[CHUNK // 2 :]})


def test_other_columns_stay_and_rows_without_id_are_kept(spark):
    rows = [(None, "x" * 200, "a"), (3, "y z " * 50, "b"), (3, "y z " * 50, "b")]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, found STRING")
    out = map_repeats(frame.withColumnRenamed("found", "start"), _digest, SCHEMA).collect()
    assert len(out) == 3 and {r["start"] for r in out} == {"a", "b"}
    assert map_repeats(frame.where("false"), _digest, SCHEMA).collect() == []


def test_trimmed_texts_keep_whole_characters(spark):
    rows = [(1, "é" * 60, 60, "s"), (2, "x" + "è" * 3 + "é" * 60 + " tail", 69, "t"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_chars BIGINT, source STRING")
    out = without_repeats(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars, r.source) for r in out.collect()}
    assert texts[3] == (None, None, None) and texts[2] == ("xèèè tail", 9, "t")
    assert texts[1][0] == "é" * len(texts[1][0]) and texts[1][1] == len(texts[1][0])


def test_rows_that_repeat_an_id_keep_one_copy_of_every_text(documents):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    a, b, c, shared = text(400), text(300), text(250), text(150)
    rows = [(1, a), (1, a), (2, b + shared), (2, shared + c), (2, shared + c), (3, a + b), (4, "z" * 300), (4, "z" * 300), (None, a), (None, a)]
    for parts in (1, 7):
        out = sorted(((r.doc_id or 0, r.text) for r in without_repeats(documents(rows).repartition(parts).withColumn("n_chars", F.length("text").cast("bigint"))).collect()))
        assert len(out) == len(rows)
        assert out[:4] == [(0, a), (0, a), (1, a), (1, a)]
        assert {t for i, t in out if i == 2} in ({b + shared, c}, {b, shared + c})
        assert [t for i, t in out if i > 2] == ["", "z", "z"]


def test_columns_named_like_a_steps_own_stay(spark):
    names = ["_id", "_found", "_of_text", "_text_id", "other_0", "start"]
    docs = spark.createDataFrame([(i, "0123456789" * 12, 0, *range(i, i + 6)) for i in range(3)], "doc_id BIGINT, text STRING, n_chars BIGINT, " + ", ".join(f"{n} INT" for n in names))
    found = without_repeats(docs)
    assert found.columns == docs.columns and found.drop("text", "n_chars").exceptAll(docs.drop("text", "n_chars")).isEmpty()
