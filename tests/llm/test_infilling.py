import hashlib
import re

from pyspark.sql import functions as F

from tradefloor.llm.infilling import fill_in_middle, infilling_digests, restored

ODD = [
    (1, None), (2, ""), (3, "a"), (4, "one"), (5, " \n\t"), (6, "has <M> inside"), (7, "costs $1 \\ {2}$"), (8, "émoji 😀 and 日本語\r\nline end"),
    (9, "w" * 100_000), (10, "a b, " * 60_000), (10, "a b, " * 60_000), (10, "other text"), (None, "no id at all"), (11, "<P<S<M>"[:-1] + "x"), (12, "ends <"),
]


def plain_form(doc_id, text, seed=1):
    """(form, output) by the definition, character by character."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_stand_in_the_order_of_their_form(spark, documents):
    rows = ODD + [(i, f"text {i}, with some-words and 12 more.") for i in range(20, 320)]
    found = fill_in_middle(documents(rows)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    want = [(i, *plain_form(i, text)) for i, text in rows]
    assert sorted(((r[0], r[1], r[2], r[3]) for r in found), key=key) == sorted(want, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_the_text_comes_back_from_output_and_form(spark, documents):
    docs = documents(ODD + [(i, f"{i}: a<b, c>d <P{i}") for i in range(20, 220)])
    back = fill_in_middle(docs, seed=7, rearranged_percent=100).select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    assert back.exceptAll(docs.fillna("", "text")).isEmpty() and back.count() == docs.count()


def test_empty_table_and_clashing_columns(spark, documents):
    assert fill_in_middle(documents([])).collect() == []
    docs = spark.createDataFrame([(3, "a b c", 1, "x", 5)], "doc_id BIGINT, text STRING, n_units INT, form STRING, start INT")
    assert [tuple(r) for r in fill_in_middle(docs).collect()] == [(3, *plain_form(3, "a b c"))]


def test_digests_of_the_documents_table(spark, sf001):
    found = {r.doc_id: r for r in infilling_digests(spark, sf001).collect()}
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        n, form, output = plain_form(doc_id, text)
        r = found[doc_id]
        assert (r.n, r.form, r.output_sha256, r.restored_sha256) == (n, form, digest(output), digest(text or ""))
        if form != "plain":
            prefix = output.split("<P>")[1].split("<S>" if form == "psm" else "<M>")[0]
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(output.split("<M>")[1]))
