import base64
import hashlib

from tradefloor.llm import warc


def test_sort_key_reverses_the_host():
    assert warc.sort_key("https://www.Example.com/a b?q=1#top") == "com,example,www)/a%20b?q=1"
    assert warc.sort_key("http://example.org:8080") == "org,example:8080)/"
    assert warc.sort_key(None) == "" and warc.sort_key("no address") == "no%20address" and warc.sort_key("http://[bad") == "http://[bad"


def test_archives_are_read_back_through_the_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    big = "<p>ü</p>" * 40_000
    rows = [(i, f"http://h{i % 5}.example.com/{i % 7}", f"<p>{i}</p>") for i in range(40)]
    rows += [(50, "http://x.org", big), (51, "http://y.org", big), (52, None, None), (53, "http://x.org", ""), (54, "http://x.org/ü\n", "<p>3</p>"), (None, "http://x.org", "a")]
    rows += [(60 + i, "http://hot.org/", "same") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    directory = warc.write_index(warc.write_archives(pages, f"{tmp_path}/warc"), f"{tmp_path}/index")
    found = warc.read_captures(warc.find_entries(pages, directory)).collect()
    assert len(found) == len(rows)
    text = {i: (html or "").encode() for i, _, html in rows}
    holder = {t: max(i for i in text if i is not None and text[i] == t) for i, t in text.items() if i is not None}
    for r in found:
        payload = text[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if r.page_id is None or holder[payload] == r.page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", holder[payload], None)
    one = warc.read_captures(warc.find_entries(pages.where("page_id = 50"), directory)).collect()
    assert {r.page_id for r in one} == {50, 53, None}


def test_only_large_payloads_are_shared_and_empty_tables_work(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.b", "xy"), (2, "http://a.b", "xy")], "page_id BIGINT, url STRING, html STRING")
    entries = warc.write_archives(pages, f"{tmp_path}/small", min_revisit_bytes=3)
    assert {r.record_type for r in warc.read_captures(entries).collect()} == {"response"}
    none = pages.where("false")
    directory = warc.write_index(warc.write_archives(none, f"{tmp_path}/none"), f"{tmp_path}/none-index")
    assert warc.find_entries(pages, directory).collect() == []


def test_rows_that_repeat_a_page_id_keep_their_own_payloads(spark, tmp_path):
    rows = [(1, "http://a.b", "x"), (1, "http://a.b", "y"), (2, "http://a.b", "x"), (3, "http://a.b", "v"), (3, "http://a.b", "w"), (4, "http://a.b", "v"), (5, "http://a.b", "w")]
    entries = warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"), f"{tmp_path}/warc")
    found = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in warc.read_captures(entries).collect())
    assert found == [(1, 0, b"y"), (1, 2, b""), (2, 0, b"x"), (3, 4, b""), (3, 5, b""), (4, 0, b"v"), (5, 0, b"w")]
