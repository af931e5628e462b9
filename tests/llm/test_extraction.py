from itertools import product

import numpy as np

from tradefloor.llm.extraction import BlockField, _features, extract_main_text, labelled_pages, leaf_blocks, trained_field


def test_blocks_decode_references_and_collapse_white_space():
    page = "<!-- x --><script>var t='</p>';</script><p>One &amp; <b>two</b>\n  three<br>four<p>caf&eacute;&#33; <a href='x>y'>link</a></p><td>5 < 6"
    assert [b[0] for b in leaf_blocks(page)] == ["One & two three four", "café! link", "5 < 6"]


def test_text_after_a_self_closed_drawing_stays():
    page = '<p>One</p><svg class="icon"/><p>Two <svg/>three</p><svg><text>drawn</text></svg><p>Four</p><svg viewBox="0 0 1 1" /><p>Five'
    assert [b[0] for b in leaf_blocks(page)] == ["One", "Two", "three", "Four", "Five"]


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for n in range(1, 7):
        field = BlockField()
        field.weights = {f"f{i}": x for i, x in enumerate(rng.normal(size=n))}
        field.steps = rng.normal(size=(2, 2))
        blocks = [{f"f{i}"} for i in range(n)]
        score = lambda y: sum(field.weights[f"f{i}"] * v for i, v in enumerate(y)) + sum(field.steps[a, b] for a, b in zip(y, y[1:]))
        assert field.decode(blocks) == list(max(product((0, 1), repeat=n), key=score))


def test_held_out_pages_are_labelled_right():
    field, right, blocks = trained_field(), 0, 0
    for page, labels in labelled_pages(150, seed=77):
        found = field.decode(_features(leaf_blocks(page)))
        right += sum(a == b for a, b in zip(found, labels))
        blocks += len(labels)
    assert right / blocks > 0.98


def test_page_parts_around_the_article_go(spark):
    # A made-up page with every part that has to go.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site.</p></div><div class="ad">Buy this now.</div>
    <article><h1>A title</h1><p>First paragraph of   the story.</p><p>Short.</p></article>
    <aside><p>Related stories are here.</p></aside><form><label>Mail</label></form>
    <section class="comments"><p>I liked this story a lot, thank you for it.</p></section><footer>&copy; Example &middot; All of it.</footer></body></html>"""
    rows = [(1, page, "old"), (2, None, None), (3, "", ""), (4, "<script>1</script>", ""), (1, page, "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id BIGINT, html STRING, text STRING")).collect()
    story = "A title\nFirst paragraph of the story.\nShort."
    assert sorted((r.page_id, r.text) for r in found) == [(1, story), (1, story), (2, ""), (3, ""), (4, "")]
