"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text without a block element inside.
Each block is described by its ancestors' tags, classes, ids and roles, and by
its text.  The field labels the whole sequence as article or other (Viterbi).
It is trained on labelled pages; ``labelled_pages`` makes them up from the
parts that real pages are built of.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.sources.tables import read_table

TRAINING_PAGES = 400
EPOCHS = 6
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template iframe svg textarea title select".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)


def leaf_blocks(page: str) -> list[tuple[str, int, tuple[str, ...]]]:
    """(text, characters inside links, description of all ancestors) of each block with text, in page order."""
    blocks, text, linked = [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    links = at = 0
    above: tuple[str, ...] = ()

    def close() -> None:
        nonlocal linked
        if text:
            found = " ".join(html.unescape("".join(text)).split())
            if found:
                blocks.append((found, linked, above))
            text.clear()
        linked = 0

    while at < len(page):
        tag = MARKUP.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece:
            if not text:
                above = stack[-1][1] if stack else ()
            text.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close()
        elif name == "br":
            text.append(" ") if text else None
        if tag[1]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if place is not None:
                links -= sum(x[0] == "a" for x in stack[place:])
                del stack[place:]
        elif name in RAW and not (name == "svg" and tag[3].endswith("/")):  # only foreign elements can close themselves
            end = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if stack and stack[-1][0] in CLOSED_BY_NEXT.get(name, ()):
                stack.pop()
            names = tuple(f"name:{w}" for m in NAMES.finditer(tag[3]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower()))
            stack.append((name, (*(stack[-1][1] if stack else ()), f"in:{name}", *names)))
            links += name == "a"
    close()
    return blocks


def _features(blocks: list[tuple[str, int, tuple[str, ...]]]) -> list[set[str]]:
    out = []
    for text, linked, above in blocks:
        own = next((a for a in reversed(above) if a[:3] == "in:" and a[3:] not in INLINE), "in:")
        share = linked / len(text)
        out.append({
            "bias", *above, "own" + own[2:], f"length:{min(9, len(text).bit_length())}", f"links:{min(2, round(2 * share))}",
            f"sentence:{text[-1] in '.!?…。'}", f"copyright:{'©' in text}",
        })
    return out


class BlockField:
    """The field's weights: for each feature how much it speaks for the article, and the scores of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def _scores(self, features: list[set[str]]) -> np.ndarray:
        of = self.weights.get
        return np.array([[0.0, sum(of(f, 0.0) for f in block)] for block in features])

    def fit(self, pages: list[tuple[list[set[str]], list[int]]], rate: float = 0.1, decay: float = 1e-4) -> "BlockField":
        """Maximise the labels' likelihood page by page; expectations come from forward and backward sums."""
        for epoch in range(EPOCHS):
            for features, labels in pages:
                scores = self._scores(features)
                n = len(scores)
                ahead, behind = scores.copy(), np.zeros((n, 2))
                for t in range(1, n):
                    ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + self.steps))
                for t in range(n - 2, -1, -1):
                    behind[t] = np.logaddexp(*(self.steps + scores[t + 1] + behind[t + 1]).T)
                total = np.logaddexp(*ahead[-1])
                article = np.exp(ahead[:, 1] + behind[:, 1] - total)
                step = rate / (1 + epoch)
                for block, label, chance in zip(features, labels, article):
                    for f in block:
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - decay) + step * (label - chance)
                if n > 1:
                    pairs = np.exp(ahead[:-1, :, None] + self.steps + (scores + behind)[1:, None, :] - total).sum(axis=0)
                    np.add.at(pairs, (labels[:-1], labels[1:]), -1.0)
                    self.steps -= step * pairs / n
        return self

    def decode(self, features: list[set[str]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        other = article = 0.0
        came = []
        for t, (_, score) in enumerate(self._scores(features).tolist()):
            if t:
                from_other = (other + a >= article + c, other + b >= article + d)
                other, article = max(other + a, article + c), max(other + b, article + d)
                came.append(from_other)
            article += score
        label = int(article > other)
        labels = [label]
        for from_other in reversed(came):
            label = 0 if from_other[label] else 1
            labels.append(label)
        return labels[::-1]


def labelled_pages(count: int, seed: int = 1) -> Iterator[tuple[str, list[int]]]:
    """Made-up pages and the labels of their blocks: 1 for the article, 0 for everything around it."""
    rng = random.Random(seed)
    keep = "\ue000"  # marks the article's texts until the blocks are cut
    words = lambda low, high: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    sentence = lambda low=4, high=25: words(low, high).capitalize() + rng.choice("...!?")
    link = lambda: f'<a href="/x">{words(1, 4)}</a>'
    maybe = lambda chance, make: make() if rng.random() < chance else ""
    named = lambda tag, *names: f"<{tag} {rng.choice(['class', 'id'])}=\"{rng.choice(names)}\">"

    def paragraphs(mark: str, low: int, high: int) -> str:
        make = {
            "p": lambda: f"<p>{mark}{' '.join(sentence() for _ in range(rng.randint(1, 6)))}</p>", "h2": lambda: f"<h2>{mark}{words(1, 7)}</h2>",
            "ul": lambda: "<ul>" + "".join(f"<li>{mark}{words(2, 15)}</li>" for _ in range(3)) + "</ul>", "quote": lambda: f"<blockquote>{mark}{sentence()}</blockquote>",
            "short": lambda: f"<p>{mark}{words(1, 3)}.</p>", "bold": lambda: f"<p><b>{mark}{sentence()}<br>", "pre": lambda: f"<pre>{mark}{words(3, 20)}</pre>",
            "linked": lambda: f"<p>{mark}{sentence()} {link()} {sentence()}</p>", "row": lambda: f"<table><tr><td>{mark}{words(1, 4)}</td><td>{mark}{words(1, 4)}</td></tr></table>",
        }
        kinds = ["p"] * 6 + ["linked"] * 2 + list(make)
        return "".join(make[rng.choice(kinds)]() for _ in range(rng.randint(low, high)))

    def advert() -> str:
        return f"{named(rng.choice(['div', 'div', 'section']), 'ad', 'ads', 'advert', 'ad-banner', 'sponsored', 'promo', 'advertisement')}{rng.choice([sentence, link])()}</div>"

    for _ in range(count):
        around = {
            "menu": lambda: f"{rng.choice(['<nav>', named('div', 'menu', 'navbar', 'main-nav', 'breadcrumb', 'navigation')])}<ul>{''.join(f'<li>{link()}</li>' for _ in range(rng.randint(2, 8)))}</ul></nav></div>",
            "header": lambda: f"{rng.choice(['<header>', named('div', 'header', 'site-header', 'masthead', 'topbar')])}<h1>{words(1, 4)}</h1><p>{sentence()}</p></header></div>",
            "notice": lambda: f"{named('div', 'cookie-notice', 'cookie', 'consent', 'notice', 'alert', 'popup', 'modal', 'gdpr')}<p>{sentence()}</p>{link()}<button>{words(1, 2)}</button></div>",
            "advert": advert,
        }
        after = {
            "sidebar": lambda: f"{rng.choice(['<aside>', named('div', 'sidebar', 'related', 'widget', 'side', 'recommended')])}<h3>{words(1, 4)}</h3><p>{sentence()}</p><ul><li>{link()}</li><li>{link()}</li></ul></aside></div>",
            "form": lambda: f"<form{rng.choice(['', ' class=newsletter', ' id=search'])}><label>{words(1, 5)}</label><p>{sentence()}</p><button>{words(1, 2)}</button></form>",
            "comments": lambda: f"{named(rng.choice(['div', 'section']), 'comments', 'comment-list', 'disqus', 'replies', 'discussion', 'responses', 'comment')}<h3>{words(1, 3)}</h3>{paragraphs('', 1, 6)}</section></div>",
            "share": lambda: f"{named('div', 'share', 'social', 'tags', 'meta')}{link()} {link()}</div>",
            "advert": advert,
        }
        inside = paragraphs(keep, 1, 6) + maybe(0.3, advert) + maybe(0.15, after["sidebar"]) + paragraphs(keep, 0, 8) + maybe(0.15, after["form"]) + maybe(0.1, after["comments"])
        opening, closing = rng.choice([("<article>", "</article>")] * 3 + [("<main>", "</main>"), ("<main><article>", "</article></main>"), (named("div", "content", "post", "article", "entry-content", "story", "main", "text"), "</div>")])
        heading = maybe(0.8, lambda: rng.choice([f"<h1>{keep}{words(2, 12)}</h1>", f"<header><h1>{keep}{words(2, 12)}</h1></header>"]))
        page = "<body>" + "".join(maybe(0.6, make) for make in around.values()) + opening + heading + inside + closing
        page += "".join(maybe(0.4, make) for make in after.values())
        page += maybe(0.8, lambda: f"{rng.choice(['<footer>', named('div', 'footer', 'site-footer', 'copyright', 'bottom')])}{rng.choice(['&copy; ', ''])}{sentence()}</footer></div>") + "</body>"
        labels = [int(keep in text) for text, _, _ in leaf_blocks(page)]
        yield page.replace(keep, ""), labels


@cache
def trained_field() -> BlockField:
    """The field trained on TRAINING_PAGES made-up pages."""
    return BlockField().fit([(_features(leaf_blocks(page)), labels) for page, labels in labelled_pages(TRAINING_PAGES)])


def main_text(page: str | None, field: BlockField) -> str:
    """The article's blocks, one a line; empty for a page without text."""
    blocks = leaf_blocks(page or "")
    return "\n".join(b[0] for b, label in zip(blocks, field.decode(_features(blocks))) if label) if blocks else ""


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``pages`` (html, ...) with the main text in a column ``text``, replacing one of that name.

    Null, empty and textless pages get an empty text.  Other columns and
    repeated rows stay; an empty table gives no rows.
    """
    field = field or trained_field()

    @F.pandas_udf("string")
    def extract(html_: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, field) for page in html_], dtype=object)

    return pages.withColumn("text", extract(F.col("html").cast("string")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
