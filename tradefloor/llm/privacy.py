"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find what is written in the usual way.  Looser ones propose
further, overlapping spans: numbers that stand next to others, national phone
formats, addresses spelled out against robots.  Boosted trees judge each
proposal by its format and its surroundings; a threshold per kind, set on
labelled proposals that the trees haven't seen, decides.  The trees learn from
made-up sentences.  All steps are Spark expressions, the trees too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from typing import Any

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# Kind, pattern, and texts of which one must occur for the pattern to match (none: any text may match).
# Possessive groups keep long runs of digits or letters from being tried again and again.
LOCAL = "[A-Za-z0-9._%+-]"
STRICT = [
    ("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", ["@"]),
    ("ip", r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", []),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", []),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ["+"]),
]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

AT, DOT = r"(?: ?@ ?| ?[(\[]at[)\]] ?)", r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
LOOSE = [
    ("email", rf"(?<!{LOCAL}){LOCAL}{{1,64}}+{AT}[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{2,24}}){{1,4}}", ["@", "at)", "at]"]),
    ("email", rf"(?<!{LOCAL}){LOCAL}{{1,64}}+ at [A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z]{{2,24}}){{1,4}}", [" dot ", "dot)", "dot]"]),
    ("ip", r"(?=[0-9])(?<![0-9.])[0-9]{1,3}(?: ?[(\[](?:dot|\.)[)\]] ?[0-9]{1,3}){3}(?![0-9])", [".)", ".]", "dot)", "dot]"]),
    ("card", r"(?=[0-9])(?<![0-9])[0-9]{12,19}(?![0-9])", []),
    ("card", r"(?=[0-9])(?<![0-9])[0-9]{4}(?:([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([\x20-])[0-9]{6}\2[0-9]{5})(?![0-9])", []),
    ("phone", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{1,4}\)?(?:[\x20.-]?[0-9]{3,4}){2}(?![0-9])", ["+"]),
    ("phone", r"\+[0-9]{1,3}(?:[\x20.-][0-9]{2,4}){2,5}(?![0-9])", ["+"]),
    ("phone", r"(?=[(0])(?<![0-9+.-])(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})[\x20/-]?[0-9]{3,4}(?:[\x20-]?[0-9]{2,4}){1,2}(?![0-9])", []),
]
NAMED = r"(?i)(?:call|phone|tel|telp|mobile|fax|sms|whatsapp|card|visa|mastercard|pay|mail|contact|write|reach|host|server|address)\W{0,3}$"
NUMBERED = r"(?i)(?:order|invoice|no|nr|id|isbn|ean|ref|version|tracking|serial|sku|part|code|page|at|on|=|#)\W{0,3}$"
CONTEXT_CHARS = 24

TRAINING_TEXTS = 4000
HELD_OUT = 3
PRECISION = 0.98
ROUNDS, DEPTH = 15, 4

# Made-up sentences; {...} marks personal data, d1 to d9 are digits of that number, L a digit that completes a card number, W a word.
SENTENCES = {
    "card": [
        "W {4d7d7L} {4d7d7L} W", "W W {5d7d7L} W {+1 (d3) d3-d4}", "pay {4d3 d4 d4 d3L} {4d3 d4 d4 d3L}", "{+1 (d3) d3-d4} {4d7d7L} W", "W d2 {4d7d7L}", "{5d3-d4-d4-d3L} d4 W",
        "order d7d9 W d3", "W d8d8 d5 W", "tracking no d9d7 d2", "isbn 978d9L d3", "W 20d2010d1d8 d4", "at 20240d1120d5 d2", "serial 9d6d7L-d4", "W 1d8d4 d2", "W d4 d4 d4 d4 d4 W",
    ],
    "phone": [
        "W {+1 (d3) d3-d4} d8d8 W", "call {+1 (d3) d3-d4} {4d7d7L}", "{+62 8d2 d4 d4} d8 d3 W", "W {(0d2) d4 d4} W", "tel {0d3-d4-d4}, W", "call {08d2d8} W", "{08d2-d4-d4} W", "contact {0d2 d3 d4} W",
        "W {+1 (d3) d3-d4} W", "order 0d3-d4-d4 W", "id 0d2 d4 d4", "W 0d2d8 W", "part 0d3 d3 d3 W", "=0d8d2 W", "W +1 d3 d3 d3 d3 d3 d3 d3 W", "version 0d1 d3 d3",
    ],
    "email": [
        "mail {W.d2 (at) W.com} W", "{W at W dot com} W", "W {W [at] W [dot] org}, W", "write {W@W dot net} W", "W {W (at) W (dot) W (dot) com} W", "{W.W at Wd1 dot example dot com}", "W {W.d2@Wd1.W.com} W", "{Wd4@W.org}, W",
        "W W at W.W W", "look at W. W W", "W at W dot W W", "W at the W. And W", "meet at W.", "W dot W at W", "W at d2.d2 W", "sold at W d2.d2", "W W @ W. W W",
    ],
    "ip": ["server {1d2[.]d2[.]d2[.]d1} W", "W {d2(.)1d2(.)d2(.)d2} W", "host {d2[dot]d2[dot]d1[dot]1d2}", "W 9d2[.]d2[.]d2[.]d2", "W d3(.)9d2(.)d2(.)d2", "W d1 (.) d1 (.) d1 (.) d1 W"],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(values: Column, block: int = 256) -> Column:
    """For each element of an array of numbers the sum up to it; in blocks, so that long arrays take little more than linear time."""
    start = F.array(F.lit(0).cast("bigint"))
    sums = lambda xs: F.reduce(xs, start, lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda b: sums(F.slice(values, b * block + 1, block)))

    def joined(blocks: Column) -> Column:
        ahead = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(ahead, lambda a: F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, F.size(b) - 1), lambda x: x + F.get(a, i)))))

    return let(cut, joined)


def spans(text: Column, patterns: list[tuple[str, str, list[str]]]) -> Column:
    """The matches of each pattern and kind: where they start and end (code points, end exclusive), their text and what stands around them."""
    def texts(pattern: str, signs: list[str]) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.when(reduce(lambda a, b: a | b, (F.contains(text, F.lit(s)) for s in signs)), matches) if signs else matches

    found = F.array(*(
        F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.lit(pattern).alias("pattern"), texts(pattern, signs).alias("texts")) for kind, pattern, signs in patterns
    ))

    def placed(hit: Column, pieces: Column, ends: Column) -> Column:
        return F.transform(hit["texts"], lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), hit["kind"].alias("kind"), F.get(ends, i).alias("end"), m.alias("text"),
            F.right(F.get(pieces, i), F.lit(CONTEXT_CHARS)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(1)).alias("after"),
        ))

    hits = F.transform(F.filter(found, lambda f: F.size(f["texts"]) > 0), lambda f: F.struct(f.alias("hit"), F.split(text, f["pattern"]).alias("pieces")))
    lengths = lambda h: F.zip_with(h["hit"]["texts"], F.slice(h["pieces"], 1, F.size(h["hit"]["texts"])), lambda m, p: (F.length(m) + F.length(p)).cast("bigint"))
    hits = F.transform(hits, lambda h: F.struct(h.alias("h"), running_totals(lengths(h)).alias("ends")))
    return F.flatten(F.transform(hits, lambda x: placed(x["h"]["hit"], x["h"]["pieces"], x["ends"])))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of a card number."""
    return F.call_function("luhn_check", digits)


def strict_spans(text: Column) -> Column:
    """Personal data written in the usual way; kinds may overlap."""
    def holds(span: Column) -> Column:
        digits = _digits(span["text"])
        return (
            F.when(span["kind"] == KINDS.index("ip"), span["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(span["kind"] == KINDS.index("card"), F.length(digits).between(12, 19) & _luhn(digits))
            .when(span["kind"] == KINDS.index("phone"), F.length(digits).between(9, 15))
            .otherwise(True)
        )

    return F.filter(spans(text, STRICT), holds)


def proposed_spans(text: Column) -> Column:
    """Whatever might be personal data in some form; spans may overlap and repeat."""
    return spans(text, LOOSE)


def features(span: Column) -> list[Column]:
    """Numbers that describe a proposal's format and surroundings."""
    text, digits = span["text"], _digits(span["text"])
    tests = [
        _luhn(digits), text.startswith("+"), text.contains("("), digits.rlike("^(?:19|20)[0-9]{2}[01]"), digits.rlike("^97[89]"),
        text.rlike(r"[(\[]"), text.rlike(r"(?:dot|\.) ?(?:com|org|net|edu|gov|info|io|[a-z]{2})$"), text.contains(" "), text.rlike(r" (?:at|@) "),
        text.rlike(r"[\])] ?dot|dot[\])]| dot "), ~text.rlike(r"(?:^|[^0-9])(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2})(?:$|[^0-9])"),
        span["before"].rlike(NAMED), span["before"].rlike(NUMBERED), span["before"].rlike(r"[A-Za-z0-9_/=-]$"), span["after"].rlike(r"[A-Za-z0-9_/=-]"),
    ]
    numbers = [span["kind"], F.length(digits), F.length(text), F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(-1))]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in (*numbers, *(t.cast("int") for t in tests))]


def labelled_proposals(spark: SparkSession, count: int = TRAINING_TEXTS, seed: int = 1) -> DataFrame:
    """Proposals (id, kind, label, features) in ``count`` made-up sentences; label 1 where the sentence marks just that span."""
    sentences = [s for kind in KINDS for s in SENTENCES[kind]]
    rows = spark.range(0, count, 1, 2).withColumn("marked", F.get(F.array(*map(F.lit, sentences)), (F.col("id") % len(sentences)).cast("int")))
    # Every placeholder takes its own digits or word from a hash.
    pieces = F.regexp_extract_all("marked", F.lit(r"d[0-9]|[LW]|[^dLW]+|d"), F.lit(0))
    noise = lambda i: F.sha2(F.concat_ws(":", F.lit(seed), "id", i), 256)
    digits = lambda i: F.translate(noise(i), "abcdef", "172839")
    filled = F.transform(pieces, lambda p, i: F.when(p.rlike("^d[0-9]$"), F.left(digits(i), F.right(p, F.lit(1)).cast("int"))).when(
        p == "W", F.left(F.translate(noise(i), "0123456789", "rstuvmnoli"), 2 + F.length(F.regexp_replace(noise(i), "[^0-5]", "")) % 8)
    ).otherwise(p))
    # The digit in place of L makes the number before it, back to the last brace, pass the card check.
    number = _digits(F.regexp_extract("start", r"([^{]*)$", 1))
    check = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: _luhn(F.concat(number, d))), F.lit(0))
    rows = rows.withColumn("marked", F.array_join(filled, ""))
    for _ in range(2):
        rows = rows.withColumn("start", F.substring_index("marked", "L", 1)).withColumn(
            "marked", F.when(F.contains("marked", F.lit("L")), F.concat("start", check, F.expr("substring(marked, length(start) + 2)"))).otherwise(F.col("marked"))
        )
    marks = F.regexp_extract_all("marked", F.lit(r"\{([^}]*)\}"), F.lit(1))
    found = rows.select("id", marks.alias("true"), F.explode(proposed_spans(F.regexp_replace("marked", "[{}]", ""))).alias("span"))
    return found.select("id", F.col("span.kind").alias("kind"), F.array_contains("true", F.col("span.text")).cast("int").alias("label"), F.array(*features(F.col("span"))).alias("features"))


def _tree(node: Any, values: Column) -> Column:
    """One regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(F.get(values, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


class SpanJudge:
    """Boosted trees over the features of a proposal, and the score from which a proposal of each kind is accepted."""

    def __init__(self, trees: list[tuple[float, Any]], thresholds: list[float]) -> None:
        self.trees, self.thresholds = trees, thresholds

    def score(self, values: Column) -> Column:
        """The trees' sum for an array of features."""
        return reduce(lambda a, b: a + b, (F.lit(weight) * _tree(root, values) for weight, root in self.trees))


def fitted_judge(labelled: DataFrame, precision: float = PRECISION) -> SpanJudge:
    """Fit the trees, then take for each kind the lowest threshold above which ``precision`` of the held-out proposals are right.

    A kind for which there is none accepts nothing.  One row a kind comes to the driver.
    """
    held_out = F.xxhash64("id") % HELD_OUT == 0
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.2, seed=1, labelCol="label").fit(
        labelled.where(~held_out).select("label", array_to_vector("features").alias("features"))
    )
    judge = SpanJudge([(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)], [])
    scored = labelled.where(held_out).select("kind", "label", judge.score(F.col("features")).alias("score"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    enough = scored.withColumn("right", F.avg("label").over(above)).where(F.col("right") >= precision).groupBy("kind").agg(F.min("score")).collect()
    judge.thresholds = [dict(map(tuple, enough)).get(k, float("inf")) for k in range(len(KINDS))]
    return judge


@cache
def trained_judge(spark: SparkSession) -> SpanJudge:
    """The judge of made-up sentences."""
    return fitted_judge(written(labelled_proposals(spark), "labelled-proposals"))


def accepted_spans(strict: Column, proposed: Column, judge: SpanJudge) -> Column:
    """Proposals above their kind's threshold that overlap no strict span; of those that overlap each other the best, or the first."""
    limit = lambda s: F.get(F.array(*map(F.lit, judge.thresholds)), s["kind"])
    entry = lambda s, score: F.struct(s["start"].alias("start"), score.alias("score"), s["kind"].alias("kind"), s["end"].alias("end"))
    described = F.transform(proposed, lambda s: F.struct(s.alias("span"), F.array(*features(s)).alias("values")))
    good = F.filter(F.transform(described, lambda d: entry(d["span"], judge.score(d["values"]))), lambda s: s["score"] >= limit(s))
    taken = F.transform(strict, lambda s: entry(s, F.lit(float("inf"))))
    state = lambda kept, end: F.struct(kept.alias("kept"), end.alias("end"))

    def step(now: Column, s: Column) -> Column:
        kept, last = now["kept"], F.get(now["kept"], F.size(now["kept"]) - 1)
        free = F.coalesce(last["end"] <= s["start"], F.lit(True))
        others = F.when(free, kept).otherwise(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        return F.when(s["score"] == float("inf"), state(others, F.greatest(now["end"], s["end"]))).when(
            (s["start"] >= now["end"]) & (free | (s["score"] > last["score"])), state(F.array_append(others, s), now["end"])
        ).otherwise(now)

    none = F.array().cast("array<struct<start:bigint,score:double,kind:int,end:bigint>>")
    return F.when(F.size(good) > 0, F.reduce(F.array_sort(F.concat(taken, good)), state(none, F.lit(0).cast("bigint")), step, lambda s: s["kept"])).otherwise(none)


def personal_data(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, and the arrays ``strict`` and ``added`` of spans (start, kind, end).

    ``kind`` is a place in KINDS, and spans stand in order.  Null and empty
    texts have no spans.  Repeated rows give equal results; other columns are
    ignored; an empty table gives no rows.
    """
    judge = judge or trained_judge(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", strict_spans(F.col("text")).alias("strict"), proposed_spans(F.col("text")).alias("proposed"))
    found = found.select("doc_id", "strict", accepted_spans(F.col("strict"), F.col("proposed"), judge).alias("added"))
    plain = lambda spans_: F.array_sort(F.transform(spans_, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("doc_id", plain("strict").alias("strict"), plain("added").alias("added"))


def redacted(text: Column, found: Column) -> Column:
    """The text with its spans, in order, replaced by their kind in brackets; overlapping spans become one."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("bigint").alias("end"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int"))
        parts = F.when(s["start"] >= done["end"], F.concat(done["parts"], F.array(before, F.concat(F.lit("["), F.get(names, s["kind"]), F.lit("]"))))).otherwise(done["parts"])
        return F.struct(parts.alias("parts"), F.greatest(done["end"], s["end"]).alias("end"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["end"] + 1).cast("int"), F.length(text)))
    return F.reduce(found, start, step, rest)


def document_privacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )
