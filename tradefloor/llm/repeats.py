"""Removing byte strings that already occurred earlier in the corpus.

The suffixes of all texts are ordered by radix passes from the most
significant digit, and only as deep as the threshold: suffixes that are still
equal then start with the same repeated window.  Suffixes that are alone in
their group after a pass are dropped.

The first digit is content-defined.  Of the half-window strings inside a
window, the one with the smallest hash is the window's anchor, so equal
windows have equal anchors, and neighbouring windows mostly share one.  A run
of windows with one anchor is ordered as one row:

1. by the anchor's string; an anchor seen once cannot lie in a repeated window;
2. by the whole run; of equal runs, all but the earliest are repeats.

The few runs that share an anchor and differ go through further passes, in
blocks of eight windows and then one by one.  The digit of a block is what all
its windows have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradefloor.functions.lineage import written
from tradefloor.sources.tables import read_table

WINDOW_BYTES = 100
POSITION_BITS = 20
CHUNK = 1 << 18
BLOCK_WINDOWS = (8, 1)
RUNS_AT_ONCE = 100_000
# A run of windows: hash of what its windows share, hash of all its bytes, and the shared part's distance from the start.
# A document is known by its doc_id and a hash of its text, as rows with different texts may share a doc_id.
RUN_COLUMNS = ["digit", "run", "doc_id", "text_id", "start", "windows", "shared_at"]
RUN_SCHEMA = "digit BIGINT, run BIGINT, doc_id BIGINT, text_id BIGINT, start BIGINT, windows INT, shared_at INT"
JUDGED_COLUMNS = ["doc_id", "text_id", "start", "windows", "shared_at", "repeated"]

_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of a 64-bit hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WindowHasher:
    """Hashes of any substring of a chunk from running sums."""

    def __init__(self, window: int):
        self.window = window
        self.anchor_bytes = max(1, window * 3 // 10)
        self.reach = window - self.anchor_bytes + 1
        self.power, self.inverse = _powers(_BASE, CHUNK + window + 1), _powers(_INVERSE, CHUNK + window + 1)

    def chunks(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(first start, running sums) of pieces that together have every window start once."""
        for begin in range(0, len(data) - self.window + 1, CHUNK):
            part = data[begin : begin + CHUNK + self.window - 1]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[part] * self.power[: len(part)], out=sums[1:])
            yield begin, sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.inverse[start])

    def runs(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor hash, run hash, first start, number of windows and the anchor's distance of each run in a chunk."""
        n = len(sums) - 1
        grams = _mix((sums[self.anchor_bytes :] - sums[: n - self.anchor_bytes + 1]) * self.inverse[: n - self.anchor_bytes + 1])
        low = np.uint64((1 << POSITION_BITS) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= self.reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < self.reach:
            least = np.minimum(least[: len(least) - (self.reach - width)], least[self.reach - width :])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(first, append=len(place))
        whole = self.hashes(sums, first, first + windows + self.window - 1) ^ windows.astype(np.uint64)
        return grams[place[first]], whole, first, windows, place[first] - first


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _run_batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of RUN_COLUMNS from arrays of them, with the equal runs of each batch already judged.

    Of equal runs only the earliest goes on to its digit's group.  The others
    are repeats for certain: they get a negative number of windows and a
    digit of their own, so a frequent run doesn't fill one task.  A run that
    is listed twice, because its document is, stays once.
    """

    def batch(held: list[tuple]) -> pa.RecordBatch:
        digit, run, doc, text, start, windows, shared_at = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((start, text, doc, run, digit))
        equal = (digit[order[1:]] == digit[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
        before, again = order[:-1][equal], order[1:][equal]
        listed = (doc[again] == doc[before]) & (text[again] == text[before]) & (start[again] == start[before])
        kept = np.ones(len(order), dtype=bool)
        kept[again[listed]] = False
        again = again[~listed]
        digit[again] = _mix(_mix(_mix(doc[again].astype(np.uint64)) + text[again].astype(np.uint64)) + start[again].astype(np.uint64))
        windows[again] *= -1
        columns = digit.view(np.int64), run.view(np.int64), doc, text, start, windows.astype(np.int32), shared_at.astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], RUN_COLUMNS)

    held: list[tuple] = []
    rows = 0
    for piece in pieces:
        held.append(piece)
        rows += len(piece[0])
        if rows >= RUNS_AT_ONCE:
            yield batch(held)
            held, rows = [], 0
    if held:
        yield batch(held)


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """The runs of windows of every document, one row for each."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher = WindowHasher(window)
        for batch in batches:
            for doc, text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for begin, sums in hasher.chunks(np.frombuffer(_bytes_of(text.as_py()), dtype=np.uint8)):
                    anchor, whole, first, windows, at = hasher.runs(sums)
                    yield anchor, whole, np.full(len(first), doc), np.full(len(first), text_id), begin + first, windows, at

    listed = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text"), "text")
    return listed.mapInArrow(lambda b: _run_batches(pieces(b)), RUN_SCHEMA)


def _judged(runs: DataFrame) -> DataFrame:
    """Runs whose digit occurs again: ``repeated`` ones have an earlier equal run, the others need a deeper look.

    Rows arrive sorted and are read as a stream, so a frequent digit takes no
    memory.  Only the earliest of equal runs can hold the earliest copy of a
    window, so only that one is looked at again.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # digit, run, doc_id, text_id and start of the last row so far
        waiting = None  # the first run of a digit, until a different run shares the digit
        for batch in batches:
            if not batch.num_rows:
                continue
            digit, whole, *columns = (np.asarray(c) for c in batch.columns)
            keys = digit, whole, *columns[:3]
            new = np.concatenate([[before is None or before != tuple(k[0] for k in keys)], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
            if not new.all():  # rows of a document that is listed more than once
                digit, whole, *columns = (c[new] for c in (digit, whole, *columns))
                if not len(digit):
                    continue
            same_digit = np.concatenate([[before is not None and before[0] == digit[0]], digit[1:] == digit[:-1]])
            same_run = same_digit & np.concatenate([[before is not None and before[1] == whole[0]], whole[1:] == whole[:-1]])
            known = columns[3] < 0
            differs = same_digit & ~same_run & ~known
            same_run |= known
            columns[3] = np.abs(columns[3])
            group = np.cumsum(~same_digit)  # 0: the digit of the batch before
            contested = np.zeros(group[-1] + 1, dtype=bool)
            contested[group[differs]] = True
            opens = np.flatnonzero(~same_digit)
            extra = [waiting] if waiting is not None and contested[0] else []
            if contested[group[-1]]:
                waiting = None
            elif len(opens):
                waiting = [c[opens[-1]] for c in columns]
            before = digit[-1], whole[-1], *(c[-1] for c in columns[:3])
            chosen = np.concatenate([np.flatnonzero(same_run), np.flatnonzero(differs), opens[contested[group[opens]]]])
            columns = [np.concatenate([c[chosen], np.array([e[i] for e in extra], dtype=c.dtype)]) for i, c in enumerate(columns)]
            repeated = np.arange(len(columns[0])) < same_run.sum()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, repeated)], JUDGED_COLUMNS)

    dealt = runs.repartition("digit").sortWithinPartitions("digit", "run", "doc_id", "text_id", "start")
    return dealt.mapInArrow(judge, "doc_id BIGINT, text_id BIGINT, start BIGINT, windows INT, shared_at INT, repeated BOOLEAN")


def _with_texts(docs: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a list of what was found in each; always the same join, so that Spark moves the texts once."""
    lists = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_of_text")).agg(F.collect_list(F.struct(*columns)).alias("_found"))
    same = (F.col("doc_id") == F.col("_id")) & (F.col("_text_id") == F.col("_of_text"))
    return docs.withColumn("_text_id", F.xxhash64("text")).join(lists, same, "left").drop("_id", "_of_text")


def _blocks(docs: DataFrame, contested: DataFrame, window: int, size: int) -> DataFrame:
    """The contested runs cut into runs of at most ``size`` windows, at fixed distances from what they share."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher = WindowHasher(window)
        for batch in batches:
            for doc, text_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "_text_id", "text", "_found"))):
                if not found.is_valid:
                    continue
                start, windows, shared_at = (found.values.field(i).to_numpy().astype(np.int64) for i in range(3))
                for begin, sums in hasher.chunks(np.frombuffer(_bytes_of(text.as_py()), dtype=np.uint8)):
                    of = np.flatnonzero((start >= begin) & (start < begin + CHUNK))
                    if not of.size:
                        continue
                    count = windows[of]
                    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    at = np.repeat(start[of] - begin, count) + step
                    distance = np.repeat(shared_at[of], count) - step
                    opens = np.flatnonzero((step == 0) | (np.diff(distance // size, prepend=-1) != 0))
                    number = np.diff(opens, append=len(at))
                    first, distance = at[opens], distance[opens]
                    shared = first + distance % size  # where the last window of a whole block starts
                    end = shared + (window - size + 1 if size > 1 else window // 2)
                    digit = hasher.hashes(sums, shared, end)
                    whole = hasher.hashes(sums, first, first + number + window - 1) ^ number.astype(np.uint64)
                    yield digit, whole, np.full(len(first), doc.as_py()), np.full(len(first), text_id.as_py()), first + begin, number, distance

    return _with_texts(docs, contested, ["start", "windows", "shared_at"]).mapInArrow(lambda b: _run_batches(pieces(b)), RUN_SCHEMA)


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, text_id, start, windows) of the runs of windows that also start earlier."""
    judged = written(_judged(_runs(docs, window)), "judged-runs")
    spans = judged.where("repeated")
    for size in BLOCK_WINDOWS:
        judged = _judged(_blocks(docs, judged.where("NOT repeated"), window, size))
        spans = spans.unionByName(judged.where("repeated"))
    return spans.select("doc_id", "text_id", "start", "windows")


def removed_ranges(found: pa.Scalar, window: int) -> list[tuple[int, int]]:
    """Disjoint (start, end) ranges in order, touching ones joined, of a list of (start, windows)."""
    if not found.is_valid or not len(found.values):
        return []
    start, windows = (found.values.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + windows + window - 1)[order])
    opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    closes = np.append(opens[1:] - 1, len(start) - 1)
    return list(zip(start[opens].tolist(), end[closes].tolist()))


def map_repeats(
    docs: DataFrame, convert: Callable[[str | None, list[tuple[int, int]]], tuple], schema: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Apply ``convert`` (text, ranges of repeated bytes) to every row of ``docs``; its values become the columns ``schema``.

    A range is covered by strings of ``window`` bytes that also start earlier:
    in a smaller doc_id, or before it in the same document.  Matches never
    cross documents.  Null and short texts have no ranges.  All columns of
    ``docs`` but those of ``schema`` stay.  Rows with a null doc_id are kept
    and never compared.  Rows with the same doc_id and text count as one
    document and get the same ranges; different texts under one doc_id are
    documents of their own, in the order of their hashes.  An empty table gives
    no rows.
    """
    new_fields = docs.sparkSession.createDataFrame([], schema).schema
    new_names = new_fields.names
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")})
    others = [c for c in docs.columns if c not in new_names]
    result = docs.select(*others).schema
    # Further columns travel under other names, so none can clash with a step's own.
    names = {c: c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns)}
    docs = docs.toDF(*names.values())
    joined = _with_texts(docs, repeated_spans(docs, window), ["start", "windows"])
    for field in new_fields:
        result = result.add(field)
    types = [f.type for f in to_arrow_schema(new_fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [convert(t.as_py(), removed_ranges(f, window)) for t, f in zip(batch.column("text"), batch.column("_found"))]
            new = zip(*rows) if rows else [()] * len(new_names)
            yield pa.RecordBatch.from_arrays([*(batch.column(names[c]) for c in others), *(pa.array(v, t) for v, t in zip(new, types))], [*others, *new_names])

    return joined.mapInArrow(run, result)


def _digest(text: str | None, ranges: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    data = _bytes_of(text)
    return len(data), sum(b - a for a, b in ranges), len(ranges), hashlib.sha256(_kept(data, ranges)).hexdigest()


def _kept(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in ranges)]
    starts = [*(a for a, _ in ranges), len(data)]
    return b"".join(data[a:b] for a, b in zip(ends, starts))


def _trimmed(text: str | None, ranges: list[tuple[int, int]]) -> tuple[str | None, int | None]:
    if not ranges:
        return text, None if text is None else len(text)
    data = _bytes_of(text)
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80  # not the first byte of a character
    whole = []
    for start, end in ranges:
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        if start < end:
            whole.append((start, end))
    text = _kept(data, whole).decode("utf-8", "surrogatepass")
    return text, len(text)


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with repeated bytes cut out of text, and n_chars set to what remains.

    Characters that a range only covers in part are kept, so texts stay valid.
    Documents stay even if no text is left.
    """
    return map_repeats(docs, _trimmed, "text STRING, n_chars BIGINT", window).select(*docs.columns)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what remains."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    result = map_repeats(docs, _digest, "n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING")
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
