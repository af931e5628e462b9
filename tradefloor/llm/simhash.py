"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints that differ in few bits are found through a covering code.  The
64 bits are cut into two halves; of two fingerprints within the threshold, one
half differs in at most half as many bits.  The anchors of a half are the
words of a Hamming code (31 bits, covering radius 1) with one bit added, so
every value lies within one bit of an anchor.  A fingerprint is copied to all
anchors within the covering radius plus half of what its half may differ in:
both partners are copied, so the two shares add up to the whole difference and
they meet at an anchor near their midpoint.  Only fingerprints at the same
anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.llm.components import connected_components
from tradefloor.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
HASHES_AT_ONCE = 65_536
CODE_BITS = 31


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lowered.  A bit
    is 1 if more than half of the shingles' XXH64 values have it set; repeated
    shingles count each time.  A text shorter than a shingle counts as one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[len(starts) - n :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, HASHES_AT_ONCE):
        hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[k : min(n, k + HASHES_AT_ONCE)], ends[k:])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed BIGINT) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id BIGINT, fingerprint BIGINT")


def _masks(reach: int) -> list[np.ndarray]:
    """For each syndrome of the code, the changes that lead to an anchor in at most ``reach`` bits."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), size):
            syndrome, mask = 0, 0
            for p in places:
                syndrome ^= p
                mask |= 1 << (p - 1)
            found[syndrome].append(mask)
            if size < reach:
                found[syndrome].append(mask | 1 << CODE_BITS)
    return [np.array(m, dtype=np.uint64) for m in found]


def _anchors(values: np.ndarray, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``values`` (32-bit halves) and the anchors they are copied to."""
    syndrome = np.zeros(len(values), dtype=np.int64)
    for p in range(1, CODE_BITS + 1):
        syndrome ^= p * ((values >> np.uint64(p - 1)) & np.uint64(1)).astype(np.int64)
    rows, anchors = [], []
    for s, mask in enumerate(masks):
        of = np.flatnonzero(syndrome == s)
        rows.append(np.repeat(of, len(mask)))
        anchors.append((values[of, None] ^ mask).ravel())
    return np.concatenate(rows), np.concatenate(anchors)


def _near_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links (as positions) that connect what lies within ``max_bits``: fewer than there are values."""
    left = np.arange(len(values))
    while left.size > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            hit, left = left[near], left[~near]
            reached.extend(hit.tolist())
            yield from ((at, int(x)) for x in hit)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (node, fingerprint: distinct) within ``max_bits``.

    Each anchor emits at most one link fewer than it has fingerprints, never
    all pairs.  Rows reach an anchor sorted and are read as a stream, so only
    one anchor's fingerprints are in memory, 16 bytes each.
    """
    masks = _masks(1 + (max_bits // 2 + 1) // 2)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                node, value = (np.asarray(part.column(i)) for i in (0, 1))
                for half in (0, 1):
                    rows, anchor = _anchors((value.view(np.uint64) >> np.uint64(32 * half)) & np.uint64(2**32 - 1), masks)
                    anchor = (anchor | np.uint64(half << 32)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(node[rows]), pa.array(value[rows])], ["anchor", "node", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 3
        held: list[list[np.ndarray]] = []

        def links(anchor: np.ndarray, node: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            value = value.view(np.uint64)
            edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
            first, size = edges[:-1], np.diff(edges)
            pairs = first[size == 2]
            pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_bits]
            a, b = [node[pairs]], [node[pairs + 1]]
            for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
                if found := list(_near_links(value[at : at + n], max_bits)):
                    x, y = np.array(found).T
                    a.append(node[at + x])
                    b.append(node[at + y])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if not len(columns[0]):
                continue
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last == 0 and held and held[0][0][0] == columns[0][0]:
                held.append(columns)  # one anchor goes on over many batches
                continue
            held.append([c[:last] for c in columns])
            kept = [np.concatenate(c) for c in zip(*held)]
            yield links(*kept)
            held = [[c[last:].copy() for c in columns]]
        if held:
            yield links(*[np.concatenate(c) for c in zip(*held)])

    copies = prints.select("node", "fingerprint").mapInArrow(spread, "anchor BIGINT, node BIGINT, fingerprint BIGINT")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (BIGINT), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that links reach.  Texts
    without words (null or empty too) have fingerprint 0 and are linked like
    any other.  Rows with a null doc_id get a fingerprint; they join the
    component of an equal fingerprint, or get a null one.  Other columns are
    ignored, and an empty table gives no rows.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    components = connected_components(near_links(distinct, max_bits))
    of_print = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near copies."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
