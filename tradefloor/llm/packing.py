"""Packing tokenised documents into training sequences of a fixed length.

Each document is placed online by the sum-of-squares rule: of all fill levels
that can take it, the one that leaves the smallest sum of squared counts of
partly filled sequences.  The counts are kept in one array over the levels.
Every Spark task packs the documents of its own partition, so no text is
shuffled; what is left partly filled at its end is topped up by cutting the
emptiest sequences, and the last tokens go into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.llm.tokens import SINGLE_SPACE_PATTERN, SPLIT_PATTERN, ranks_of_tokenizer_json, vocabulary_path
from tradefloor.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
OUTPUT_ROWS = 2000
PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


class SequencePacker:
    """Places token arrays into sequences; yields (doc, start, ids, doc_tokens, sequence, offset) once they are final."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def _close(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequences, offset
            offset += len(ids)
        self.sequences += 1

    def _level_for(self, size: int) -> int:
        """The fill level (0: a new sequence) whose choice keeps the sum of squares lowest; the fullest of equals."""
        room = self.capacity - size
        levels = self.counts[: room + 1]
        change = 2 * (self.counts[size:] - levels)
        change[0] -= 1  # a new sequence takes none away from another level
        change[room] -= 1  # a full one leaves the partly filled
        usable = np.flatnonzero(levels)
        if not usable.size:
            return 0
        best = usable[::-1][np.argmin(change[usable][::-1])]
        return int(best) if change[best] <= change[0] else 0

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._close([(doc, start, ids[start : start + self.capacity], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        level = self._level_for(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append((doc, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.capacity:
            yield from self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Top up the fullest sequences with cuts of the emptiest ones; split the rest into powers of two."""
        left = [(level, pieces) for level, group in enumerate(self.open) for pieces in group]
        donors = [piece for _, pieces in left for piece in reversed(pieces)]
        donors.reverse()  # fullest first; taken from the end, the emptiest
        sizes = [len(pieces) for _, pieces in reversed(left)]
        taken = 0
        while taken < len(donors):
            level = 0
            pieces = []
            for _ in range(sizes.pop(0) if sizes else 1):
                if taken < len(donors):
                    pieces.append(donors[taken])
                    level += len(donors[taken][2])
                    taken += 1
            while level < self.capacity and taken < len(donors):
                doc, start, ids, total = donors.pop()
                cut = min(self.capacity - level, len(ids))
                pieces.append((doc, start, ids[:cut], total))
                level += cut
                if cut < len(ids):
                    donors.append((doc, start + cut, ids[cut:], total))
            if level == self.capacity:
                yield from self._close(pieces)
            else:
                yield from self._powers_of_two(pieces, level)

    def _powers_of_two(self, pieces: list[tuple], level: int) -> Iterator[tuple]:
        pieces = pieces[::-1]
        while level:
            room = 1 << (level.bit_length() - 1)
            level -= room
            chosen = []
            while room:
                doc, start, ids, total = pieces.pop()
                cut = min(room, len(ids))
                chosen.append((doc, start, ids[:cut], total))
                room -= cut
                if cut < len(ids):
                    pieces.append((doc, start + cut, ids[cut:], total))
            yield from self._close(chosen)


def _piece_batches(pieces: Iterable[tuple], first_sequence: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for doc, start, ids, total, sequence, offset in pieces:
        rows.append((doc, start, ids.tobytes(), total, first_sequence + sequence, offset))
        if len(rows) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: bytes,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of at most ``capacity``.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence.  Each document ends with ``end_id``; a null or
    empty text is that id alone.  Repeated rows and rows with a null doc_id
    are packed like any other.  Other columns are ignored; an empty table
    gives no rows.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
         ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = ranks_of_tokenizer_json(tokenizer_json)
        general, single = (
            tiktoken.Encoding("bpe", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for p in (SPLIT_PATTERN, SINGLE_SPACE_PATTERN)
        )
        double_space = re.compile(r"\s\s").search
        packer = SequencePacker(capacity)

        def placed() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1)):
                    text = text.as_py() or ""
                    ids = (general if double_space(text) else single)(text)
                    ids.append(end_id)
                    yield from packer.add(doc.as_py(), np.array(ids, dtype="<u4"))
            yield from packer.finish()

        yield from _piece_batches(placed(), TaskContext.get().partitionId() << 33, schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    with open(vocabulary_path("byte_bpe_50k.json"), "rb") as file:
        pieces = pack_documents(read_table(spark, sf_dir, "documents"), file.read())
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
