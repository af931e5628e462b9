"""Running sums per key over sorted rows, also where one key's rows fill many partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradefloor.functions.lineage import materialize

PART = "_part"


def in_order(rows: DataFrame, key: str, order: list[str | Column], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``rows``, sorted by ``key`` (BIGINT, not null) and ``order`` over all partitions.

    The sorted rows are written to the shared folder; a column tells their partition.
    """
    return materialize(rows.orderBy(key, *order).select(*keep, F.spark_partition_id().alias(PART)))


def running_sums(rows: DataFrame, key: str, sums: dict[str, str], add: np.ufunc = np.add) -> DataFrame:
    """Rows of ``in_order`` with new columns: the sum of another column over the rows of the same key so far.

    ``sums`` maps new names to BIGINT columns without nulls.  ``add`` may also
    be ``np.bitwise_xor``.  Each partition is read twice: for the sums of its
    last key, one row a partition, and then to add what earlier partitions hold
    of its first.
    """
    subtract = np.subtract if add is np.add else add
    columns = list(sums.values())

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(key).to_numpy(), np.stack([batch.column(c).to_numpy() for c in columns])

    def last_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = last = None
        total = np.zeros(len(columns), np.int64)
        for batch in batches:
            if batch.num_rows:
                keys, values = read(batch)
                part, first = batch.column(PART)[0].as_py(), keys[0] if first is None else first
                of_last = add.reduce(values[:, np.searchsorted(keys, keys[-1]) :], axis=1)
                total = add(of_last, total) if keys[-1] == last else of_last
                last = keys[-1]
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [last], "total": [total.tolist()]})

    before: dict[int, tuple[int | None, np.ndarray]] = {}
    last, total = None, np.zeros(len(columns), np.int64)
    ends = rows.select(PART, key, *dict.fromkeys(columns)).mapInArrow(last_key, "part BIGINT, first BIGINT, last BIGINT, total ARRAY<BIGINT>")
    for end in sorted(ends.collect(), key=lambda r: r["part"]):
        before[end["part"]] = (last, total)
        here = np.array(end["total"], np.int64)
        total = add(here, total) if end["first"] == end["last"] == last else here
        last = end["last"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                last, total = state or before[batch.column(PART)[0].as_py()]
                keys, values = read(batch)
                found = add.accumulate(values, axis=1)
                start = np.searchsorted(keys, keys)
                continued = add(found, np.where(keys == last, total[:, None], 0))
                found = np.where(start > 0, subtract(found, found[:, start - 1]), continued)
                state = keys[-1], found[:, -1]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *sums])

    return rows.mapInArrow(extend, StructType([*rows.schema, *(StructField(name, LongType()) for name in sums)]))
