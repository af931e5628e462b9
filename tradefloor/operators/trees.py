"""Decision trees for all symbols at once, grown level by level.

A level is one aggregation: tasks sum targets and weights over their rows per
tree, open node, input and bin, the sums meet per tree, and each open node
takes its best split or becomes a leaf.  Trees are kept as a table, one row
each, with an array entry per node.  Arrays pass between Spark and Python as
their bytes, because lists are converted value by value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from tradefloor.functions.lineage import written

BINS = 32  # value ranges per input, with about equally many training rows each
BLOCK_YEARS = 16  # rows of one array: at most this many years of trading dates
TREES_TOGETHER = 25  # trees of a forest that share one copy of the rows
DEEPEST = 30
LEVELS_TOGETHER = 4  # levels between two written states of a forest
OPEN, LEAF = -1, -2  # in place of a node's input
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7]))  # chances of at most 0, 1, 2... copies in a resampled set


@dataclass(frozen=True)
class Growth:
    """How trees grow: a node splits if it has at least ``min_weight`` resampled rows and that gains ``min_gain``."""

    depth: int = DEEPEST
    min_weight: float = 8.0
    min_gain: float = 1e-9
    tried: int | None = None  # inputs drawn for each node; None: about the root of their number
    seed: int = 42


# Arrays of rows and of trees' nodes, as stored
ARRAYS = {"day": np.int32, "bins": np.int8, "label": np.float64, "train": np.float64, "seed": np.int64,
          "input": np.int32, "cut": np.int32, "child": np.int32, "value": np.float64, "gain": np.float64}
NODE = ("input", "cut", "child", "value", "gain")


def _unpacked(row: dict) -> dict:
    return {name: np.frombuffer(value, ARRAYS[name]) if name in ARRAYS else value for name, value in row.items()}


def row_blocks(rows: DataFrame, keys: list[str], inputs: int, copies: int = 1) -> DataFrame:
    """``rows`` (keys, date, part, x, label) packed into arrays, with inputs as bins that follow the training rows' quantiles.

    Each of ``copies`` serves other trees, so that one symbol's trees spread over tasks.
    """
    shares = F.array(*(F.lit(i / BINS) for i in range(1, BINS)))
    edges = rows.where("part = 'train'").groupBy(*keys).agg(F.array(*(F.percentile(F.col("x")[i], shares) for i in range(inputs))).alias("_edges"))
    bins = F.zip_with("x", "_edges", lambda value, cuts: F.size(F.filter(cuts, lambda cut: value > cut)))
    row = F.struct(F.unix_date("date").alias("day"), bins.alias("bins"), F.coalesce(F.col("label"), F.lit(0)).cast("double").alias("label"),
                   (F.col("part") == "train").cast("double").alias("train"), F.xxhash64(*keys, "date").alias("seed"))
    block = F.floor(F.year("date") / BLOCK_YEARS)
    packed = rows.join(edges, keys).groupBy(*keys, block.alias("block")).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    columns = [F.col(f"_rows.{name}").alias(name) for name in ("day", "label", "train", "seed")]
    packed = packed.select(*keys, "block", *columns, F.flatten("_rows.bins").cast("array<tinyint>").alias("bins"))
    stored = StructType([StructField(f.name, BinaryType()) if f.name in ARRAYS else f for f in packed.schema])

    def as_bytes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{c: [np.asarray(v, ARRAYS[c]).tobytes() for v in frame[c]] for c in frame if c in ARRAYS})

    packed = packed.mapInPandas(as_bytes, stored)
    return written(packed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))), "tree-rows")


def _node_of(tree: dict, bins: np.ndarray) -> np.ndarray:
    """Each row's lowest node in the tree."""
    node, rows = np.zeros(len(bins), int), np.arange(len(bins))
    while (inner := tree["input"][node] >= 0).any():
        below = tree["child"][node] + (bins[rows, tree["input"][node]] > tree["cut"][node])
        node = np.where(inner, below, node)
    return node


def _uniform(seeds: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """A number from 0 to 1 per row and tree that every task computes alike."""
    mixed = seeds.astype(np.uint64) ^ np.random.default_rng([seed, tree]).integers(2**63, dtype=np.uint64)
    for _ in range(2):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)) / 2.0**53


def _targets(row: dict, how: Growth) -> tuple[np.ndarray, np.ndarray]:
    """Each row's label times its weight, and its weight: how often the tree's resampled set holds it."""
    weight = row["train"] * np.searchsorted(POISSON, _uniform(row["seed"], row["tree"], how.seed))
    return weight * row["label"], weight


def _split(group: pd.DataFrame, inputs: int, how: Growth) -> dict[str, np.ndarray]:
    """The tree with its open nodes split where that gains enough."""
    tree = {name: np.frombuffer(group[name].iloc[0], ARRAYS[name]).copy() for name in NODE}
    cells, place = np.unique(np.frombuffer(b"".join(group["cells"]), np.int64), return_inverse=True)
    target, weight = (np.bincount(place, np.frombuffer(b"".join(group[name])), len(cells)) for name in ("targets", "weights"))
    pair, start = np.unique(cells // BINS, return_index=True)  # a node with one of its inputs
    size = np.diff(np.r_[start, len(cells)])

    def sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running = np.cumsum(values)
        before = np.r_[0.0, running][start]
        return running - np.repeat(before, size), np.repeat(np.r_[0.0, running][start + size] - before, size)

    (low, all_targets), (low_weight, all_weights) = sums(target), sums(weight)
    worth = lambda t, w: t * t / np.maximum(w, 1e-12)
    gain = worth(low, low_weight) + worth(all_targets - low, all_weights - low_weight) - worth(all_targets, all_weights)
    last = np.zeros(len(cells), bool)
    last[start + size - 1] = True
    gain[last | (all_weights < how.min_weight)] = -1
    node = cells // (BINS * inputs)
    best = np.lexsort((cells, -gain, node))
    best = best[np.unique(node[best], return_index=True)[1]]
    value = lambda t, w: t / np.maximum(w, 1e-12)
    if len(tree["input"]) == 1 and len(best):
        tree["value"] = value(all_targets[best], all_weights[best])
    best = best[gain[best] > how.min_gain]
    tree["input"][tree["input"] == OPEN] = LEAF
    split = node[best]
    tree["input"][split], tree["cut"][split], tree["gain"][split] = cells[best] // BINS % inputs, cells[best] % BINS, gain[best]
    tree["child"][split] = len(tree["input"]) + 2 * np.arange(len(best))
    below = np.c_[value(low[best], low_weight[best]), value((all_targets - low)[best], (all_weights - low_weight)[best])].ravel()
    new = {"input": np.full(len(below), OPEN), "cut": np.zeros(len(below), int), "child": np.zeros(len(below), int), "value": below, "gain": np.zeros(len(below))}
    return {name: np.r_[tree[name], new[name]] for name in tree}


def next_level(blocks: DataFrame, trees: DataFrame, keys: list[str], inputs: int, how: Growth) -> DataFrame:
    """``trees`` with one more level."""
    columns = trees.columns
    names = [*keys, *(f.name for f in trees.schema if f.name not in (*keys, "copy"))]
    found = [StructField(c, BinaryType()) for c in ("cells", "targets", "weights")]
    schema = StructType([*(trees.schema[c] for c in (*names, "copy")), *found])

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums = []
            for row in map(_unpacked, frame.to_dict("records")):
                bins = row["bins"].reshape(-1, inputs)
                node, (target, weight) = _node_of(row, bins), _targets(row, how)
                used = (row["input"][node] == OPEN) & (weight > 0)
                drawn = np.random.default_rng([how.seed, row["tree"], len(row["input"])]).random((len(row["input"]), inputs))
                tried = np.argsort(drawn, axis=1)[node[used], : how.tried]
                cells = (node[used, None] * inputs + tried) * BINS + np.take_along_axis(bins[used], tried, axis=1)
                cells, place = np.unique(cells, return_inverse=True)
                total = lambda values: np.bincount(place.ravel(), np.repeat(values[used], tried.shape[1]), len(cells))
                sums.append((cells.astype(np.int64).tobytes(), total(target).astype(float).tobytes(), total(weight).astype(float).tobytes()))
            yield frame[[*names, "copy"]].assign(**{f.name: [s[i] for s in sums] for i, f in enumerate(found)})

    def split(group: pd.DataFrame) -> pd.DataFrame:
        tree = _split(group, inputs, how)
        stored = {name: [values.astype(ARRAYS[name]).tobytes()] for name, values in tree.items()}
        return group[[*keys, "tree", "copy"]].head(1).assign(open=int((tree["input"] == OPEN).sum()), **stored)[columns]

    tasks = _tasks(blocks)  # the tables are small for the work they bring, so their size can't decide the number of tasks
    sums = blocks.drop("day").join(trees.repartition(tasks, *keys, "copy"), [*keys, "copy"]).mapInPandas(partial, schema)
    return sums.repartition(tasks, *keys, "tree").groupBy(*keys, "tree").applyInPandas(split, trees.schema)


def _tasks(blocks: DataFrame) -> int:
    return blocks.sparkSession.sparkContext.defaultParallelism


def _stumps(blocks: DataFrame, keys: list[str], trees: int) -> DataFrame:
    """Trees of one open node for every key."""
    started = blocks.select(*keys).distinct().withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("copy", F.floor(F.col("tree") / TREES_TOGETHER).cast("int"))
    root = {"input": OPEN, "cut": 0, "child": 0, "value": 0.0, "gain": 0.0}
    return started.withColumns({"open": F.lit(1), **{c: F.lit(bytearray(np.array([v], ARRAYS[c]).tobytes())) for c, v in root.items()}})


def fit_forest(rows: DataFrame, keys: list[str], inputs: int, trees: int = 300, how: Growth = Growth()) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``rows`` and the trees grown on resampled training rows, each node trying about the root of the number of inputs."""
    how = replace(how, tried=how.tried or max(1, int(inputs**0.5)))
    blocks = row_blocks(rows, keys, inputs, -(-trees // TREES_TOGETHER))
    grown = _stumps(blocks, keys, trees)
    for level in range(1, how.depth + 1):
        grown = next_level(blocks, grown, keys, inputs, how)
        if level % LEVELS_TOGETHER and level < how.depth:
            continue
        grown = written(grown, "trees")
        if grown.where("open > 0").isEmpty():
            break
    return blocks, grown


def tree_values(blocks: DataFrame, trees: DataFrame, keys: list[str], inputs: int) -> DataFrame:
    """(keys, date, value): the mean over trees of the leaf that each row falls into."""
    schema = StructType([*(blocks.schema[c] for c in (*keys, "block")), StructField("day", ArrayType(IntegerType())), StructField("values", ArrayType(DoubleType())), StructField("trees", LongType())])

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for key, group in frame.groupby([*keys, "block"], sort=False):
                values = sum(row["value"][_node_of(row, row["bins"].reshape(-1, inputs))] for row in map(_unpacked, group.to_dict("records")))
                found.append((*key, np.frombuffer(group["day"].iloc[0], np.int32), values, len(group)))
            yield pd.DataFrame(found, columns=schema.names)

    summed = blocks.select(*keys, "copy", "block", "day", "bins").join(trees.repartition(_tasks(blocks), *keys, "copy"), [*keys, "copy"]).mapInPandas(partial, schema)
    each = summed.select(*keys, "trees", F.explode(F.arrays_zip("day", "values")).alias("row"))
    return each.groupBy(*keys, F.date_from_unix_date("row.day").alias("date")).agg((F.sum("row.values") / F.sum("trees")).alias("value"))


def forest_model(rows: DataFrame, keys: list[str], inputs: int, trees: int = 300, how: Growth = Growth()) -> DataFrame:
    """``rows`` (keys, date, part, x, label) with the chance of an up day, ``prob_up``, learnt from those of part 'train'."""
    blocks, grown = fit_forest(rows, keys, inputs, trees, how)
    return rows.drop("x").join(tree_values(blocks, grown, keys, inputs).withColumnRenamed("value", "prob_up"), [*keys, "date"])


def input_gains(trees: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """(keys, feature, importance): each input's share of the gains of all splits."""
    schema = StructType([*(trees.schema[k] for k in keys), StructField("gains", ArrayType(DoubleType()))])

    def of_trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes = map(_unpacked, frame[["input", "gain"]].to_dict("records"))
            yield frame[keys].assign(gains=[np.bincount(np.maximum(n["input"], 0), n["gain"], len(names)) for n in nodes])

    each = trees.mapInPandas(of_trees, schema).select(*keys, F.posexplode("gains").alias("input", "gain"))
    gains = each.groupBy(*keys, "input").agg(F.sum("gain").alias("gain"))
    totals = gains.groupBy(*keys).agg(F.sum("gain").alias("total")).where("total > 0")
    named = F.array(*(F.lit(name) for name in names))[F.col("input")]
    return gains.join(totals, keys).select(*keys, named.alias("feature"), (F.col("gain") / F.col("total")).alias("importance"))
