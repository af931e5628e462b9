"""The trie of conversations that begin alike, for serving shared beginnings from a cache.

Each distinct sequence of first turns is a node.  What its subtree holds comes
from an Euler tour: every node has an arc that enters it and one that leaves
it, each arc knows the next, and list ranking sums the arcs' weights from each
arc to the tour's end.  A subtree's total is the difference between its two arcs.
Texts are hashed before anything is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.llm.running import PART, in_order, running_sums

BLOCK_ARCS = 1 << 20
END = -1
WEIGHTS = ["steps", "leaves", "saved"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the end of its conversation's first ``depth`` turns, known by two 64-bit hashes.

    Each turn's hashes depend on role, text and place; those of a sequence are
    theirs combined by XOR, so they can be put together from pieces.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("turn"),
        F.xxhash64(role, text).alias("hash1"), F.xxhash64(F.lit(1), text, role).alias("hash2"),
        F.octet_length(text).cast("bigint").alias("n_bytes"), F.lit(1).cast("bigint").alias("one"),
    )
    ordered = in_order(hashed, "conv_id", [F.asc_nulls_first("turn"), "hash1", "hash2"], ["conv_id", "hash1", "hash2", "n_bytes", "one"])
    placed = running_sums(ordered, "conv_id", {"depth": "one"})
    placed = placed.withColumns({h: F.xxhash64(h, "depth") for h in ("hash1", "hash2")})
    return running_sums(placed, "conv_id", {"prefix1": "hash1", "prefix2": "hash2"}, np.bitwise_xor).drop("one", PART)


def tour_totals(arcs: DataFrame, block: int = BLOCK_ARCS) -> DataFrame:
    """For each arc the sums of WEIGHTS from it to the end of the list that ``next`` forms: (arc, WEIGHTS).

    ``arcs`` holds (arc, next, WEIGHTS), all BIGINT and numbered from 0 without
    gaps; the last arc's next is END.  Blocks of neighbouring arcs first follow
    their own links, which leaves a list of the arcs where the tour enters a
    block.  If that fits one block it is followed there, else by pointer
    doubling: every round each arc takes over the sums and the link of its next.
    """

    def follow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("arc", ignore_index=True)
        arc, ahead = group["arc"].to_numpy(), group["next"].to_numpy(copy=True)
        sums = group[WEIGHTS].to_numpy(copy=True)
        while True:
            at = np.searchsorted(arc, ahead).clip(max=len(arc) - 1)
            inside = np.flatnonzero(arc[at] == ahead)
            if not len(inside):
                return pd.DataFrame({"arc": arc, "next": ahead} | dict(zip(WEIGHTS, sums.T)))
            at = at[inside]
            sums[inside], ahead[inside] = sums[inside] + sums[at], ahead[at]

    def followed(rows: DataFrame, group: Column) -> DataFrame:
        return rows.groupBy(group.alias("_block")).applyInPandas(follow, rows.schema)

    arcs = written(followed(arcs.select("arc", "next", *WEIGHTS), F.expr(f"arc DIV {block}")), "tour")
    entered = arcs.where(f"next <> {END}").select(F.col("next").alias("arc")).distinct()
    entries = written(arcs.join(entered, "arc"), "tour-entries")
    if entries.count() <= block:
        entries = followed(entries, F.lit("all"))
    else:
        while not entries.where(f"next <> {END}").isEmpty():
            entries = written(_joined(entries, entries), "tour-entries")
    return _joined(arcs, entries).select("arc", *WEIGHTS)


def _joined(arcs: DataFrame, ahead: DataFrame) -> DataFrame:
    """Arcs with the sums of the arc that they lead to added, leading to where that one leads."""
    ahead = ahead.select(F.col("arc").alias("next"), F.col("next").alias("_next"), *(F.col(w).alias(f"_{w}") for w in WEIGHTS))
    sums = [(F.col(w) + F.coalesce(f"_{w}", F.lit(0))).alias(w) for w in WEIGHTS]
    return arcs.join(ahead, "next", "left").select("arc", F.coalesce("_next", F.lit(END)).cast("bigint").alias("next"), *sums)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_ARCS) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text), as two tables.

    Nodes: conv_id (smallest member) and depth, which together name the node,
    parent_conv_id, n_convs, n_children, n_leaves and saved_bytes of the
    subtree, and tour_position, which counts from 0 and lists a node before
    its children and siblings by conv_id.  The root, of depth 0, has no text.
    A node saves its last text's bytes once for every member but the first.

    Ends: for each conversation (member_id) the node of all its turns.

    Turns are ordered by ``turn``, null first, ties by a hash of role and text;
    repeated rows are turns of their own.  A null role or text counts as empty.
    Turns without conv_id are left out.  ``conversations`` (conv_id) may name
    conversations without turns, which end at the root.  Without any
    conversation there are no rows.  Other columns are ignored.
    """
    prefixes = written(turn_prefixes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("depth", "prefix1", "prefix2"), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        none = F.lit(0).cast("bigint")
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select("conv_id", *(none.alias(c) for c in ("depth", "prefix1", "prefix2"))))
    ends = written(ends, "ends")

    members = prefixes.groupBy("depth", "prefix1", "prefix2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.min(F.struct("hash1", "hash2")).alias("last"),
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = written(members.unionByName(root.withColumns({c: F.lit(0).cast("bigint") for c in ("depth", "prefix1", "prefix2", "n_bytes")}), True), "nodes")
    numbered = written(_with_parents(nodes), "numbered-nodes")

    children = numbered.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    children = children.agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
    children = written(children, "children")
    eldest = children.select(F.col("first").alias("node"), F.lit(True).alias("eldest"))
    family = numbered.join(children, ["conv_id", "depth"], "left").join(eldest, "node", "left")
    family = written(family.fillna(0, "n_children").fillna(False, "eldest"), "families")
    totals = tour_totals(_tour(family), block)
    # From a node's entering arc to its leaving one lies its subtree.
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtree = totals.groupBy(F.expr("arc DIV 2").alias("node")).agg(
        F.max("steps").alias("steps"), F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_bytes")
    )
    found = family.join(subtree, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        (F.lit(numbered.count()) - F.col("steps")).alias("tour_position"),
    )
    names = nodes.select("depth", "prefix1", "prefix2", F.col("conv_id").alias("node_conv_id"))
    ends = ends.withColumnRenamed("conv_id", "member_id").join(names, ["depth", "prefix1", "prefix2"])
    return found, ends.select("member_id", F.col("node_conv_id").alias("conv_id"), "depth")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's conv_id and a number from 0; children of one node are numbered in a row."""
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("prefix1").alias("above1"), F.col("prefix2").alias("above2"), F.col("conv_id").alias("parent_conv_id")
    )
    above = {f"above{i}": F.col(f"prefix{i}").bitwiseXOR(F.col(f"last.hash{i}")) for i in (1, 2)}  # without the last turn
    linked = nodes.withColumns(above).join(parents, ["depth", "above1", "above2"], "left")
    ordered = in_order(
        linked.withColumns({"all": F.lit(0).cast("bigint"), "one": F.lit(1).cast("bigint")}), "all",
        [F.asc_nulls_first("parent_conv_id"), "depth", "conv_id"], ["all", "one", "conv_id", "depth", "parent_conv_id", "n_convs", "n_bytes"],
    )
    return running_sums(ordered, "all", {"node": "one"}).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_bytes", (F.col("node") - 1).alias("node"))


def _tour(family: DataFrame) -> DataFrame:
    """The arcs of the tour: 2 * node enters a node, 2 * node + 1 leaves it."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    weights = [F.lit(1), F.col("first").isNull(), (F.col("n_convs") - 1) * F.col("n_bytes")]

    def arc(at: Column, to: Column, values: list[Column]) -> Column:
        return F.struct(at.alias("arc"), to.cast("bigint").alias("next"), *(v.cast("bigint").alias(w) for v, w in zip(values, WEIGHTS)))

    nothing = [F.lit(0)] * len(WEIGHTS)
    arcs = F.array(
        arc(enter, F.coalesce(F.col("first") * 2, leave), weights),
        F.when(F.col("last").isNotNull(), arc(F.col("last") * 2 + 1, leave, nothing)),
        F.when(~F.col("eldest") & (F.col("depth") > 0), arc(enter - 1, enter, nothing)),
        F.when(F.col("depth") == 0, arc(leave, F.lit(END), nothing)),
    )
    return family.select(F.explode(F.array_compact(arcs))).select("col.*")
