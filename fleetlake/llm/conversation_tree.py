"""Prefix tree of conversations, with what sharing common beginnings would save.

Conversations that begin with the same turns share a path of the tree, so a
model would have to read each shared turn only once. The figures of whole
subtrees come from an Euler tour: every node gets an arc that enters it and one
that leaves it, each pointing at the next arc of a walk around the tree. List
ranking sums up what lies between an arc and the end of the walk; the
difference between a node's two arcs is the figure of its subtree, however deep
or wide that is.

The list is ranked in two steps. Arcs are dealt by conversation, which puts
most successors into the same partition; each partition sums up its stretches of
the walk. The stretches are then joined up by doubling: every pass links each one
to the end of what its successor has covered, so passes grow with the logarithm
of their number.

No step gathers a conversation, a node's children or its conversations in one
task: turns and siblings are numbered over ranges of rows, and what depends on
a parent is looked up in blocks of children.

A turn's null role or text counts as empty. Turns are ordered by number, null
first; turns with one number by their content. Rows without conv_id are ignored,
repeated rows are turns like all others, and an empty table has no tree. Further
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.ranking import number_rows
from fleetlake.sources import storage

#: Rows of one long conversation or one parent that are handled together.
BLOCK = 4096
NODE = ["depth", "x", "y"]
_RUNS = "arc bigint, then bigint, leaves bigint, saved bigint, head boolean"


class Tree(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node at which each conversation ends, by depth, x and y."""

    nodes: DataFrame
    ends: DataFrame


def _block(place: str) -> Column:
    return F.expr(f"({place} - 1) div {BLOCK}")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with a 128-bit mark (x, y) of all turns up to it, and that of the turns before (px, py)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    turns = number_rows(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "depth", "length")
    turns = turns.select("conv_id", "depth", "length", "bytes", _block("depth").alias("block"),
                         F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    block = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.where(F.col("length") > BLOCK).groupBy("conv_id", "block").agg(F.bit_xor("a").alias("oa"), F.bit_xor("b").alias("ob"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("oa", "ob")))
    turns = turns.withColumns({"x": F.bit_xor("a").over(block), "y": F.bit_xor("b").over(block)}).join(blocks, ["conv_id", "block"], "left")
    x, y = (F.col(m).bitwiseXOR(F.coalesce(o, F.lit(0))) for m, o in (("x", "oa"), ("y", "ob")))
    return storage.stored(turns.select(
        "conv_id", "depth", "length", "bytes", x.alias("x"), y.alias("y"),
        x.bitwiseXOR(F.col("a")).alias("px"), y.bitwiseXOR(F.col("b")).alias("py")), "prefixes")


def _family(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes with their parent, first child and next sibling. Siblings are ordered by their smallest conversation."""
    nodes = turns.groupBy(*NODE, "px", "py", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = number_rows(nodes, ["depth", "px", "py"], [F.col("conv_id")], "place", "siblings")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), zero.alias("x"), zero.alias("y"), none.alias("px"), none.alias("py"), zero.alias("bytes"),
        "conv_id", "n_convs", F.lit(1).alias("place"), F.lit(1).cast("long").alias("siblings"))
    nodes = storage.stored(nodes.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")]
    children = nodes.where("place = 1 and depth > 0").select(*up, F.col("id").alias("child"), F.col("siblings").alias("n_children"))
    nodes = storage.stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("id").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(zero, _block("n_children"))).alias("block"))
    after = nodes.where("place > 1").select("depth", "px", "py", (F.col("place") - 1).alias("place"), F.col("id").alias("sibling"))
    return storage.stored(
        nodes.withColumn("block", _block("place")).join(parents, ["depth", "px", "py", "block"], "left").drop("block")
        .join(after, ["depth", "px", "py", "place"], "left").drop("px", "py", "place", "siblings"), "nodes")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums from each arc to the end of its stretch, the part of the walk that stays in this partition."""
    batches = list(batches)
    if not batches:
        return
    arcs = pa.Table.from_batches(batches)
    arc = arcs["arc"].to_numpy()
    order = np.argsort(arc)
    arc, leaves, saved = (arcs[c].to_numpy()[order] for c in ("arc", "leaves", "saved"))
    then = pc.fill_null(arcs["then"], -1).to_numpy()[order]
    at = np.minimum(np.searchsorted(arc, then), len(arc) - 1)
    to = np.where(arc[at] == then, at, -1)
    head = np.ones(len(arc), bool)
    head[to[to >= 0]] = False
    last = np.arange(len(arc))
    while len(going := np.flatnonzero(to >= 0)):
        ahead = to[going]
        leaves[going] += leaves[ahead]
        saved[going] += saved[ahead]
        last[going] = last[ahead]
        to[going] = to[ahead]
    then = then[last]
    table = pa.table([arc, pa.array(then, mask=then < 0), leaves, saved, head], ["arc", "then", "leaves", "saved", "head"])
    yield from table.to_batches(1 << 16)


def _to_the_end(stretches: DataFrame) -> DataFrame:
    """Sums from the start of each stretch to the end of the whole walk."""
    now = storage.stored(stretches, "stretches")
    while not (going := now.where("then is not null")).isEmpty():
        ahead = now.select(F.col("arc").alias("then"), F.col("then").alias("beyond"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        moved = going.join(ahead, "then").select("arc", F.col("beyond").alias("then"), (F.col("leaves") + F.col("l")).alias("leaves"),
                                                 (F.col("saved") + F.col("s")).alias("saved"))
        now = storage.stored(now.where("then is null").unionByName(moved), "stretches")
    return now.drop("then")


def _subtrees(family: DataFrame) -> DataFrame:
    """Leaves and savings of each node's subtree, from the sums at its two arcs."""
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    zero = F.lit(0).cast("long")
    arc = F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("then"), F.col("child").isNull().cast("long").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("then"), zero.alias("leaves"), zero.alias("saved"))))
    arcs = family.select("conv_id", "depth", arc.alias("a")).repartitionByRange("conv_id", "depth").select("a.*")
    runs = storage.stored(arcs.mapInArrow(_stretches, _RUNS), "arcs")
    ends = _to_the_end(runs.where("head").drop("head"))
    ends = ends.select(F.col("arc").alias("then"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    return runs.join(ends, "then", "left").groupBy(F.shiftright("arc", 1).alias("id")).agg(
        *(F.sum(sign * (F.col(c) + F.coalesce(o, zero))).alias(n) for c, o, n in (("leaves", "l", "n_leaves"), ("saved", "s", "saved_tokens"))))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones by conv_id that have no turns. A node
    stands for the conversations that begin with the same ``depth`` turns: conv_id
    is the smallest of them, n_convs their number. parent_conv_id names the parent
    in the same way. n_leaves counts childless nodes of the subtree, itself included.
    saved_tokens adds up, over the subtree, the UTF-8 bytes of each node's last turn
    times the conversations that need not repeat it.
    """
    prefixes = _prefixes(turns)
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
        ids = storage.stored(ids, "conversations")
    family = _family(prefixes, ids)
    nodes = family.join(_subtrees(family), "id").select(
        "conv_id", *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = prefixes.where("depth = length").select("conv_id", *NODE)
    if conversations is not None:
        silent = ids.join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long")))
    return Tree(nodes, ends)


def _changes(batch: pa.RecordBatch) -> np.ndarray:
    """Rows at which another node begins, and the number of rows."""
    keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in NODE])
    return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [batch.num_rows]])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            at = _changes(batch)
            ids = pa.ListArray.from_arrays(pa.array(at, pa.int32()), batch.column("conv_id").cast(pa.string()))
            firsts = batch.take(pa.array(at[:-1])).select([*NODE, "conv_id"])
            yield pa.RecordBatch.from_arrays([*firsts.columns, pc.binary_join(ids, ",")], [*NODE, "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("depth", pa.int32()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    node, state = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)


def with_fingerprints(tree: Tree) -> DataFrame:
    """The nodes with a SHA-256 of the conversations that end at each, to compare two builds of a corpus.

    It is taken over the ids in ascending order, joined by commas. Ids are joined in
    pieces first, so that the task which hashes a node reads few rows even if very
    many conversations end there.
    """
    order = [*NODE, "conv_id"]
    kinds = "depth int, x bigint, y bigint"
    pieces = storage.stored(tree.ends, "ends").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pieces, f"{kinds}, conv_id bigint, ids string")
    digests = pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_digests, f"{kinds}, ends_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    return tree.nodes.join(digests, NODE, "left").fillna(nothing, ["ends_sha256"]).drop("x", "y")
