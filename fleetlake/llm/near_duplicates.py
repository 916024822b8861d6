"""Groups documents whose word shingles overlap by three quarters or more (SuperMinHash).

A document is the set of its distinct five-word shingles. SuperMinHash gives
each shingle a random order of the registers and a rank in each; ranks of one
shingle are spread over the registers, so that signatures vary less than with
independent hashes. Ranks are visited level by level, and a document stops as
soon as all its registers hold less than the next level can bring.

Four registers make a band, and documents that agree in a band are candidates.
Equal sets are one node from the start, so exact copies cost nothing more. Four
bits of each register estimate the similarity first; pairs five standard errors
below the limit are passed over. All others are decided on the full
sets, unless other links already join them. Documents near a large group but outside it
are compared only with members that share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm import carry
from fleetlake.llm import words as W
from fleetlake.llm.components import bucket_groups
from fleetlake.sources import storage

SHINGLE = 5
REGISTERS, BAND = 128, 4
#: Bits kept of each register, to estimate similarities, and standard errors that an estimate may be too low.
MARK, ERRORS = 4, 5

SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, marks array<bigint>, bands array<bigint>"


def shingles(part: W.Slice, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, sorted within the row, and where each row starts."""
    found = W.words(part, W.SPACED)
    hashes = W.span_hashes(part.data, found.starts, found.ends)
    runs, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    counts = np.diff(found.rows)
    starts = W.run_starts(found.rows, size)
    runs.append(W.run_hashes(hashes, size)[starts])
    rows.append(W.row_of(found.rows, starts))
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            runs.append(W.run_hashes(hashes, length)[found.rows[short]] ^ np.uint64(length))
            rows.append(short)
    run, row = np.concatenate(runs), np.concatenate(rows)
    order = np.lexsort((run, row))
    run, row = run[order], row[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (row[1:] != row[:-1])
    return run[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(values: np.ndarray, rows: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash of each row's set: for each register the smallest rank, as level and fraction.

    Levels are visited together for all rows that still have an open register.
    """
    count = len(rows) - 1
    least = np.full(count * registers, np.uint64(0xFFFFFFFFFFFFFFFF))
    state = values.copy()
    owner = np.repeat(np.arange(count), np.diff(rows))
    order: np.ndarray | None = None
    for level in range(registers):
        if not len(state):
            break
        state = W.mixed(state + np.uint64(0x9E3779B97F4A7C15))
        pick = level + ((state >> np.uint64(32)) * np.uint64(registers - level) >> np.uint64(32)).astype(np.int64)
        if level == 0:
            register, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(registers, dtype=np.uint8), (len(state), 1))
                here = np.arange(len(state))
                order[here, first], order[here, 0] = 0, first
            here = np.arange(len(state))
            register = order[here, pick].astype(np.int64)
            order[here, pick] = order[here, level]
            order[here, level] = register
        rank = (np.uint64(level) << np.uint64(56)) | (W.mixed(state) >> np.uint64(8))
        np.minimum.at(least, owner * registers + register, rank)
        highest = least.reshape(count, registers).max(axis=1)
        going = (highest >= np.uint64(level + 1) << np.uint64(56))[owner]
        state, owner = state[going], owner[going]
        if order is None:
            first = first[going]
        else:
            order = order[going]
    return least.reshape(count, registers)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch.column("text")):
            values, rows = shingles(part)
            signature = signatures(values, rows)
            bands = signature.reshape(len(rows) - 1, REGISTERS // BAND, BAND)
            keys = np.full(bands.shape[:2], np.arange(REGISTERS // BAND, dtype=np.uint64))
            for k in range(BAND):
                keys = W.mixed(keys * np.uint64(0xD6E8FEB86659FD93) ^ bands[:, :, k])
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)])
                    for v in (values, W.mixed(values ^ np.uint64(0x94D049BB133111EB)))]
            half = (W.mixed(signature) & np.uint64(15)).astype(np.uint8)
            marks = (half[:, ::2] | half[:, 1::2] << 4).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.last - part.first), pa.array(np.diff(rows)),
                 *(pa.array((s[rows[1:]] - s[rows[:-1]]).view(np.int64)) for s in sums),
                 *(pa.ListArray.from_arrays(pa.array(np.arange(len(rows), dtype=np.int32) * v.shape[1]), pa.array(v.ravel().view(np.int64)))
                   for v in (marks, keys))],
                ["doc_id", "n_shingles", "set_a", "set_b", "marks", "bands"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                left, right = ([s for part in W.slices(rows.column(c)) for s in _sets(part)] for c in ("a_text", "b_text"))
                linked = []
                for a, b in zip(left, right):
                    both = len(a) + len(b) - len(np.union1d(a, b))
                    linked.append(bool(both) and 100 * both >= percent * (len(a) + len(b) - both))
                rows = rows.select(["node", "root"]).filter(pa.array(linked, pa.bool_()))
                if rows.num_rows:
                    yield rows

    return run


def _sets(part: W.Slice) -> list[np.ndarray]:
    values, rows = shingles(part)
    return [values[a:b] for a, b in zip(rows[:-1], rows[1:])]


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sketches may belong to sets that similar: sizes allow it, and the estimate isn't far below."""
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    differ = F.lit(0)
    for k in range(REGISTERS * MARK // 64):
        bits = F.col(f"{a}.m{k}").bitwiseXOR(F.col(f"{b}.m{k}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differ += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111)))
    chance = (1 - percent / 100) * (1 - 0.5**MARK)
    most = REGISTERS * chance + ERRORS * (REGISTERS * chance * (1 - chance)) ** 0.5
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differ <= most)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch.column("text")):
            values, rows = shingles(part)
            counts = np.diff(rows)
            take = pa.array(np.repeat(np.arange(part.first, part.last), counts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(take) for c in ("node", "part", "open")), pa.array(np.repeat(counts, counts)), pa.array(values.view(np.int64))],
                ["node", "part", "open", "size", "shingle"])


def _sharing_rare(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different groups, one of them open, that can be similar by the places of a shared shingle.

    Every set is ordered from its rarest shingle to its most frequent one. Up to the
    first shared shingle nothing is shared, so what follows in either set limits how many can be.
    Edited copies of one text begin with their own edits, and those with too many of them meet no one.
    """
    rows = storage.stored(nodes.mapInArrow(_members, "node bigint, part bigint, open boolean, size bigint, shingle bigint"), "shingles")
    ordered = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("places")), "shingle")
    place = F.row_number().over(Window.partitionBy("node").orderBy("places", "shingle")) - 1
    first = ordered.withColumn("left", F.col("size") - place).where((F.col("places") > 1) & (100 * F.col("left") >= percent * F.col("size")))
    first = storage.stored(first.select("node", "part", "open", "size", "left", "shingle"), "shingles")
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.size") + F.col("b.size"))
    pairs = first.where("open").alias("a").join(
        first.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") != F.col("b.part")) & enough)
    return pairs.select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("root")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document its set size, its component and whether it is the component's first document.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are
    linked when 100 * shared shingles >= ``percent`` * all their shingles. A
    document with fewer than five words has one shingle, one without words none
    and no link. ``component_id`` is the smallest doc_id that links lead to.
    Rows without an id belong to no component and are kept; rows that share an
    id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = storage.stored(docs.mapInArrow(_sketch, SKETCH), "sketches")
    members = sketch.where("doc_id is not null and n_shingles > 0")
    key = ["set_a", "set_b", "n_shingles"]
    nodes = members.groupBy(*key).agg(F.min("doc_id").alias("node"))
    leaders = members.join(nodes.select(F.col("node").alias("doc_id"), *key), ["doc_id", *key], "left_semi").dropDuplicates(["doc_id", *key])
    leaders = storage.stored(leaders.withColumnRenamed("doc_id", "node"), "sketches")
    marks = [F.get("marks", F.lit(k)).alias(f"m{k}") for k in range(REGISTERS * MARK // 64)]
    described = lambda rows: rows.join(leaders.select("node", "n_shingles", *marks), "node")
    texts_of = lambda nodes: docs.withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi")
    found = lambda: bucket_groups(leaders.select("node", F.explode("bands").alias("bucket")), described, lambda a, b: _alike(a, b, percent), texts_of,
                                  lambda pairs: pairs.mapInArrow(_similar(percent), "node bigint, root bigint"),
                                  lambda nodes: _sharing_rare(nodes, percent))
    groups = storage.result_of(
        lambda: nodes.join(found(), "node", "left").select(*key, F.coalesce("root", "node").alias("component_id")), "groups")
    rows = sketch.select("doc_id", *key).join(groups, key, "left")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id; all columns stay."""
    dropped = storage.result_of(
        lambda: near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    rows = carry.packed(docs, doc_id="bigint")
    return rows.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti").select(
        carry.unpacked(docs.columns, doc_id=F.col("doc_id")))
