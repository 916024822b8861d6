"""Removes byte strings of a given length that occur more than once.

The suffixes of all texts are ordered by a radix sort that looks at no more than
the first ``length`` bytes. Most significant digits come first, and only groups
that still have several members go on to the next digit, so that what is left at
the end are exactly the repeated windows:

1. The first digit of a suffix is the 32-byte string with the smallest hash
   within its window. Neighbouring suffixes mostly share it and travel as one
   row, a run: about one row for 185 bytes.
2. Runs that still have company are cut into short runs of sixteen suffixes. Their
   digit is what all windows of the short run have in common.
3. What is left then goes on as single windows.

A run also carries the hash of everything that its windows cover. Runs of a group
that agree in it are repeated as a whole, need no further digit, and are
represented by one of them where others in the group differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import words as W
from fleetlake.sources import storage

LENGTH = 400
DIGIT = 32

#: Suffixes in a short run.
SHORT = 16

_KEY = ["doc", "mark"]
_RUN = ["first", "last", "at", "digit"]
RUNS = "doc bigint, mark int, first bigint, last bigint, at bigint, digit bigint, part bigint, whole bigint"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def runs(part: W.Slice, length: int) -> tuple[np.ndarray, ...]:
    """Row, first and last start, place of the first digit, the digit and the covered string of every run of suffixes."""
    sizes = np.diff(part.offsets)
    if len(part.data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    places = np.arange(len(part.data) - DIGIT + 1)
    grams = W.span_hashes(part.data, places, places + DIGIT, fold=False)
    top = np.uint64(32)
    at = (_least(grams >> top << top | places.astype(np.uint64), length - DIGIT + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)[:len(at)]
    whole = np.arange(len(at)) + length <= part.offsets[1:][row]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (np.diff(at[starts]) != 0) | (np.diff(row[starts]) != 0)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    covered = W.span_hashes(part.data, first, last + length, fold=False) ^ (last - first).astype(np.uint64)
    base = part.offsets[row[first]]
    return row[first], first - base, last - base, at[first] - base, grams[at[first]].view(np.int64), covered.view(np.int64)


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                row, first, last, at, digit, whole = map(pa.array, runs(part, length))
                keys = [batch.column(c).slice(part.first).take(row) for c in _KEY]
                yield pa.RecordBatch.from_arrays([*keys, first, last, at, digit, digit, whole], [*_KEY, *_RUN, "part", "whole"])

    return run


def _shorter(length: int, size: int):
    """Cuts the runs listed beside each text into runs of ``size`` suffixes, counted from the place of the first digit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                listed = batch.column("open").slice(part.first, part.last - part.first)
                own = np.diff(listed.offsets.to_numpy())
                first, last, at, digit = (listed.flatten().field(k).to_numpy() for k in range(4))
                low = (at - last) // size
                count = (at - first) // size - low + 1
                which = np.repeat(np.arange(len(first)), count)
                block = np.arange(len(which)) - np.repeat(np.cumsum(count) - count - low, count)
                row, at, digit = np.repeat(np.arange(len(own)), own)[which], at[which], digit[which]
                end = at - block * size
                start = end - size + 1
                first, last = np.maximum(start, first[which]), np.minimum(end, last[which])
                base = part.offsets[row]
                common = W.span_hashes(part.data, base + end, base + start + length, fold=False)
                whole = digit if size == 1 else W.span_hashes(part.data, base + first, base + last + length, fold=False).view(np.int64)
                keys = [batch.column(c).slice(part.first).take(pa.array(row)) for c in _KEY]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *map(pa.array, (first, last, at, digit, common.view(np.int64), whole))], [*_KEY, *_RUN, "part", "whole"])

    return run


def _sorted_out(found: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that are repeated as a whole, and by document the runs that need another digit."""
    shared = found.groupBy("part").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    shared = storage.stored(shared.where("n > 1").select("part", (F.col("a") != F.col("b")).alias("mixed")), "digits")
    alive = storage.stored(found.join(shared, "part"), "runs")
    same = storage.stored(alive.where("mixed").groupBy("part", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*_KEY, *_RUN)).alias("one")), "digits")
    again = alive.where("mixed").join(same.where("n > 1").select("part", "whole"), ["part", "whole"], "left_semi")
    spans = alive.where("not mixed").select(*_KEY, "first", "last").unionAll(again.select(*_KEY, "first", "last"))
    open_ = same.select("one.*").groupBy(*_KEY).agg(F.collect_list(F.struct(*_RUN)).alias("open"))
    return spans.select(*_KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end")), open_


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping spans and takes their bytes out of the text."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
            joined: list[list[int]] = []
            if spans.is_valid:
                values = spans.values
                begin, end = values.field(0).to_numpy(), values.field(1).to_numpy()
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.append(True, begin[1:] > end[:-1])
                joined = np.stack([begin[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]], axis=1).tolist()
            at, kept = 0, []
            for begin, end in joined:
                kept.append(data[at:begin])
                at = end
            out.append((len(data), joined, b"".join([*kept, data[at:]])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([n for n, _, _ in out], pa.int64()),
             pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _ in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array([k for _, _, k in out], pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document's size, the byte spans that a repeated string covers, and the bytes that remain.

    ``docs`` has doc_id and text (null: empty); other columns are ignored. A span
    is removed wherever it occurs, the first time too, and strings never reach
    across documents. Rows that share an id are judged one by one.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.hash("doc_id", "text").alias("mark"))
    long_ = docs.where(F.octet_length("text") >= length).select(*_KEY, "text")
    spans, open_ = _sorted_out(storage.stored(long_.mapInArrow(_runs(length), RUNS), "runs"), length)
    for size in (SHORT, 1):
        shorter = long_.join(open_, _KEY).select(*_KEY, "text", "open").mapInArrow(_shorter(length, size), RUNS)
        more, open_ = _sorted_out(storage.stored(shorter, "runs"), length)
        spans = spans.unionAll(more)
    spans = spans.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, _KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, the removed bytes and runs, and the SHA-256 of the bytes that remain."""
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs, length).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
