"""Finds passages of a benchmark in documents (Wu-Manber search over words).

Texts become sequences of lower-cased words. Every ten consecutive words of a
benchmark item are one pattern; an item of fewer words is a pattern by itself.
The search moves along a document by a shift table of two-word blocks: a block
that no pattern holds lets it jump nearly a whole pattern ahead. Where a block
may end a pattern, the bucket of patterns with that last block is compared word
by word. Many stretches of text advance at the same time as numpy arrays.

The benchmark is cut into blocks of bounded size. Each block is searched by one
more pass over the same rows without a shuffle, so any benchmark size works.

Null or empty texts have no words. Documents with equal ids are judged row by
row. Benchmark rows without words match nothing; those without an id match, but
aren't listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.llm import carry
from fleetlake.llm import words as W

WINDOW = 10
#: Benchmark text searched in one pass; its tables take about twenty times as much memory.
BLOCK_BYTES = 4 << 20
#: Words that one cursor of the search covers.
STRETCH = 256

FOUND = "n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>"


class Patterns(NamedTuple):
    """Distinct patterns of one length, sorted by their last block, and who has them."""

    length: int
    block: int
    words: np.ndarray
    last: np.ndarray
    shifts: np.ndarray
    owners: np.ndarray
    owner_rows: np.ndarray


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    return W.run_hashes(hashes, size)


def compile_patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> tuple[list[Patterns], list]:
    """Shift tables and suffix buckets for the given (id, text) rows, one set for each pattern length."""
    texts = pa.array([t for _, t in items], pa.string())
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for part in W.slices(texts):
        found = W.words(part, W.ALPHANUMERIC)
        hashes = W.span_hashes(part.data, found.starts, found.ends)
        for i in range(part.last - part.first):
            own = hashes[found.rows[i]:found.rows[i + 1]]
            if len(own):
                length = min(window, len(own))
                by_length.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(own, length), part.first + i))
    out = []
    for length, runs in sorted(by_length.items()):
        rows = np.concatenate([r for r, _ in runs])
        owner = np.concatenate([np.full(len(r), i) for r, i in runs])
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        which = which.ravel()
        block = min(2, length)
        inner = np.stack([_blocks(distinct[:, k:k + block].ravel(), block)[::block]
                          for k in range(length - block + 1)], axis=1)
        order = np.argsort(inner[:, -1], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        shifts = np.full(1 << max(12, int(8 * inner.size).bit_length()), length - block + 1, np.int64)
        for k in range(length - block + 1):
            np.minimum.at(shifts, inner[:, k] & np.uint64(len(shifts) - 1), length - block - k)
        pairs = np.unique(np.stack([rank[which], owner], axis=1), axis=0)
        out.append(Patterns(length, block, distinct[order], inner[order, -1], shifts, pairs[:, 1],
                            np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))))
    return out, [i for i, _ in items]


def occurrences(hashes: np.ndarray, rows: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence inside a row."""
    length, block = patterns.length, patterns.block
    places = np.maximum(np.diff(rows) - length + 1, 0)
    stretches = -(-places // STRETCH)
    row = np.repeat(np.arange(len(places)), stretches)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at = rows[:-1][row] + nth * STRETCH
    stop = np.minimum(at + STRETCH, rows[:-1][row] + places[row])
    ends = _blocks(hashes, block)
    mask = np.uint64(len(patterns.shifts) - 1)
    tried = []
    while len(at):
        shift = patterns.shifts[ends[at + length - block] & mask]
        tried.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    tried = np.concatenate(tried) if tried else np.zeros(0, np.int64)
    last = ends[tried + length - block] if len(tried) else np.zeros(0, np.uint64)
    low, high = np.searchsorted(patterns.last, last), np.searchsorted(patterns.last, last, "right")
    found = [np.zeros((2, 0), np.int64)]
    while len(tried):
        open_ = low < high
        tried, low, high = tried[open_], low[open_], high[open_]
        if len(tried):
            same = np.ones(len(tried), bool)
            for k in range(length):
                same &= hashes[tried + k] == patterns.words[low, k]
            found.append(np.stack([tried[same], low[same]]))
        low = low + 1
    return tuple(np.concatenate(found, axis=1))


def _search(compiled: list[Patterns], ids: list, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over documents; later passes add to what earlier ones found."""

    kept = [carry.ROW, "doc_id", "text"]

    def judge(part: W.Slice) -> tuple[np.ndarray, list, list]:
        found = W.words(part, W.ALPHANUMERIC)
        hashes = W.span_hashes(part.data, found.starts, found.ends)
        hits = [[] for _ in range(part.last - part.first)]
        items = [set() for _ in hits]
        change = np.zeros(len(hashes) + 1, np.int64)
        for patterns in compiled:
            at, which = occurrences(hashes, found.rows, patterns)
            np.add.at(change, at, 1)
            np.add.at(change, at + patterns.length, -1)
            row = W.row_of(found.rows, at)
            for r, p in np.unique(np.stack([row, which], axis=1), axis=0):
                items[r].update(patterns.owners[patterns.owner_rows[p]:patterns.owner_rows[p + 1]].tolist())
        if change.any():
            hit = np.cumsum(change[:-1]) > 0
            begins, stops = hit.copy(), hit.copy()
            begins[1:] &= ~hit[:-1]
            stops[:-1] &= ~hit[1:]
            inner = found.rows[(found.rows > 0) & (found.rows < len(hit))]
            begins[inner], stops[inner - 1] = hit[inner], hit[inner - 1]
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            for b, e, r in zip(begins.tolist(), stops.tolist(), W.row_of(found.rows, begins).tolist()):
                hits[r].append({"start": b - int(found.rows[r]), "end": e - int(found.rows[r])})
        return np.diff(found.rows), hits, [{ids[i] for i in s if ids[i] is not None} for s in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                rows = batch.slice(part.first, part.last - part.first)
                counts, hits, items = judge(part)
                if not first:
                    hits = [merged(a + b) for a, b in zip(rows.column("hits").to_pylist(), hits)]
                    items = [set(a) | b for a, b in zip(rows.column("items").to_pylist(), items)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(s) for s in items], pa.list_(pa.string()))],
                    [*kept, "n_words", "hits", "items"])

    return run


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping or touching spans joined, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with its word count, the word spans found in the benchmark and the items they come from.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Other columns of ``docs`` are kept in ``row``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = -(-size // block_bytes) or 1
    out = carry.packed(docs, doc_id="bigint", text="string")
    schema = StructType([*out.schema.fields, *StructType.fromDDL(FOUND).fields])
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k)
        compiled, ids = compile_patterns([tuple(r) for r in block.collect()], window)
        out = out.mapInArrow(_search(compiled, ids, k == 0), schema)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside a found passage, and how many and which benchmark items were found.

    ``items_sha256`` is the digest of the item ids, sorted as text and joined by commas.
    """
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_passages(docs, benchmark).where(F.size("hits") == 0).select(
        carry.unpacked(docs.columns, doc_id=F.col("doc_id"), text=F.col("text")))
