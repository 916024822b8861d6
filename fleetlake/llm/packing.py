"""Packs tokenised documents into training sequences (bounded-space best-fit).

Documents are cut into pieces of at most one sequence. Each task then goes
through its pieces once with a fixed number of open sequences. A bitset with one
bit for each amount of free space finds the open sequence that a piece fills
best; when too many are open, the fullest is closed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlake.llm import words as W
from fleetlake.sources import storage

LENGTH = 4096
OPEN = 2048
END = 1
VOCABULARY = "word_bpe_49k.json"
#: Pieces that one task packs; each task leaves a few sequences partly filled.
TASK_ROWS = 250_000
#: Distinct words whose token ids a Python process keeps at hand.
KNOWN = 1_500_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class WordTokens:
    """Token ids of white-space separated words.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are those of its words in a row. Known words are kept as a sorted
    array of hashes, which takes far less memory than a dictionary.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each row's begin."""
        found = W.words(part, W.SPACED)
        special = b"<|" in part.data.tobytes()  # special tokens are the only ones that case matters to
        hashes = W.span_hashes(part.data, found.starts, found.ends, fold=not special)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN:
            self.clear()
        place = np.searchsorted(self.hashes, distinct)
        known = np.flatnonzero(place < len(self.hashes))
        known = known[self.hashes[place[known]] == distinct[known]]
        number = np.full(len(distinct), -1)
        number[known] = self.numbers[place[known]]
        new = np.flatnonzero(number < 0)
        if len(new):
            raw, at = part.data.tobytes(), first[new]
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
            codes = [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.array([len(c) for c in codes], np.int64)
            number[new] = len(self.lengths) + np.arange(len(new))
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            self.numbers = np.insert(self.numbers, place[new], number[new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.array([i for c in codes for i in c], np.uint32)])
        number = number[which]
        lengths = self.lengths[number]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        take = np.arange(ends[-1]) + np.repeat(self.starts[number] - ends[:-1], lengths)
        return self.ids[take], ends[found.rows]


@cache
def word_tokens(path: str) -> WordTokens:
    """The word table of this Python process, which later tasks go on using."""
    return WordTokens(path)


def _cutter(path: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(path)
        for batch in batches:
            for part in W.slices(batch.column("text")):
                ids, rows = tokens.encode(part)
                count = np.diff(rows) + 1
                ends = np.cumsum(count)
                whole = np.empty(ends[-1], "<u4")
                whole[np.arange(len(ids)) + np.repeat(np.arange(len(count)), count - 1)] = ids
                whole[ends - 1] = END
                pieces = -(-count // length)
                row = np.repeat(np.arange(len(count)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(length, count[row] - start)
                offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)]) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(whole)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.last - part.first).take(pa.array(row)),
                     pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), binary],
                    ["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Every document's token ids and an end mark, cut into pieces of at most ``length``.

    ``docs`` has doc_id and text (null: empty); ``vocabulary`` is the path of the
    tokenizer's file on the executors. ``ids`` are little-endian 32-bit numbers.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_cutter(vocabulary, length), PIECES)


class OpenSequences:
    """Best-fit with at most ``most`` open sequences."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.open, self.count = length, most, 0, 0
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.count
            self.count += 1
            if self.open == self.most and size < space:
                self._take((self.free & -self.free).bit_length() - 1)
        left = space - size
        if left:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.length - space

    def _take(self, space: int) -> int:
        number = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return number


def best_fit(pieces: DataFrame, rows: int, length: int = LENGTH, most: int = OPEN) -> DataFrame:
    """Adds to every piece the sequence it is packed into and its offset there.

    ``pieces`` has length and may have any other columns but sequence_id and
    offset. ``rows`` is about their number; it decides over how many tasks they
    are spread. Sequence ids are unique, not dense.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, base = OpenSequences(length, most), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [space.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=schema.names)

    tasks = -(-rows // TASK_ROWS) or 1
    order = F.xxhash64("doc_id", "piece")
    return pieces.repartition(tasks, order).sortWithinPartitions(order, "doc_id", "piece", "length").mapInArrow(run, schema)


def packed(docs: DataFrame, vocabulary: str, ids: bool = True) -> DataFrame:
    """All documents packed: one row per piece, with its checksum, place and, if wanted, token ids.

    Sequences are chosen without the token ids, which are stored meanwhile and joined to their places.
    """
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))
    if not ids:
        return best_fit(pieces.drop("ids"), docs.count())
    pieces = storage.stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = best_fit(pieces.drop("ids"), pieces.count())
    return placed.join(pieces.select("number", "ids"), "number").select(*pieces.drop("number").columns, "sequence_id", "offset")
