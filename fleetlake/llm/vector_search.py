"""Nearest neighbours by cosine with randomly rotated one-bit codes (RaBitQ).

Every vector is scaled to length one and rotated at random. Its code keeps one
sign bit per dimension, and a correction scalar says how much of the vector the
signs hold. From a query's coefficients and the packed bits follows an estimate
of the cosine, whose error is bounded with high probability. Only vectors whose
upper bound reaches the k-th best score found so far are scored exactly.

Queries and candidates meet in blocks of bounded size: each pair of blocks is
one group of a shuffle, so neither side is ever held or sent as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, QUERY_ROWS = 65_536, 8_192
#: Standard errors that an estimate may be off; 1.9 already misses very few neighbours.
ERRORS = 2.5
#: Bits that a query's coefficients are rounded to.
LEVELS = 6

FOUND = "query_id bigint, vec_id bigint, score double"


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def pack_bits(rows: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    filled = np.zeros((len(rows), -(-rows.shape[1] // 64) * 64), bool)
    filled[:, :rows.shape[1]] = rows
    return np.packbits(filled, axis=1).view(np.uint64)


class Codes:
    """Sign codes of unit vectors, and what they need to estimate cosines."""

    def __init__(self, rotated: np.ndarray):
        self.size = rotated.shape[1]
        self.bits = pack_bits(rotated > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.held = np.abs(rotated).sum(axis=1) / np.sqrt(self.size)
        self.error = ERRORS * np.sqrt(np.maximum(1 - self.held**2, 0)) / self.held / np.sqrt(max(1, self.size - 1))

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Estimated cosines with one rotated unit query, and what rounding it may add to the error."""
        low = query.min()
        step = (query.max() - low) / ((1 << LEVELS) - 1) or 1.0
        levels = np.rint((query - low) / step).astype(np.int64)
        planes = pack_bits((levels >> np.arange(LEVELS)[:, None] & 1).astype(bool))
        total = np.zeros(len(self.bits), np.int64)
        for k, plane in enumerate(planes):
            total += np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) << k
        inner = 2 * (step * total + low * self.ones) - (step * levels.sum() + low * self.size)
        return inner / np.sqrt(self.size) / self.held, 2 * step


def _unit(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = table.column(name).to_numpy()
    order = np.argsort(ids, kind="stable")
    flat = pa.concat_arrays([c.flatten() for c in table.column("embedding").chunks]).to_numpy()
    vectors = flat.astype(np.float64).reshape(len(ids), -1)[order]
    return ids[order], vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            asked, wanted, wanted_norms = _unit(queries, "query_id")
            ids, vectors, norms = _unit(candidates, "vec_id")
            turn = rotation(vectors.shape[1])
            codes = Codes(vectors / norms[:, None] @ turn)
            for query_id, query, norm in zip(asked, wanted, wanted_norms):
                def exact(rows: np.ndarray) -> np.ndarray:
                    return (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)

                guess, rounding = codes.estimate(query / norm @ turn)
                upper = guess + codes.error + rounding
                upper[ids == query_id] = -np.inf
                most = min(4 * k, len(ids))
                first = np.argpartition(-upper, most - 1)[:most]
                reached = np.sort(exact(first[ids[first] != query_id]))[::-1]
                least = reached[k - 1] if len(reached) >= k else -np.inf
                rows = np.union1d(np.flatnonzero((upper >= least) & (upper > -np.inf)), first[ids[first] != query_id])
                scores = exact(rows)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def usable(embeddings: DataFrame) -> DataFrame:
    """One vector for each vec_id (the smallest of several), without those that have no direction."""
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(embeddings: DataFrame, every: int = 50, k: int = 5, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors nearest to each vector whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and the cosine in double precision;
    ties go to the smaller vec_id. ``embeddings`` has vec_id and embedding.
    Vectors that are null or zero or hold null or non-finite values take no part,
    and vectors of different sizes are not compared.
    """
    vectors = usable(embeddings).withColumn("size", F.size("embedding"))
    rows = embeddings.count()
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-rows // block_rows), min(2 * cores, -(-rows // 1024)), 1)
    blocks = -(-rows // every // query_rows) or 1
    series = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    slot = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    queries = vectors.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), "embedding", "size", slot(blocks).alias("block"), series(parts).alias("part"))
    candidates = vectors.select("vec_id", "embedding", "size", slot(parts).alias("part"), series(blocks).alias("block"))
    cell = ["size", "part", "block"]
    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
