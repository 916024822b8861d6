"""Groups words that are spelled almost alike and finds the usual spelling of each.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Such an edit can't touch two letter pairs that don't overlap, so of
two chosen pairs of a word, its pivots, one also stands in every near word, at
the same distance from the start or the end. The pivots are two rare pairs, picked
by dynamic programming from the word's rarest ones (its prefix in the order of
rarity). The shared pivot lies in the prefix of the other word, or the other
word's pivot in this one's prefix, whichever prefix reaches less far. So words
are indexed by the letter pairs of their prefixes only.

Words that share a pair at one place aren't compared with each other, which would
take the square of their number. Near words agree in all but one character, so
the key of the index also holds the word with one character outside the pair
left out. Words that meet under a key are near if they lack the same place, or
if one of them lacks nothing.

Counts of letter pairs reach the driver; there are at most 90 x 90 of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import words as W
from fleetlake.sources import storage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter words are left out: too many of them are near each other by chance.
SHORTEST = 7
#: Words seen less often are left out.
SEEN = 2
#: A usual spelling occurs at least so many times as often.
RATIO = 10
#: Words kept in a task before their counts are handed on.
HELD = 1 << 20
#: Longer words have so many places that they are indexed without pairs.
LONG = 64

_BASE = 0x9FB21C651E98DF25
_LOWER = {c: c + 32 for c in range(65, 91)}
_KEYS = "key bigint, id bigint, gap int, pivot boolean"


def _counted(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def table() -> pa.RecordBatch:
            long = {w: n for w, n in counts.items() if len(w) >= shortest}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(LETTERS.findall(text.as_py().translate(_LOWER)))
                if len(counts) > HELD:
                    yield table()
        yield table()

    return run


def word_counts(texts: DataFrame, shortest: int = SHORTEST, seen: int = SEEN) -> DataFrame:
    """Words of the column ``text`` with A-Z in lower case, and how often each occurs. Null has no words."""
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted(shortest), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= seen)


def _places(ranks: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, given their letter pairs by rarity: the pairs in the prefix, and the two pivots.

    The prefix has the three rarest pairs, and all others equal to the third. Two of
    any three places don't overlap, so there are always two pivots.
    """
    third = np.partition(ranks, 2, axis=1)[:, 2:3]
    prefix = ranks <= third
    costs = np.where(prefix, costs, np.inf)
    rows = np.arange(len(ranks))
    # The cheapest pair up to each place, and with it the cheapest two pairs of which the later one starts there.
    cheapest = np.minimum.accumulate(costs, axis=1)
    second = 2 + np.argmin(costs[:, 2:] + cheapest[:, :-2], axis=1)
    first = np.argmax(costs == cheapest[rows, second - 2][:, None], axis=1)
    pivots = np.zeros(ranks.shape, bool)
    pivots[rows, first] = pivots[rows, second] = True
    return prefix, pivots


def _gapped(codes: np.ndarray) -> np.ndarray:
    """Hashes of words of one length, without each of their characters in turn, and last of the whole words."""
    values = W.mixed(codes.astype(np.uint64) + np.uint64(1))
    powers = np.cumprod(np.full(codes.shape[1], _BASE, np.uint64))
    zero = np.zeros((len(codes), 1), np.uint64)
    before = np.hstack([zero, np.cumsum(values * powers, axis=1, dtype=np.uint64)])
    moved = np.hstack([zero, np.cumsum(values[:, 1:] * powers[:-1], axis=1, dtype=np.uint64)])
    return np.hstack([before[:, :-1] + moved[:, -1:] - moved, before[:, -1:]])


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and characters (a row per word) of the words of each length."""
    words = batch.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        text = "".join(words[r] for r in rows).encode("utf-32-le")
        yield rows, np.frombuffer(text, np.uint32).reshape(len(rows), length)


def _pairs_of(codes: np.ndarray) -> np.ndarray:
    return codes[:, :-1] * 256 + codes[:, 1:]


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for _, codes in _by_length(batch):
            total += np.bincount(_pairs_of(codes).ravel(), minlength=1 << 16)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])


def _indexed(costs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of every word, given how often each letter pair occurs."""
    ranks = np.empty(len(costs), np.int64)
    ranks[np.argsort(costs, kind="stable")] = np.arange(len(costs))

    def keys(codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Word, hash, place of the pair in the hashed text, missing place, and whether the pair is a pivot."""
        length = codes.shape[1]
        hashes = _gapped(codes)
        if length < LONG:
            pairs = _pairs_of(codes)
            prefix, pivots = _places(ranks[pairs], costs[pairs].astype(float))
            word, place = np.nonzero(prefix)
            gap = np.arange(length + 1)
            at = place[:, None] - (gap < place[:, None])
            outside = (gap != place[:, None]) & (gap != place[:, None] + 1)
            row, gap = np.nonzero(outside)
            yield word[row], hashes[word[row], gap], at[row, gap], np.where(gap < length, gap, -1), pivots[word, place][row]
        if length >= LONG - 1:
            gap = np.arange(length + 1) if length >= LONG else np.array([length])
            word, gap = np.repeat(np.arange(len(codes)), len(gap)), np.tile(gap, len(codes))
            yield word, hashes[word, gap], np.full(len(gap), LONG), np.where(gap < length, gap, -1), np.ones(len(gap), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for rows, codes in _by_length(batch):
                for word, hashed, at, gap, pivot in keys(codes):
                    key = W.mixed(hashed ^ W.mixed(at.astype(np.uint64) + np.uint64(1)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(ids[rows[word]]), pa.array(gap.astype(np.int32)), pa.array(pivot)],
                        ["key", "id", "gap", "pivot"])

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words from keys in order. The last key of a batch may go on in the next one."""
    held = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, bool)]

    def pairs(key: np.ndarray, word: np.ndarray, gap: np.ndarray, pivot: np.ndarray) -> Iterator[pa.RecordBatch]:
        step, rows = 1, np.flatnonzero(key[1:] == key[:-1])
        while len(rows):
            other = rows + step
            near = (pivot[rows] | pivot[other]) & ((gap[rows] == gap[other]) | (gap[rows] < 0) | (gap[other] < 0))
            a, b = word[rows[near]], word[other[near]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            step += 1
            rows = rows[rows + step < len(key)]
            rows = rows[key[rows] == key[rows + step]]

    for batch in batches:
        columns = [np.concatenate([h, batch.column(c).to_numpy(zero_copy_only=False)]) for h, c in zip(held, ("key", "id", "gap", "pivot"))]
        if len(columns[0]):
            cut = np.searchsorted(columns[0], columns[0][-1])
            held = [c[cut:] for c in columns]
            yield from pairs(*(c[:cut] for c in columns))
    yield from pairs(*held)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once, as a_word, a_n, b_word and b_n. ``words`` has word and n, no word twice."""
    words = storage.stored(words.select("word", "n").withColumn("id", F.monotonically_increasing_id()), "words")
    costs = np.zeros(1 << 16, np.int64)
    for pair, n in words.mapInArrow(_pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        costs[pair] = n
    keys = words.mapInArrow(_indexed(costs), _KEYS).repartition("key").sortWithinPartitions("key")
    found = storage.stored(keys.mapInArrow(_met, "a bigint, b bigint").where("a < b").distinct(), "near_words")
    for side in ("a", "b"):
        found = found.join(words.select(F.col("id").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n")), side)
    return found.where(F.levenshtein("a_word", "b_word") == 1).drop("a", "b")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follows usual spellings to the last one. Each pass doubles the steps taken."""
    now = storage.stored(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = storage.stored(now.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "spellings")


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual spelling of every word, for a table with word and n.

    ``n_near`` counts its near words. ``form`` is the most frequent of them, of equal
    ones the first in code-point order, if it occurs at least ``ratio`` times as often
    as the word; else null. ``root`` follows forms to the last; words without a form
    are their own. Words have at least four letters of ``LETTERS`` each, and none comes
    twice, as ``word_counts`` gives them. An empty table gives none.
    """
    words = storage.stored(words, "words")
    pairs = near_pairs(words)
    near = pairs.select(F.explode(F.array(*(
        F.struct(F.col(f"{a}_word").alias("word"), F.struct((-F.col(f"{b}_n")).alias("less"), F.col(f"{b}_word").alias("form")).alias("other"))
        for a, b in ("ab", "ba")))).alias("p")).select("p.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    usual = -F.col("best.less") >= F.col("n") * ratio
    rows = storage.stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spellings")
    roots = _with_roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
