"""Scores documents by quality, learned from heuristics that disagree (weak labels).

Seven labellers look at a document's form: repeated words and passages, signs,
capitals and so on. Each votes good, bad or not at all. Expectation-maximisation
over the counts of all vote patterns estimates how accurate each labeller is, and
from that how probable each pattern makes a good document. These posteriors are
the labels of a linear scorer over hashed words, word beginnings and forms.

Whether a document is abusive can't be seen from its form. A second scorer of the
same kind learns it from two labellers: a list of insults, and people's labels
where there are any. So it also finds insults that aren't in the list.

The votes of all documents are counted. The scorers are fitted on the driver to
random samples of at most about ``SAMPLE`` documents each, the abuse scorer's from those
with people's labels; then every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetlake.llm import carry
from fleetlake.llm import words as W
from fleetlake.sources import storage

#: Documents that each scorer is fitted to.
SAMPLE = 8_000
#: Hashed features, and buckets of form features after them.
HASHED, BUCKETS = 1 << 17, 8
#: A document is rejected if it is good with less than this probability, or abusive with at least that.
LEAST_QUALITY, MOST_ABUSE = 0.5, 0.5

INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]

#: For each form labeller: at most this share is good, from this share on bad, and words it needs.
FORMS = {
    "repeated words": (0.75, 0.9, 60),
    "doubled words": (0.02, 0.15, 8),
    "repeated passages": (0.05, 0.3, 20),
    "signs": (0.06, 0.12, 8),
    "capitals": (0.2, 0.5, 8),
    "words without letters": (0.05, 0.2, 8),
    "signs in a row": (0.01, 0.2, 8),
}

_UPPER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _per_row(found: W.Words, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1), np.cumsum(values, dtype=np.float64)])
    return sums[found.rows[1:]] - sums[found.rows[:-1]]


def _distinct(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """How many different values each row has."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return np.bincount(row[new], minlength=rows)


def forms(part: W.Slice, found: W.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share that each form labeller looks at, by row, and each row's number of words."""
    rows = len(found.rows) - 1
    count = np.diff(found.rows)
    many = np.maximum(count, 1)
    row = W.row_of(found.rows, np.arange(len(hashes)))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    starts = W.run_starts(found.rows, 5)
    runs = W.run_hashes(hashes, 5)[starts]
    passages = np.maximum(count - 4, 1)
    marks = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum([_SIGN[part.data], _UPPER[part.data]], axis=1)], axis=1)
    signs, capitals = marks[:, found.ends] - marks[:, found.starts]
    length = found.ends - found.starts
    size = np.maximum(_per_row(found, length), 1)
    expected = np.minimum(1, (200 / many) ** 0.5)
    return np.stack([
        1 - _distinct(row, hashes, rows) / many / expected,
        _per_row(found, same) / many,
        1 - np.maximum(_distinct(W.row_of(found.rows, starts), runs, rows), count < 5) / passages,
        _per_row(found, signs) / size,
        _per_row(found, capitals) / size,
        _per_row(found, signs == length) / many,
        _per_row(found, signs >= 2) / many,
    ], axis=1), count


def votes(shares: np.ndarray, count: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad, 0 for no opinion, by row and labeller."""
    good, bad, least = np.array(list(FORMS.values())).T
    return np.where(count[:, None] < least, 0, np.where(shares >= bad, -1, np.where(shares <= good, 1, 0)))


def posteriors(counts: dict[tuple[int, ...], int], start: dict[tuple[int, ...], float], rounds: int = 60) -> dict[tuple[int, ...], float]:
    """Probability of the positive class for every vote pattern, by expectation-maximisation.

    A labeller's votes are independent given the class. ``start`` holds first guesses.
    """
    if not counts:
        return {}
    patterns = np.array(list(counts), np.int64) + 1
    weight, true = np.array(list(counts.values()), float), np.array([start[v] for v in counts])
    columns = np.arange(patterns.shape[1])
    for _ in range(rounds):
        log = []
        for side in (1 - true, true):
            mass = weight * side
            tell = np.ones((patterns.shape[1], 3))
            for value in range(3):
                tell[:, value] += mass @ (patterns == value)
            tell /= tell.sum(axis=1, keepdims=True)
            log.append(np.log(mass.sum() + 1) + np.log(tell[columns, patterns]).sum(axis=1))
        true = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return dict(zip(counts, true.tolist()))


def features(part: W.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of every row with the rows' bounds, the form votes, and whether an insult occurs."""
    found = W.words(part, W.SPACED)
    shares, count = forms(part, found, W.span_hashes(part.data, found.starts, found.ends))
    plain = W.words(part, W.ALPHANUMERIC)
    row = W.row_of(plain.rows, np.arange(len(plain.starts)))
    whole = W.span_hashes(part.data, plain.starts, plain.ends)
    rows = len(count)
    keys = [row * (2 * HASHED) + (whole % HASHED).astype(np.int64)]
    for size in (4, 5, 6):
        long_ = plain.ends - plain.starts > size
        start = plain.starts[long_]
        keys.append(row[long_] * (2 * HASHED) + (W.mixed(W.span_hashes(part.data, start, start + size) + np.uint64(size)) % HASHED).astype(np.int64))
    level = np.clip(np.ceil(shares * 20), 0, BUCKETS - 1).astype(np.int64) + np.arange(len(FORMS)) * BUCKETS + HASHED
    keys.append((np.arange(rows)[:, None] * (2 * HASHED) + level).ravel())
    keys = np.unique(np.concatenate(keys))
    return keys % (2 * HASHED), np.searchsorted(keys, np.arange(rows + 1) * (2 * HASHED)), votes(shares, count), insulting(plain, whole)


def insulting(plain: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Whether an insult of the list occurs, by row."""
    return np.bincount(W.row_of(plain.rows, np.flatnonzero(np.isin(hashes, _insults()))), minlength=len(plain.rows) - 1) > 0


def _insults() -> np.ndarray:
    part = next(W.slices(pa.array(INSULTS)))
    found = W.words(part, W.ALPHANUMERIC)
    return W.span_hashes(part.data, found.starts, found.ends)


def _sums(weights: np.ndarray, index: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1), np.cumsum(weights[index])])
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.sqrt(np.maximum(np.diff(rows), 1))


def fit(index: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.3, shrink: float = 1e-5) -> np.ndarray:
    """Logistic regression on binary features with probabilities as labels; the last weight is the constant."""
    size = HASHED + len(FORMS) * BUCKETS
    weights, seen = np.zeros(size + 1), np.full(size + 1, 1e-8)
    scale = 1 / np.sqrt(np.maximum(np.diff(rows), 1))
    for _ in range(steps if len(labels) else 0):
        error = 1 / (1 + np.exp(-np.clip(_sums(weights, index, rows) + weights[-1], -30, 30))) - labels
        step = np.append(np.bincount(index, np.repeat(error * scale, np.diff(rows)), size), error.sum()) / len(labels) + shrink * weights
        seen += step * step
        weights -= rate * step / np.sqrt(seen)
    return weights


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch.column("text")):
            found = W.words(part, W.SPACED)
            given = votes(*forms(part, found, W.span_hashes(part.data, found.starts, found.ends)))
            plain = W.words(part, W.ALPHANUMERIC)
            insult = insulting(plain, W.span_hashes(part.data, plain.starts, plain.ends))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.last - part.first), pa.array(given.tolist(), pa.list_(pa.int32())), pa.array(insult)],
                ["doc_id", "votes", "insult"])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch.column("text")):
            index, rows, given, insult = features(part)
            own = batch.slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays(
                [own.column("abusive"), own.column("general"), pa.array(given.tolist(), pa.list_(pa.int32())), pa.array(insult),
                 pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(index.astype(np.int32)))],
                ["abusive", "general", "votes", "insult", "features"])


def _rows(index: np.ndarray, bounds: np.ndarray, picked: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of some rows only."""
    taken = [index[bounds[k]:bounds[k + 1]] for k in picked]
    return np.concatenate([np.zeros(0, index.dtype), *taken]), np.cumsum([0, *map(len, taken)])


def train(docs: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the quality scorer and of the abuse scorer.

    ``labels`` may give doc_id and toxic (1 or 0) for some of the documents.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    voted = storage.stored(texts.mapInArrow(_votes, "doc_id bigint, votes array<int>, insult boolean"), "votes")
    counts = {tuple(r.votes): r["count"] for r in voted.groupBy("votes").count().collect()}
    good = posteriors(counts, {v: 0.1 if -1 in v else 0.9 for v in counts})

    known = texts.sparkSession.createDataFrame([], "doc_id bigint, abusive int")
    if labels is not None:
        known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("abusive"))
    told = voted.select("doc_id", "insult").join(known, "doc_id", "left").groupBy("abusive", "insult").count().collect()
    vote = lambda abusive, insult: (0 if abusive is None else 2 * abusive - 1, int(insult))
    tally = {vote(r.abusive, r.insult): r["count"] for r in told}

    def drawn(total: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < round(min(1.0, sample / max(1, total)) * 1_000_000)

    some = known.where(drawn(sum(n for (a, _), n in tally.items() if a)))
    picked = texts.join(F.broadcast(some), "doc_id", "left").withColumn("general", drawn(sum(counts.values())))
    picked = picked.where("general or abusive is not null").select("text", "abusive", "general")
    table = picked.mapInArrow(_sampled, "abusive int, general boolean, votes array<int>, insult boolean, features array<int>").toArrow()
    if not table.num_rows:
        return fit(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0)), fit(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0))
    found = table.column("features").combine_chunks()
    bounds = found.offsets.to_numpy().astype(np.int64)
    index = found.flatten().to_numpy()
    given = [tuple(v) for v in table.column("votes").to_pylist()]
    formed = [k for k, g in enumerate(table.column("general").to_pylist()) if g and any(given[k])]
    quality = fit(*_rows(index, bounds, formed), np.array([good.get(given[k], 0.5) for k in formed]))

    told = [vote(a, i) for a, i in zip(table.column("abusive").to_pylist(), table.column("insult").to_pylist())]
    guess = {(a, i): 0.98 if a > 0 or i and a == 0 else 0.02 if a < 0 else 0.1 for a in (-1, 0, 1) for i in (0, 1)}
    abusive = posteriors(tally, guess, rounds=5)
    sure = [k for k, (a, i) in enumerate(told) if a != 0 or i or labels is None]
    return quality, fit(*_rows(index, bounds, sure), np.array([abusive[told[k]] for k in sure]))


def scored(docs: DataFrame, quality: np.ndarray, abuse: np.ndarray) -> DataFrame:
    """Adds to every document the probabilities that it is good and that it is abusive."""
    rows = carry.packed(docs, doc_id="bigint", text="string")
    schema = StructType([*rows.schema.fields, StructField("quality", DoubleType()), StructField("abuse", DoubleType())])
    both = docs.sparkSession.sparkContext.broadcast((quality.astype(np.float32), abuse.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column("text")):
                index, bounds, given, _ = features(part)
                chance = [1 / (1 + np.exp(-np.clip(_sums(w, index, bounds) + w[-1], -30, 30))) for w in both.value]
                chance[0] = np.where((given < 0).any(axis=1), chance[0], np.maximum(chance[0], LEAST_QUALITY))
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, chance)], names=schema.names)

    return rows.mapInArrow(run, schema)


def classified(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Every document with its scores and whether it is kept.

    ``docs`` has doc_id and text; other columns travel in ``row``. A text is
    only rejected for its quality if at least one labeller finds fault with it;
    so null, empty and very short texts stay.
    """
    kept = (F.col("quality") >= LEAST_QUALITY) & (F.col("abuse") < MOST_ABUSE)
    return scored(docs, *train(docs, labels)).withColumn("kept", kept)


def good_documents(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    return classified(docs, labels).where("kept").select(carry.unpacked(docs.columns, doc_id=F.col("doc_id"), text=F.col("text")))
