"""Mixes text sources to target weights by repeating documents.

Every source gets a target number of words. Its repetition rate is that target
divided by the words it has: each document goes into the mix as often as the
whole part of the rate says, plus once more with a probability equal to the
rest. A hash of the document draws that last copy, so the same documents always
give the same mix, whatever the partitions.

With few or very unequal documents, one draw may miss the target by a lot.
So several seeds are tried per source, each a full draw of all its documents,
and the one that comes nearest to the target is used.

Only sums reach the driver. A source's words and draws are summed before the
shuffle, so one that holds most documents costs its tasks no more than others.

Null texts have no words; null counts as a source of its own, ordered last.
Documents without an id are drawn by their text, so equal ones are drawn alike.
An empty table gives an empty mix, and further columns are kept whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import carry
from fleetlake.operators.ranking import number_rows
from fleetlake.sources import storage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a multiple of all words there are.
SHARE = 1.5
#: No source is repeated more often than this.
MOST = 2
#: Seeds tried per source.
DRAWS = 16

_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"[{_SPACE}]+"))).otherwise(0).cast("long")


def _drawn(key: Column, seed: Column, probability: Column) -> Column:
    """Whether a key is drawn: true for the given share of all keys, independently for each seed."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) < probability * (1 << 53)


def _level(sources: DataFrame, share: float, most: float) -> float:
    """Words per unit of weight, such that all targets add up to the wanted share.

    Starts with an even level and raises it by what sources at their limit can't
    take, until no further source reaches its limit.
    """
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if share >= most:
        return math.inf
    level = share * (total or 0) / (weight or 1)
    while True:
        limited = F.col("source_size") * most <= F.col("weight") * level
        full, rest = sources.agg(F.sum(F.when(limited, F.col("source_size"))), F.sum(F.when(~limited, F.col("weight")))).first()
        raised = (share * total - most * (full or 0)) / rest if rest else level
        if raised <= level:
            return level
        level = raised


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words wanted from every source: source, source_size and target, for a table with source and size."""
    sums = storage.stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    places = number_rows(sums, [], [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    sources = storage.stored(places.select("source", "source_size", weight.alias("weight")), "sources")
    level = _level(sources, share, most)
    return sources.select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("weight") * level).alias("target"))


def _joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the columns of its source to every row; null is a source too."""
    sources = sources.withColumnRenamed("source", "named")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def copies(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, draws: int = DRAWS,
) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, text and source. Returns these three, size (the text's
    words), source_size, target and copies; all other columns are in the struct ``row``.
    """
    docs = carry.packed(docs, doc_id="long", text="string", source="string").withColumn("size", word_count(F.coalesce("text", F.lit(""))))
    key = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text")).alias("key")
    sizes = storage.stored(docs.select("source", "size", key), "sizes")

    sources = targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = storage.stored(sources.withColumn("whole", F.floor(rate)).withColumn("rest", rate - F.col("whole")), "sources")

    sums = [F.sum(F.when(_drawn(F.col("key"), F.lit(k), F.col("rest")), F.col("size")).otherwise(0)).alias(f"draw{k}") for k in range(draws)]
    drawn = _joined(sizes, sources.select("source", "rest")).groupBy("source").agg(*sums)
    missed = [F.struct(F.abs(F.col("target") - F.col("whole") * F.col("source_size") - F.col(f"draw{k}")), F.lit(k).alias("seed"))
              for k in range(draws)]
    seeds = _joined(drawn, sources).select(
        "source", "source_size", "target", "whole", "rest", F.array_min(F.array(*missed))["seed"].alias("seed"))
    once_more = _drawn(key, F.col("seed"), F.col("rest")).cast("long")
    return _joined(docs, storage.stored(seeds, "sources")).withColumn("copies", F.col("whole") + once_more).drop("whole", "rest", "seed")


def mixture(docs: DataFrame, **plan) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, with all columns of ``docs``."""
    repeated = copies(docs, **plan).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(carry.unpacked(docs.columns, **{c: F.col(c) for c in ("doc_id", "text", "source")}))
