"""Row numbering that holds up when one group holds a large share of the rows.

A window partitioned by a key sends every row of that key to one task.  Here
the rows are range-partitioned on (keys, order) instead, so a hot key spreads
over many partitions.  Each partition reports, per key, how many rows it holds;
a small aggregate turns those counts into offsets that are joined back.  The
result equals ``row_number()`` over ``Window.partitionBy(keys).orderBy(order)``.

The rows are tagged with their partition and position once, behind a reliable
checkpoint: both consumers (the per-partition counts and the join back) then
read the same partitions, so the positions agree even if an executor is lost
and upstream shuffles are re-run in another order.

For top-k per group, use ``top_per_group``: ``row_number() <= k`` is planned as a
``WindowGroupLimit`` that keeps at most k rows per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.storage import ensure_checkpoint_dir, stored


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "row_number",
    group_size: str | None = None,
) -> DataFrame:
    """Adds a 1-based ``name`` column numbering rows within each key by ``order``.

    ``order`` must be a total order within a key (end it with a unique column).
    With ``group_size`` set, that column receives the number of rows in the key.
    An empty ``keys`` numbers the whole frame without moving it to one task.
    """
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(*key_cols, *order).sortWithinPartitions(*key_cols, *order)
    tagged = ranged.withColumn("__nr_part", F.spark_partition_id()).withColumn(
        "__nr_pos", F.monotonically_increasing_id()
    )
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("__nr_part", *keys).agg(
        F.min("__nr_pos").alias("__nr_first"), F.count(F.lit(1)).alias("__nr_n")
    )
    before = Window.partitionBy(*key_cols).orderBy("__nr_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("__nr_before", F.coalesce(F.sum("__nr_n").over(before), F.lit(0)))
    if group_size:
        counts = counts.withColumn("__nr_size", F.sum("__nr_n").over(Window.partitionBy(*key_cols)))
    same = F.col("__nr_part") == F.col("__nr_in")
    for k in keys:
        counts = counts.withColumnRenamed(k, f"__nr_key_{k}")
        same = same & F.col(k).eqNullSafe(F.col(f"__nr_key_{k}"))
    joined = tagged.join(counts.withColumnRenamed("__nr_part", "__nr_in"), same).drop("__nr_in", *(f"__nr_key_{k}" for k in keys))
    out = joined.withColumn(
        name, (F.col("__nr_pos") - F.col("__nr_first") + F.col("__nr_before") + 1).cast("int")
    )
    if group_size:
        out = out.withColumn(group_size, F.col("__nr_size").cast("long"))
    return out.drop("__nr_part", "__nr_pos", "__nr_first", "__nr_n", "__nr_before", "__nr_size")


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows of each key by ``order``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k; planned as a bounded top-k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running(
    df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None, lasts: dict[str, Column] | None = None,
) -> DataFrame:
    """Adds what the rows before each row of the same key add up to, or last said.

    ``sums`` names totals of a number over all earlier rows, 0 if there are none.
    ``lasts`` names the latest value that isn't null; a struct tells a null value from
    none. Earlier rows are those smaller by ``order``, which must be unique within a
    key. Keys must not be null.

    As in ``number_rows``, ranges of rows are handled apart and then told what came
    before them, so a key with very many rows is spread over many tasks.
    """
    sums, lasts = sums or {}, lasts or {}
    place = F.struct(*order)
    columns = sums | {c: F.when(v.isNotNull(), F.struct(place.alias("at"), v.alias("value"))) for c, v in lasts.items()}
    ranged = df.withColumns(columns).repartitionByRange(*keys, *order)
    part = [*keys, "__part"]
    tagged = stored(ranged.withColumn("__part", F.spark_partition_id()), "running")
    total = {c: (F.sum if c in sums else F.max) for c in columns}
    earlier_parts = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.groupBy(*part).agg(*(f(c).alias(c) for c, f in total.items())).select(
        *part, *(f(c).over(earlier_parts).alias(f"__{c}") for c, f in total.items()))
    earlier_rows = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumns({c: f(c).over(earlier_rows) for c, f in total.items()}).join(before, part)
    return rows.withColumns({
        c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"__{c}"), F.lit(0)) if c in sums
        else F.coalesce(c, f"__{c}")["value"] for c in columns
    }).drop("__part", *(f"__{c}" for c in columns))
