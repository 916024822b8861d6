"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.links import components
from fleetlake.sources import storage


def _crowded(buckets: DataFrame) -> DataFrame:
    """Rows (node, bucket) of buckets with at least two different nodes. Only these two columns are shuffled, once."""
    same = Window.partitionBy("bucket")
    rows = buckets.select("bucket", "node").where("bucket is not null").withColumns(
        {"low": F.min("node").over(same), "high": F.max("node").over(same)})
    return rows.where("low < high").select("bucket", "node")


def bucket_groups(
    buckets: DataFrame,
    described: Callable[[DataFrame], DataFrame],
    alike: Callable[[str, str], Column],
    texts_of: Callable[[DataFrame], DataFrame],
    similar: Callable[[DataFrame], DataFrame],
    apart: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Groups nodes linked by similar texts, where nodes that share a bucket are candidates.

    ``buckets`` has node and bucket. ``described`` adds to such rows whatever
    ``alike`` reads: it says for the rows aliased by two names whether their texts
    may be similar at all. ``texts_of`` gives node and text for a table of nodes,
    and ``similar`` keeps the pairs (node, root, a_text, b_text) that really are,
    as (node, root).

    Rows without any such partner in their bucket go first, so that texts are read
    and moved only for nodes that may have a link. Then every node is compared with
    the smallest node of all its buckets. Nodes that are still apart from the
    group of another bucket's smallest node are compared with that node, and those that
    remain apart with all nodes of the bucket in other groups. So no candidate pair
    is left undecided but those already grouped, and a large group of copies isn't
    expanded into pairs.

    Many nodes may be near a large group and yet have no link to it. Comparing each of
    them with the whole group can be avoided by ``apart``: from a table of node,
    part (its group), open (whether it needs comparing) and text, it gives all pairs
    (node, root) of different groups that can still be similar, with one of them open.
    Returns (node, root) as ``components`` does.
    """
    def partnered() -> DataFrame:
        bucketed = storage.stored(described(_crowded(buckets)), "buckets")
        about = [c for c in bucketed.columns if c not in ("node", "bucket")]
        paired = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") != F.col("b.node")) & alike("a", "b")
        rows = storage.stored(bucketed.alias("a").join(bucketed.alias("b"), paired, "left_semi"), "buckets")
        return rows.join(rows.groupBy("bucket").agg(F.min(F.struct("node", *about)).alias("first")), "bucket")

    members = storage.result_of(partnered, "buckets").withColumn("root", F.col("first.node"))
    texts = storage.stored(texts_of(members.select("node").distinct().hint("merge")), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("node").alias(k), F.col("text").alias(t)) for k, t in (("node", "a_text"), ("root", "b_text")))
        return storage.stored(similar(pairs.join(a.hint("merge"), "node").join(b.hint("merge"), "root").select("node", "root", "a_text", "b_text")), "links")

    def part_of(found: DataFrame, key: str, part: str) -> DataFrame:
        return found.select(F.col("node").alias(key), F.col("root").alias(part))

    def grown(found: DataFrame, links: DataFrame) -> DataFrame:
        return found if links.isEmpty() else components(found.unionAll(links))

    near_root = members.alias("a").where(alike("a", "a.first") & (F.col("node") > F.col("root")))
    near_root = storage.stored(
        near_root.select("node", "root", F.min("root").over(Window.partitionBy("node")).alias("least")).distinct(), "links")
    found = components(confirmed(near_root.where("root = least").select("node", "root")))
    parted = near_root.where("root != least").join(part_of(found, "node", "part"), "node", "left").join(part_of(found, "root", "home"), "root", "left")
    found = grown(found, confirmed(parted.where(F.coalesce("part", "node") != F.coalesce("home", "root")).select("node", "root")))

    same = Window.partitionBy("bucket")
    others = members.drop("first").join(part_of(found, "node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    others = others.withColumn("home", F.max(F.when(F.col("node") == F.col("root"), F.col("part"))).over(same))
    others = others.withColumn("divided", F.max(F.col("part") != F.col("home")).over(same)).where("divided").drop("divided")
    if apart:
        nodes = storage.stored(others.groupBy("node", "part").agg(F.max(F.col("part") != F.col("home")).alias("open")), "nodes")
        return grown(found, confirmed(apart(nodes.join(texts.hint("merge"), "node"))))
    others = storage.stored(others, "buckets")
    rest = others.where("part != home").alias("a").join(
        others.where("node != root").alias("b"),
        (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.part") != F.col("b.part")) & alike("a", "b"))
    return grown(found, confirmed(rest.select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("root")).distinct()))
