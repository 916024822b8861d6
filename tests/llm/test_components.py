"""Candidates that share a bucket are compared once, and grouped by the links found."""

from pyspark.sql import functions as F

from fleetlake.llm.components import bucket_groups


def test_no_pair_is_compared_twice(spark):
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "a")], "node long, text string")
    compared = []

    def similar(pairs):
        compared.extend((r.node, r.root) for r in pairs.collect())
        return pairs.where("a_text = b_text").select("node", "root")

    found = bucket_groups(
        texts.select("node", F.lit(7).cast("bigint").alias("bucket")), lambda rows: rows.withColumn("size", F.lit(1)), lambda a, b: F.lit(True),
        lambda nodes: texts.join(nodes, "node", "left_semi"), similar)
    assert {tuple(r) for r in found.collect()} == {(4, 1), (3, 2)}
    assert sorted(compared) == [(2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3)]
