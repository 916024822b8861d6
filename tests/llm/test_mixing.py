"""The mix against targets reshared step by step and copies counted by hand."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.llm.mixing import copies, mixture

SCHEMA = "doc_id long, text string, source string, size string, row int"


def reshared(sizes, weights, share, most):
    """Targets by handing on, round after round, what sources at their limit can't take."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, still = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-6 and still:
        unit = left / sum(weight[s] for s in still)
        for s in still:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in still)
        for s in list(still):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                still.discard(s)
    return target


def made_up_documents():
    """Invented texts of very unequal sources; one of them holds a third of all documents."""
    rng = random.Random(3)
    names = ["hot"] * 10 + [f"s{i}" for i in range(17)] + ["é", "z", "Z", "", None, "\U0001F600", "～"]
    rows = [(i, rng.choice(" \t\n\x0b").join(["w x"] * int(rng.paretovariate(1.1) * 20)), rng.choice(names), "s", i) for i in range(1500)]
    return rows + [(5000, None, "s1", None, 0), (5001, " \n ", "empty", None, 0), (5002, "", "s2", None, 0), (None, "a b", "s3", None, 0)]


def test_targets_and_copies(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = copies(docs).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes = defaultdict(int)
    for i, _, source, *_ in rows:
        sizes[source] += words[i]
    expected = reshared(sizes, (3, 1, 2), 1.5, 2)
    taken = defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(expected[r.source], abs=1e-6)
        assert r.copies in (int(r.target / max(1, r.source_size)), int(r.target / max(1, r.source_size)) + 1, 2)
        taken[r.source] += r["size"] * r.copies
    for source, target in expected.items():
        largest = max((words[i] for i, _, s, *_ in rows if s == source), default=0)
        assert abs(taken[source] - target) <= max(0.03 * target, largest / 2)
    assert sum(expected.values()) == pytest.approx(1.5 * sum(sizes.values()))

    mixed = mixture(docs.repartition(7))
    assert mixed.columns == docs.columns
    assert Counter(tuple(r) for r in mixed.collect()) == Counter({
        row: n for row in rows for r in found if r.doc_id == row[0] and (n := r.copies)})


def test_other_shares_and_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert copies(none).count() == mixture(none).count() == 0
    docs = spark.createDataFrame([(1, "a b", None, "", 0), (1, "a b", None, "", 0), (2, None, "x", "", 0)], SCHEMA)
    assert mixture(docs, share=3.0, most=3).count() == 6
    assert [r.copies for r in copies(docs, share=0.5).where("doc_id = 1").collect()] in ([0, 0], [1, 1])
    assert copies(docs.where("doc_id = 2")).first().copies == 0
