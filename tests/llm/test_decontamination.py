"""Benchmark passages against a plain comparison of word windows."""

import hashlib
import random
import re

import pytest

from fleetlake.llm.decontamination import contamination, find_passages, without_benchmark


def word_list(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    words, hit, found = word_list(text), set(), set()
    for item, passage in items:
        own = word_list(passage)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up():
    """Invented texts: few different words, so that windows share many blocks."""
    rng = random.Random(3)
    text = lambda n, k: " ".join(rng.choice(["Aa", "b", "cé", "d7", "e"][:k]) + rng.choice(["", ",", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 3, 9, 10, 11, 40]), rng.choice([2, 5]))) for i in range(1, 25)]
    items += [(30, None), (31, "solo"), (32, items[5][1]), (2, text(20, 5))]
    docs = [text(rng.choice([0, 2, 15, 300, 3000]), 5) for _ in range(40)]
    docs += [None, "", "solo", "x solo.x", items[3][1], "z " * 700 + (items[7][1] or ""), "b " * 5000]
    return docs, items


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_hits_equal_those_of_all_windows(spark, block_bytes):
    texts, items = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(docs, benchmark, block_bytes=block_bytes).collect()
    expected = [plain(t, items) for t in texts]
    assert {r.doc_id: (r.n_words, sum(h.end - h.start for h in r.hits), len(r["items"])) for r in rows} == {
        i: e[:3] for i, e in enumerate(expected)}
    if block_bytes > 300:
        assert {r[0]: tuple(r[1:]) for r in contamination(docs, benchmark).collect()} == dict(enumerate(expected))


def test_filter_keeps_clean_rows_with_all_columns(spark):
    docs = spark.createDataFrame([("x", 1, "say one two three", "p"), ("y", None, "clean", None), ("y", 2, None, "q")],
                                 "hits string, doc_id long, text string, row string")
    benchmark = spark.createDataFrame([(1, "one, two")], "item_id long, text string")
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {("y", None, "clean", None), ("y", 2, None, "q")}
    assert without_benchmark(docs, benchmark.limit(0)).count() == 3
    assert without_benchmark(docs.limit(0), benchmark).count() == 0
