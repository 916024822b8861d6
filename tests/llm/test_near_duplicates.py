"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random
import re

from fleetlake.llm.components import components
from fleetlake.llm.near_duplicates import near_duplicates, one_of_each_group


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def reachable(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: top(n) for n in nodes}


def made_up_texts():
    """Invented word sequences: families of edited copies, exact copies and unrelated texts."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    texts = [None, "", "  \n ", "one two", "ONE  two", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([30, 80, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 9)):
            edited = list(base)
            for _ in range(rng.randint(0, 5)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" \n".join(edited))
            base = edited if rng.random() < 0.5 else base
    texts.append("x " * 30000)
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i * 3 + 1, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, bands string")
    sets = {i * 3 + 1: shingle_set(t) for i, t in enumerate(texts)}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= 75 * len(sets[a] | sets[b])

    expected = reachable(list(sets), linked)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in rows.items()} == {
        k: (len(s), expected[k], expected[k] == k) for k, s in sets.items()}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in expected.items() if k == v}


def test_rows_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (9, "a b c d e")], schema)
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_long_chains_have_one_component(spark):
    chain = [(i, i + 1) for i in range(50)] + [(70, 60), (60, 80), (5, 5), (None, 3)]
    found = components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(1, 51)}, 70: 60, 80: 60}
