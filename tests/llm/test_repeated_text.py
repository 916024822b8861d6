"""Repeated byte strings against a count of every window."""

import hashlib
import random
from collections import Counter

import pytest

from fleetlake.llm.repeated_text import repeat_report


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(d, covered) if not c)
        edges = sum(1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1]))
        yield len(d), sum(covered), edges, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [400, 60])
def test_removed_bytes_equal_those_of_all_windows(spark, length):
    """Invented passages of every length around the limit, copied into texts of their own."""
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("ab cdéfgh\n") for _ in range(n))
    passages = [noise(n) for n in (length // 2, length - 1, length, length + 1, length + 150, 3 * length)]
    texts = [None, "", noise(length), noise(5 * length), "x" * (3 * length), "ab" * length]
    for _ in range(60):
        texts.append("".join(noise(rng.choice([0, 1, 30, length])) + rng.choice(passages)[rng.choice([0, 0, 1, 20]):]
                             for _ in range(rng.randint(1, 4))))
    texts += texts[-5:] + [texts[3] + "é", noise(length)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in repeat_report(docs, length).collect()} == dict(enumerate(plain(texts, length)))


def test_repeated_ids_and_rows(spark):
    long = "".join(chr(97 + i * i % 26) + str(i) for i in range(300))
    rows = [(1, long), (1, long), (1, "short"), (None, long), (2, "é" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeat_report(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in found) == [
        (0, len(long), len(long), 1), (1, 5, 0, 0), (1, len(long), len(long), 1), (1, len(long), len(long), 1), (2, 200, 0, 0)]
    assert repeat_report(docs.limit(0)).count() == 0
