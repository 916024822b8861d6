"""The classifier against labels that it hasn't seen. All texts are made up for the test."""

import random

from fleetlake.llm.quality import classified, good_documents, scored, train


def invented(rng, n):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_bad_and_abusive_documents_go(spark):
    rng = random.Random(2)
    rows, labels, expected = [], [], {}
    for i in range(1500):
        text = invented(rng, rng.randint(30, 150)).capitalize() + "."
        kind = i % 10
        if kind == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), " ".join([w for w in text.split()[:5] for _ in range(20)]), text.replace(" ", " *** ")])
        if kind == 1:
            words = text.split()
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "trash", "zzfoul" + rng.choice("abcd")]))
            text = " ".join(words)
        rows.append((i, text, "en", 0.5))
        expected[i] = kind > 1
        if i % 3 == 0:
            labels.append((i, int(kind == 1)))
    odd = [(5000, None), (5001, ""), (5002, "Yes."), (None, invented(rng, 50)), (3, invented(rng, 50)), (5003, invented(rng, 60000))]
    docs = spark.createDataFrame(rows + [(i, t, None, None) for i, t in odd], "doc_id long, text string, lang string, quality double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.kept for r in classified(docs, known).collect()}
    held_out = [i for i in expected if i % 3]
    assert sum(found[i] == expected[i] for i in held_out) >= 0.97 * len(held_out)
    assert sum(not found[i] for i in held_out if expected[i]) <= 0.01 * len(held_out)
    assert all(found[i] for i in (5000, 5001, 5002, None, 5003))
    kept = good_documents(docs, known)
    assert kept.columns == docs.columns
    assert good_documents(docs.limit(0), known).count() == 0
    assert good_documents(docs.limit(50)).count() > 30


def test_few_labels_are_all_used(spark):
    """One document in 25 has a label, and the sample is much smaller than the table."""
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, invented(rng, 8) + " zzfoul qqvile xxrotten" * (i % 2)) for i in range(5000)], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(0, 5000, 25)], "doc_id long, toxic int")
    found = scored(docs, *train(docs, known, sample=200)).select("doc_id", "abuse").collect()
    assert sum((r.abuse >= 0.5) == (r.doc_id % 2 == 1) for r in found) >= 0.97 * len(found)
