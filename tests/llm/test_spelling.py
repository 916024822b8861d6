"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from fleetlake.llm.spelling import LONG, variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, c in enumerate(a) if b[i] != c), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(words, ratio=10):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in near.items()}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def made_up_words():
    """Invented words: edited copies, few letters, repeated letters, and words around the length limit."""
    rng = random.Random(8)
    words = {}
    for letters in ("ab", "abcdé", "abcdefghijklmnopqrstuvwxyzÀÿ"):
        for _ in range(150):
            word = "".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9, 12, 20, LONG - 1, LONG, LONG + 1])))
            for _ in range(rng.randint(0, 6)):
                words[word] = rng.choice([2, 3, 30, 35, 400, 5000])
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1:]
                word = word.ljust(7, "a")
    return words | {"a" * n: 10 ** (n % 5 + 1) for n in (7, 8, 9, 11, 62, 63, 64, 65, 66, 3000, 3001)}


def test_variants_equal_those_of_all_pairs(spark):
    words = made_up_words()
    found = variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)).collect()
    assert len(found) == len(words)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == plain_variants(words)
    assert variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Straße, STRASSE strasse\n12 naïveté x", "ÀÉÎÕÜÿa àéîõüÿa straßE-naïveté", "z" * 50000, "z" * 50000 + "Āabcdefg"]
    rows = spark.createDataFrame([(t, "") for t in texts] * 2, "text string, word string")
    expected = Counter({"strasse": 4, "naïveté": 4, "ÀÉÎÕÜÿa": 2, "àéîõüÿa": 2, "z" * 50000: 4, "abcdefg": 2})
    assert {r.word: r.n for r in word_counts(rows).collect()} == expected
