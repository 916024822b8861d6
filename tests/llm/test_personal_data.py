"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from fleetlake.llm.personal_data import personal_data_report, vote_probabilities

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    spans = []
    for rank, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), rank, m.end(), kind))
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]


def test_strict_spans_equal_the_plain_rules(spark):
    rng = random.Random(8)
    bits = ["a.b@c.de", "x_y@h.org_z@i.com", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.255", "4012888888881881",
            "4012 8888-8888 1881", "4012888888881882", "+1 (302) 555-8032", "+12", "+1 ((((", "é🙂", "\n", " ", "-", ".", "7", "a@b", "%@x-.y.z"]
    texts = [None, "", "9" * 30000, "a" * 30000 + "@", "+1" + "(" * 5000, "1 " * 20000]
    texts += ["".join(rng.choice(bits) + rng.choice(["", " ", "x"]) for _ in range(rng.choice([1, 4, 30]))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, strict string")
    rows = {r.doc_id: r for r in personal_data_report(docs).collect()}
    for i, text in enumerate(texts):
        spans = plain(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:200]
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == tuple(
            sum(s.startswith(k + ":") for s in spans) for k in RULES)
        assert set(spans) <= set((rows[i].spans or "").split(",")) or not spans
    assert personal_data_report(docs.limit(0)).count() == 0


def test_labellers_agreement_adds_spans(spark):
    """Phone numbers without a country code are added, dates and versions are not."""
    texts = ["please call (302) 555-8032 now"] * 20 + ["mail me: ann (at) example (dot) com"] * 5 + ["on 2024-05-06 12 it"] * 20
    texts += ["phone +1 (302) 555-8032"] * 20 + ["version 1.20.300.4000.1"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data_report(docs).collect()}
    assert spans[0] == "phone:12:26"
    assert spans[30] == "" and spans[66] == ""
    assert spans[20] == "email:9:35"


def test_reliable_labellers_decide():
    counts = [("phone", (1, 1, 0, 1), 50), ("phone", (-1, -1, 0, -1), 50), ("phone", (1, 1, 0, -1), 5), ("phone", (0, 0, 1, 0), 3)]
    found = vote_probabilities(counts)
    assert found["phone", (1, 1, 0, 1)] > 0.95 > 0.05 > found["phone", (-1, -1, 0, -1)]
