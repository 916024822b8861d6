r"""Finds personal data in texts with Spark's own functions only.

Strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers. Other spans only resemble them: a phone number without a country code,
an address written with "(at)". Four labellers vote on every such candidate:

- the strict rules (regex): it keeps all rules, or breaks a checksum;
- lists (gazetteer): known mail domains, card issuers and area codes, or dates;
- the words before it (context): "call", "e-mail", "card", or "version", "page";
- its grouping (shape): how people usually write such a number.

No one has labelled the candidates. Expectation-maximisation estimates from the
agreement of the votes how reliable each labeller is for each kind, and how
probable each pattern of votes makes personal data. With these probabilities as
labels, a linear classifier over the candidates' features is fitted; spans that
it accepts are added to those of the strict rules, which always stay.

Only counts of vote patterns and of features reach the driver; both are bounded
by the number of labellers and features, whatever the corpus.

Every regular expression runs in time proportional to the text: a match starts
where a run of its characters starts or where the last match ended, and
repetitions don't backtrack.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources import storage

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. \G: where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

#: Patterns of candidates.
LOOSE = {
    "email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[a-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
    "number": r"(?<![A-Za-z0-9.=_-])[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![A-Za-z0-9_=])",
}
DOMAINS = r"(?i)(com|org|net|edu|gov|info|de|fr|es|uk|io|eu)$"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
AREA = r"^(1?[2-9][0-9]{2}[2-9][0-9]{6})$"
DATES = r"^(19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}|^[0-9]{1,2}[-. ][0-9]{1,2}[-. ](19|20)[0-9]{2}"
CUES = r"(?i)(phone|tel|call|fax|mobile|whatsapp|sms|mail|contact|reach|write|card|visa|amex|credit|account|telefon|anruf|karte|appel|carte|llam|correo|tarjeta)[^\n]{0,20}$"
OTHER_CUES = r"(?i)(version|isbn|issn|doi|page|section|chapter|figure|table|order|invoice|item|release|build|patent|rfc)[^\n]{0,12}$"
GROUPED = r"^(\+?[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{4}([ -][0-9]{4}){3}$"

LABELLERS = ("rules", "lists", "context", "shape")
#: Added spans need at least this probability.
ACCEPT = 0.9
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,found:string,before:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match with its place in code points and the text before it, from the pieces between matches."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found"),
                        F.right(pair["piece"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _keeps_rules(kind: str) -> Callable[[Column], Column]:
    """What the strict pattern of a kind leaves to check on a span."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(OCTETS),
        "card": lambda s: F.length(_digits(s["found"])).between(12, 19) & F.call_function("luhn_check", _digits(s["found"])),
        "phone": lambda s: F.length(_digits(s["found"])).between(9, 15),
    }[kind]


def strict_spans(text: Column) -> Column:
    """All spans that keep the strict rules, by start and then by kind."""
    none = F.array().cast(_SPAN)
    mark = {"email": "@", "ip": ".", "phone": "+"}
    kinds = []
    for kind in KINDS:
        spans = F.filter(_matches(text, STRICT[kind], kind), _keeps_rules(kind))
        kinds.append(F.when(F.contains(text, F.lit(mark[kind])), spans).otherwise(none) if kind in mark else spans)
    return _ordered(F.concat(*kinds))


def _ordered(spans: Column) -> Column:
    rank = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def candidates(text: Column) -> Column:
    """Everything that resembles personal data, with the labellers' votes and the features of the classifier."""
    none = F.array().cast(_SPAN)
    mail = F.when(F.contains(text, F.lit("@")) | text.rlike(r"(?i)[(\[]at[)\]]"), _matches(text, LOOSE["email"], "email")).otherwise(none)
    numbers = F.filter(_matches(text, LOOSE["number"], "phone"), lambda s: F.length(_digits(s["found"])).between(7, 19))

    def judged(s: Column) -> Column:
        digits, size = _digits(s["found"]), F.length(_digits(s["found"]))
        is_mail, is_card = s["kind"] == "email", size >= 12
        kind = F.when(is_mail, "email").when(is_card & ~s["found"].startswith("+"), "card").otherwise("phone")
        ip = s["found"].rlike(OCTETS)
        rules = _vote((is_mail & F.contains(s["found"], F.lit("@"))) | ip | (s["found"].startswith("+") & size.between(9, 15))
                      | (~is_mail & is_card & F.call_function("luhn_check", digits)), ~is_mail & is_card & ~F.call_function("luhn_check", digits))
        date = ~is_mail & s["found"].rlike(DATES)
        listed = F.when(is_mail, s["found"].rlike(DOMAINS)).otherwise((is_card & digits.rlike(ISSUERS)) | digits.rlike(AREA))
        lists = _vote(listed & ~date, date)
        context = _vote(s["before"].rlike(CUES), s["before"].rlike(OTHER_CUES))
        shape = _vote(is_mail | s["found"].rlike(GROUPED), ~is_mail & ~ip & ~is_card & ~s["found"].rlike("[ ()-]"))
        votes = dict(zip(LABELLERS, (rules, lists, context, shape)))
        features = F.array(*(F.concat_ws(":", F.lit(n), kind, v.cast("string")) for n, v in votes.items()),
                           F.concat_ws(":", F.lit("digits"), kind, F.least(size, F.lit(20)).cast("string")))
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.array(*votes.values()).alias("votes"), features.alias("features"))

    return F.transform(F.concat(mail, numbers), judged)


def vote_probabilities(counts: Iterable[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability of personal data for each kind and pattern of votes, by expectation-maximisation.

    ``counts`` has (kind, votes, how often). It starts from the balance of votes;
    a labeller's reliability is how often it votes so on true and on other spans.
    """
    out = {}
    rows = list(counts)
    for kind in {k for k, _, _ in rows}:
        own = {v: n for k, v, n in rows if k == kind}
        true = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in own}
        for _ in range(rounds):
            mass = [sum(n * (p if side else 1 - p) for (v, n), p in zip(own.items(), true.values())) for side in (0, 1)]
            share = (mass[1] + 1) / (sum(mass) + 2)
            tell = [[{x: (sum(n * (true[v] if side else 1 - true[v]) for v, n in own.items() if v[k] == x) + (2 if x == (1, -1)[1 - side] else 1))
                      / (mass[side] + 4) for x in (-1, 0, 1)} for k in range(len(LABELLERS))] for side in (0, 1)]
            odds = {v: math.log(share / (1 - share)) + sum(math.log(tell[1][k][x] / tell[0][k][x]) for k, x in enumerate(v)) for v in own}
            true = {v: 1 / (1 + math.exp(-max(-30, min(30, o)))) for v, o in odds.items()}
        out |= {(kind, v): p for v, p in true.items()}
    return out


def _chosen(cases: list[tuple[Column, float]], otherwise: float) -> Column:
    return F.coalesce(*(F.when(c, F.lit(v)) for c, v in cases), F.lit(otherwise))


def feature_weights(judged: DataFrame, probability: dict) -> tuple[dict[str, float], float]:
    """Log odds of every feature, and of personal data as such, with the votes' probabilities as labels."""
    if not probability:
        return {}, -30.0
    true = _chosen([((F.col("kind") == k) & (F.col("votes") == F.array(*map(F.lit, v))), p) for (k, v), p in probability.items()], 0.5)
    sums = judged.withColumn("true", true).select("true", F.explode(F.concat(F.array(F.lit("")), "features")).alias("feature"))
    rows = {r.feature: (r.yes, r.no) for r in sums.groupBy("feature").agg(
        F.sum("true").alias("yes"), F.sum(1 - F.col("true")).alias("no")).collect()}
    yes, no = rows.pop("")
    weights = {f: math.log((a + 1) / (yes + 2)) - math.log((b + 1) / (no + 2)) for f, (a, b) in rows.items()}
    return weights, math.log((yes + 1) / (no + 1))


def personal_data(docs: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Per document the spans of the strict rules, and all spans with those that the classifier adds.

    ``docs`` has doc_id and text (null: empty); other columns are ignored. Spans
    are (kind, start, end) in code points, ordered by start and then by kind.
    An added span never overlaps one of the strict rules.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = storage.stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), slim(strict_spans(text)).alias("strict"), candidates(text).alias("candidates")), "spans")
    judged = found.select(F.explode("candidates").alias("c")).select("c.*")
    counts = judged.groupBy("kind", "votes").count().collect()
    weights, base = feature_weights(judged, vote_probabilities((r.kind, tuple(r.votes), r["count"]) for r in counts))

    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map(F.lit(""), F.lit(0.0))
    score = lambda c: F.aggregate(c["features"], F.lit(base), lambda total, f: total + F.coalesce(table[f], F.lit(0.0)))
    clear = lambda c: ~F.exists("strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    added = slim(F.filter("candidates", lambda c: (score(c) >= math.log(accept / (1 - accept))) & clear(c)))
    return found.select("doc_id", "strict", _ordered(F.concat("strict", added)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: strict spans of each kind, their digest, and all spans as kind:start:end joined by commas."""
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return personal_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(line("strict"), 256).alias("base_sha256"), line("spans").alias("spans"))
