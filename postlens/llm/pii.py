"""Find personal data in texts with built-in Spark functions only.

Emails, IP addresses, card and phone numbers have exact forms. Credentials do
not: any long run of letters and digits may be one. For these, three weak
labelers vote on every candidate: a regular expression on its shape, a gazetteer
of issuers' prefixes and field names, and the punctuation before it. Nobody
labels the votes; expectation-maximisation estimates how reliable each labeler is
and how likely each candidate is a credential. These likelihoods then train the
final classifier, a naive Bayes over votes, length and share of digits.

Texts are read once. Candidates are reduced to a small code for their features, so
training sees one count per code, a table whose size does not depend on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import let, stored


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A kind of data with an exact form. ``valid`` drops matches that only look right."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A match may start only where a run of its characters starts or the last match
#: ended, and runs are never given back: long runs take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", lambda v: F.length(_digits(v)).between(16, 19) & passes_luhn(_digits(v))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
)

#: Matches of one text whose places are summed up together.
SPANS_AT_ONCE = 256

SECRET = "secret"
SECRET_PATTERN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+"
#: Characters before a candidate that the labelers see.
CONTEXT = 24
#: Labelers of credentials, each a pattern over "context, line feed, candidate".
LABELERS = (
    r"\n(?:[0-9a-f]{16,}|[A-Z0-9]{16,})$",
    r"\n(?:AKIA|ASIA|AIza)|(?<![A-Za-z0-9])(?:gh[opsu]|sk|pk|xox[abprs])[_-](?:live_|test_|proj-)?\n|(?i:password|passwd|pwd|token|secret|api.?key|credential)[^A-Za-z0-9]*\n",
    r"[=:]\s*[\"']?\n",
)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``array<struct<start, end, value>>``, in code points, end exclusive."""

    def step(found: Column, gaps: Column, done: Column, i: Column) -> Column:
        start = done["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place(found: Column, gaps: Column) -> Column:
        # Spans are listed block by block, so that a growing list is copied within its block only.
        none = F.array().cast("array<struct<start:int,end:int,value:string>>")
        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / SPANS_AT_ONCE).cast("int"))
        members = lambda b: F.sequence(b * SPANS_AT_ONCE, F.least((b + 1) * SPANS_AT_ONCE, F.size(found)) - 1)
        length = lambda total, i: total + F.length(F.get(gaps, i)) + F.length(F.get(found, i))
        lengths = F.transform(blocks, lambda b: F.aggregate(members(b), F.lit(0), length))

        def spans(lengths: Column, b: Column) -> Column:
            at = F.aggregate(F.slice(lengths, F.lit(1), b), F.lit(0), lambda total, n: total + n)
            start = F.struct(at.alias("at"), none.alias("spans"))
            return F.aggregate(members(b), start, lambda done, i: step(found, gaps, done, i), lambda done: done["spans"])

        return let(lengths, lambda lengths: F.flatten(F.transform(blocks, lambda b: spans(lengths, b))))

    def search(found: Column) -> Column:
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: place(found, gaps)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), search)


def feature_code(text: Column, span: Column) -> Column:
    """Votes, length and share of digits of a candidate as one number below 1,000."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    seen = F.concat(before, F.lit("\n"), span["value"])
    votes = sum(F.when(seen.rlike(p), 1 << i).otherwise(0) for i, p in enumerate(LABELERS))
    size = F.least(F.floor(F.length(span["value"]) / 8), F.lit(9))
    share = F.least(F.floor(F.length(_digits(span["value"])) * 10 / F.length(span["value"])), F.lit(9))
    return (votes * 100 + size * 10 + share).cast("int")


def label_odds(votes: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Likelihood of the positive class for each combination of votes, by expectation-maximisation.

    Labelers are taken as independent within a class. They start out right four
    times in five, which also settles which class is the positive one.
    """
    n, prior = len(LABELERS), 0.5
    hit, false = [0.8] * n, [0.2] * n
    odds: dict[int, float] = {}
    for _ in range(rounds):
        for v in votes:
            yes = prior * math.prod(hit[i] if v >> i & 1 else 1 - hit[i] for i in range(n))
            no = (1 - prior) * math.prod(false[i] if v >> i & 1 else 1 - false[i] for i in range(n))
            odds[v] = yes / (yes + no)
        yes, total = sum(c * odds[v] for v, c in votes.items()), sum(votes.values())
        prior = (yes + 1) / (total + 2)
        for i in range(n):
            on = {v: c for v, c in votes.items() if v >> i & 1}
            hit[i] = (sum(c * odds[v] for v, c in on.items()) + 4) / (yes + 5)
            false[i] = (sum(c * (1 - odds[v]) for v, c in on.items()) + 1) / (total - yes + 5)
    return odds


def accepted_codes(counts: dict[int, int]) -> list[int]:
    """Train the final classifier on soft labels and list the feature codes that it accepts."""
    votes: dict[int, int] = {}
    for code, count in counts.items():
        votes[code // 100] = votes.get(code // 100, 0) + count
    odds, total = label_odds(votes), sum(counts.values())
    features = (lambda c: c // 100, lambda c: c // 10 % 10, lambda c: c % 10)
    mass: dict[tuple, list[float]] = {}
    yes = sum(n * odds[c // 100] for c, n in counts.items())
    for code, n in counts.items():
        for i, feature in enumerate(features):
            cell = mass.setdefault((i, feature(code)), [0.5, 0.5])
            cell[0] += n * odds[code // 100]
            cell[1] += n * (1 - odds[code // 100])

    def score(code: int) -> float:
        cells = [mass[i, feature(code)] for i, feature in enumerate(features)]
        start = math.log((yes + 1) / (total - yes + 1))
        return start + sum(math.log(a / (yes + 1)) - math.log(b / (total - yes + 1)) for a, b in cells)

    return sorted(c for c in counts if score(c) > 0)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and, per kind, an ``array<struct<start, end>>`` of its spans.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``secret``; spans count in
    code points and exclude their end. Null and empty texts have no spans.
    Repeated rows stay, each with its own spans.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(kind: Kind) -> Column:
        good = F.filter(located(text, kind.pattern), lambda s: kind.valid(s["value"]))
        return F.coalesce(F.transform(good, lambda s: F.struct(s["start"], s["end"])), none).alias(kind.name)

    coded = F.transform(located(text, SECRET_PATTERN), lambda s: F.struct(s["start"], s["end"], feature_code(text, s).alias("code")))
    found = stored(docs.select(F.col(id_col).alias("doc_id"), *map(spans, KINDS), coded.alias("candidates")), "spans")
    counts = found.select(F.explode("candidates.code").alias("code")).groupBy("code").count()
    accepted = F.lit(accepted_codes(dict(counts.collect()))).cast("array<int>")
    secrets = F.filter("candidates", lambda c: F.array_contains(accepted, c["code"]))
    secrets = F.coalesce(F.transform(secrets, lambda s: F.struct(s["start"], s["end"])), none)
    return found.select("doc_id", *(k.name for k in KINDS), secrets.alias(SECRET))
