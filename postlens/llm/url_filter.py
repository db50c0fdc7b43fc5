"""Filter URLs by pattern rules, indexed by their rarest literal token.

A rule is a pattern over a URL's host and path. Any URL it fits must hold all of
its literal tokens, so each rule is filed under the one token that fewest URLs
hold. The tokens of a URL fetch their few candidate rules, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A rule with its verdict (``allow`` or ``block``).

    ``site`` rules read ``host/path``: they fit the host, its subdomains, and
    paths that start with the given one. Other rules are patterns in which ``*``
    stands for any run of characters and ``^`` for an end or anything but a letter
    or digit; a pattern without a slash looks at the host only.
    """

    text: str
    verdict: str
    site: bool = False

    def regex(self) -> str:
        if self.site:
            return r"(?:[^/]*\.)?" + re.escape(self.text)
        run, edge = (".*", "[^A-Za-z0-9]") if "/" in self.text else ("[^/]*", "[^A-Za-z0-9/]|(?=/)")
        parts = {"*": run, "^": f"(?:^|$|{edge})"}
        return run + "".join(parts.get(c) or re.escape(c) for c in self.text)

    def tokens(self) -> list[str]:
        """Literal tokens that stand alone in every URL the rule fits."""
        text = ("" if self.site else "*") + self.text.lower() + "*"
        return [m[0] for m in TOKEN.finditer(text) if text[m.start() - 1 : m.start()] != "*" and text[m.end()] != "*"]


#: Host names that a web corpus usually leaves out: advertising, tracking, adult content, gambling, malware.
DEFAULT_PATTERNS = tuple(
    UrlRule(f"^{word}^", "block")
    for word in ("ads", "adserver", "track", "tracker", "adult", "porn", "xxx", "casino", "bets", "poker", "malware", "phishing")
)


def rules_of(table: DataFrame) -> list[UrlRule]:
    """Rules from a table with columns ``text``, ``verdict`` and ``site``, each once; ``site`` may be null.

    Rules without a text are left out. A verdict other than ``allow`` or ``block`` is an error.
    """
    rows = table.where(F.length("text") > 0).select("text", "verdict", F.coalesce("site", F.lit(False))).distinct().collect()
    wrong = [text for text, verdict, _ in rows if verdict not in ("allow", "block")]
    if wrong:
        raise ValueError(f"rules without a verdict of allow or block: {', '.join(sorted(wrong)[:5])}")
    return [UrlRule(*row) for row in sorted(rows)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty for null and for URLs without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


class RuleIndex:
    """Rules filed under their rarest token; rules without a token are always candidates."""

    def __init__(self, rules: list[UrlRule], frequency: dict[str, int]):
        self.always: list[tuple] = []
        self.by_token: dict[str, list[tuple]] = defaultdict(list)
        for rule in rules:
            entry = (rule.site, len(rule.text), rule.text, rule.verdict, re.compile(rule.regex(), re.S))
            tokens = rule.tokens()
            key = min(tokens, key=lambda t: (frequency.get(t, 0), t)) if tokens else None
            (self.always if key is None else self.by_token[key]).append(entry)

    def judge(self, address: str) -> tuple[str | None, str]:
        """The longest fitting site rule and its verdict, else the verdict of the longest fitting pattern."""
        tokens = set(TOKEN.findall(address.lower())) & self.by_token.keys()
        candidates = [*self.always, *(r for t in tokens for r in self.by_token[t])]
        site, _, text, verdict, _ = max((r for r in candidates if r[4].match(address)), key=lambda r: r[:3], default=(False, 0, "", "allow", None))
        return text if site else None, verdict


def judge_urls(
    pages: DataFrame, site_rules: list[UrlRule], patterns: tuple[UrlRule, ...] = DEFAULT_PATTERNS, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row.

    ``rule`` names the site rule that decided, or is null; where no rule fits, the
    verdict is ``allow``. Repeated rows and null ids stay as they are.
    """
    rules = [*site_rules, *patterns]
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in rules for t in r.tokens()})
    address = F.concat("host", "path")
    held = F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(f"({TOKEN.pattern})")))
    tokens = split.select(F.explode(F.array_intersect(held, F.lit(wanted).cast("array<string>"))).alias("token"))
    index = split.sparkSession.sparkContext.broadcast(RuleIndex(rules, dict(tokens.groupBy("token").count().collect())))

    @F.pandas_udf("rule string, verdict string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.judge(a) for a in addresses], columns=["rule", "verdict"], dtype=object)

    return split.withColumn("judged", judge(address)).select("page_id", "host", "path", "judged.*")
