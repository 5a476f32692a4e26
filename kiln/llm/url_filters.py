"""Judge URLs by a list of block and allow rules.

Every rule is a regular expression with at least one literal token that a URL
must contain to match.  The rules are indexed by the token that the fewest rules
share; a URL's own tokens fetch the few candidates, and only those are run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.frames import map_columns

_TOKEN = re.compile("[a-z0-9]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs whose ``host + path`` matches ``pattern`` from its start.

    ``tokens`` are runs of letters and digits, in lower case, that every match
    holds with other characters, or the ends, around them.
    """

    verdict: str
    text: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool

    def __post_init__(self) -> None:
        if not self.tokens:
            raise ValueError(f"the rule {self.text!r} has no literal token to find it by")


def site_rule(verdict: str, text: str) -> UrlRule:
    """A rule for a host and its subdomains, and the paths that start with the rule's: ``example.net/en/``."""
    host, slash, path = text.partition("/")
    whole = _TOKEN.findall(host.translate(_LOWER) + slash + re.sub("[A-Za-z0-9]+$", "", path).translate(_LOWER))
    return UrlRule(verdict, text, rf"(?s:[^/]*\.)?{re.escape(host.translate(_LOWER) + slash + path)}", tuple(whole), True)


def host_word_rule(verdict: str, words: str) -> UrlRule:
    """A rule for hosts that name ``words`` between dots, hyphens or other marks: ``free-bets``."""
    return UrlRule(verdict, words, rf"(?:[^/]*[^a-z0-9/])?{re.escape(words)}(?![a-z0-9])", tuple(_TOKEN.findall(words)), False)


#: Words in host names of adult, gambling, pill, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "adult", "porn", "sex", "xxx", "escort", "casino", "poker", "slots", "bets", "betting", "jackpot",
    "pills", "viagra", "cialis", "ads", "adserver", "tracker", "spam", "warez", "phishing", "malware",
)


class RuleIndex:
    """Rules under their rarest token."""

    def __init__(self, rules: Iterable[UrlRule]):
        rules = list(rules)
        shared = Counter(t for r in rules for t in set(r.tokens))
        self._by_token: dict[str, list] = defaultdict(list)
        for i, rule in enumerate(rules):
            rarest = min(rule.tokens, key=lambda t: (shared[t], -len(t), t))
            # Site rules win over word rules, longer rules over shorter ones, earlier ones over later ones.
            self._by_token[rarest].append(((rule.site, len(rule.text), -i), re.compile(rule.pattern), rule))

    def candidates(self, target: str) -> list:
        found = (self._by_token.get(t, ()) for t in set(_TOKEN.findall(target.translate(_LOWER))))
        return [c for some in found for c in some]

    def judge(self, host: str, path: str) -> UrlRule | None:
        target = host + path
        return max(((rank, rule) for rank, pattern, rule in self.candidates(target) if pattern.match(target)), default=(None, None), key=lambda x: x[0])[1]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = re.search("[/?#]", rest)
    host = rest[: end.start()] if end else rest
    return host.translate(_LOWER), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def filter_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule, host_word and verdict to the rows of ``pages``.

    ``rule`` is the longest site rule that fits.  Where there is none,
    ``host_word`` is the longest word rule that fits, and without either the
    verdict is ``otherwise``.  A null URL, or one without ``://``, has an empty host
    and path and gets ``otherwise``.  All columns of ``pages`` stay; those named
    like a new one are replaced.  The rules go to every task, as the list that the
    caller holds in memory.
    """
    index = RuleIndex(rules)

    def judge(batch: pa.RecordBatch) -> dict:
        parts = [split_url(u) for u in batch["url"].to_pylist()]
        found = [index.judge(*p) if p[0] else None for p in parts]
        return {
            "key": batch["key"], "host": [p[0] for p in parts], "path": [p[1] for p in parts],
            "rule": [r.text if r and r.site else None for r in found],
            "host_word": [r.text if r and not r.site else None for r in found],
            "verdict": [r.verdict if r else otherwise for r in found],
        }

    new = ("host", "path", "rule", "host_word", "verdict")
    kept = [c for c in pages.columns if c not in new]
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("key"), F.col(url).alias("url"))
    judged = map_columns(packed, judge, f"key {packed.schema['key'].dataType.simpleString()}, host string, path string, rule string, host_word string, verdict string")
    return judged.select(*[F.col("key").getField(c).alias(c) for c in kept], *new)
