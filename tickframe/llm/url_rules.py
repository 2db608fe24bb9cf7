"""Verdicts on web addresses by rules that are found through their rarest word.

There are two kinds of rules.  A site rule such as ``example.net/en/`` covers a
host, its subdomains and the paths that start alike.  A pattern such as
``cheap-pills`` or ``win*prize`` stands anywhere after the scheme, with whole
words at its ends and ``*`` for any text.  Both become regular expressions.

A list may hold many thousand rules, so no address meets them all.  Each rule is
filed under the one of its literal words that the fewest addresses have, and
an address only tries the rules filed under its own words.  Rules without a whole
literal word are tried on every address.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[a-z0-9]+")

#: Patterns of addresses that rarely lead to text worth keeping, and exceptions to them.
BLOCKED_PATTERNS = (
    "casino", "casinos", "poker", "jackpot", "bets", "betting", "sportsbook", "free-spins",
    "pills", "viagra", "cialis", "no-prescription", "payday-loan", "payday-loans", "replica-watches",
    "adult", "porn", "porno", "xxx", "sex", "escorts", "camgirls",
    "spam", "warez", "keygen", "crack-download", "win*prize", "link-farm",
    "ads", "adserver", "ad-server", "doubleclick", "popunder", "clicktrack", "banner-ads",
    "wp-login", "wp-admin", "xmlrpc", "cgi-bin",
)
ALLOWED_PATTERNS = (
    "adult-education", "adult-learning", "adult-literacy", "sex-education", "anti-spam", "spam-filter", "responsible-betting",
)


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


@dataclass(frozen=True)
class UrlRule:
    """What to do (``allow`` or ``block``) with addresses that fit ``text``."""

    action: str
    text: str
    site: bool = False

    def expression(self) -> str:
        """For a site rule on host and path, for a pattern on the lower-cased address after the scheme."""
        if self.site:
            host, slash, path = self.text.partition("/")
            return rf"(?:[^/]*\.)?{re.escape(lowered(host))}" + (re.escape(slash + path) if slash else "(?=/|$)")
        text = lowered(self.text)
        inner = ".*?".join(map(re.escape, text.split("*")))
        return ("(?<![a-z0-9])" if WORD.match(text) else "") + inner + ("(?![a-z0-9])" if WORD.match(text[-1:]) else "")

    def words(self) -> set[str]:
        """The literal words that every fitting address has as whole words."""
        text = lowered(self.text)
        open_end = self.site and "/" in text
        return {
            m.group()
            for m in WORD.finditer(text)
            if text[m.start() - 1 : m.start()] != "*" and text[m.end() : m.end() + 1] != "*" and not (open_end and m.end() == len(text))
        }


PATTERN_RULES = tuple(UrlRule("block", p) for p in BLOCKED_PATTERNS) + tuple(UrlRule("allow", p) for p in ALLOWED_PATTERNS)


class RuleIndex:
    """Rules by their rarest literal word, each with its compiled expression."""

    def __init__(self, rules: Sequence[UrlRule], frequency: Mapping[str, int]) -> None:
        self.by_word: dict[str, list] = defaultdict(list)
        self.anywhere: list = []
        for rule in rules:
            entry = rule, re.compile(rule.expression(), re.DOTALL)
            words = rule.words()
            (self.by_word[min(words, key=lambda w: (frequency.get(w, 0), w))] if words else self.anywhere).append(entry)

    def fitting(self, host: str, path: str, rest: str) -> Iterator[UrlRule]:
        """The rules that fit the address, given its host, path and all that follows the scheme."""
        page, rest = host + path, lowered(rest)
        for entries in (self.anywhere, *(self.by_word[w] for w in set(WORD.findall(rest)) & self.by_word.keys())):
            for rule, expression in entries:
                if expression.match(page) if rule.site else expression.search(rest):
                    yield rule


def split_url(url: str | None) -> tuple[str, str, str]:
    """Lower-cased host, path, and all that follows the scheme; empty without ``://``."""
    rest = (url or "").partition("://")[2]
    page = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = page.partition("/")
    return lowered(host), slash + path, rest


def _count_words(wanted: frozenset[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column("url").to_pylist():
                found.update(wanted.intersection(WORD.findall(lowered(split_url(url)[2]))))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return run


def _judge(index) -> Callable:
    def verdict(url: str | None) -> tuple[str, str, str | None, str | None, str]:
        host, path, rest = split_url(url)
        fitting = list(index.value.fitting(host, path, rest))
        site = max((r for r in fitting if r.site), key=lambda r: (len(r.text), r.action == "block"), default=None)
        # Exceptions go before what they except from.
        pattern = min((r for r in fitting if not r.site), key=lambda r: (r.action != "allow", -len(r.text), r.text), default=None)
        decided = site or pattern
        return host, path, site and site.text, pattern and pattern.text, decided.action if decided else "allow"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(verdict, batch.column("url").to_pylist()))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.string()) for c in found)], ["id", "host", "path", "rule", "pattern", "verdict"]
            )

    return run


def url_verdicts(
    pages: DataFrame,
    sites: Sequence[UrlRule] = (),
    patterns: Sequence[UrlRule] = PATTERN_RULES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """What the rules say on every address: id, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``rule`` is the longest fitting site rule and decides; of equal ones
    that differ in action, the blocking one.  Where no site rule fits, ``pattern``
    decides, an allowing one before a blocking one.  Where nothing fits, the address
    is allowed.

    An address that is null or has no ``://`` has an empty host and path, and fits
    no site rule.  Rows with a null id and repeated rows each get their own
    verdict.  Other columns are not looked at.  An empty table gives an empty result.
    The rules are sent to every worker, so a list has to fit in its memory.
    """
    rules = [*sites, *patterns]
    addresses = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    wanted = frozenset().union(*(rule.words() for rule in rules))
    counts = addresses.select("url").mapInArrow(_count_words(wanted), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"]: r["n"] for r in counts.toArrow().to_pylist()}  # at most one row for each word of the rules
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(rules, frequency))
    kind = addresses.schema["id"].dataType.simpleString()
    fields = f"id {kind}, host string, path string, rule string, pattern string, verdict string"
    return addresses.mapInArrow(_judge(index), fields).withColumnRenamed("id", id_column)
