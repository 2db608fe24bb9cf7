"""URL verdicts against a plain search through all rules."""

import re

import pytest

from tickframe.llm import queries
from tickframe.llm.url_rules import PATTERN_RULES, RuleIndex, UrlRule, split_url, url_verdicts

SITES = queries.PAGE_SITES
# Made-up addresses, among them odd ones.
URLS = [
    None, "", "no-scheme.net/x", "https://net/", "https://net", "http://a.B.NET/en", "https://www.example.net/en/1?x=/de/",
    "https://example.net/EN/1", "https://notexample.net/en/1", "https://x.org/fr/9#top", "https://org/fr", "https://example.com/de/adult-education",
    "http://cheap-pills.example.com/en/1", "http://pillsbury.example.com/", "http://x.com/adult-education/2", "ftp://x.com?u=http://casino.net/",
    "http://win-a-big-prize.example.com/", "http://x.com/winprize", "http://münchen.example.com/ads", "http://x.com/" + "a-" * 50_000 + "casino",
    "http://example.net/en/1", "http://example.net/en/1",
]


def plain(url):
    """The same by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host) :]).group()
    host = host.translate({c: c + 32 for c in range(65, 91)})
    sites = []
    for rule in SITES:
        name, _, prefix = rule.text.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + prefix):
            sites.append(rule)
    words = " ".join(re.findall("[a-z0-9]+|[^a-z0-9]", rest.lower()))
    fits = {"allow": False, "block": False}
    for rule in PATTERN_RULES:
        parts = [" ".join(re.findall("[a-z0-9]+|[^a-z0-9]", p)) for p in rule.text.split("*")]
        if len(parts) == 1:
            fits[rule.action] |= f" {parts[0]} " in f" {words} "
        else:
            fits[rule.action] |= bool(re.search(rf"(^|[^a-z0-9]){parts[0]}.*{parts[1]}($|[^a-z0-9])", rest.lower()))
    best = max(sites, key=lambda r: len(r.text), default=None)
    verdict = best.action if best else "block" if fits["block"] and not fits["allow"] else "allow"
    return host, path, best and best.text, verdict


def test_odd_addresses(spark):
    rows = [(i if i % 5 else None, u, "clash", "clash") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, id string")
    found = url_verdicts(pages, SITES).collect()
    assert sorted((r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in found) == sorted(
        (h, p, r or "", v) for h, p, r, v in map(plain, URLS)
    )
    assert url_verdicts(pages.limit(0), SITES).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pages(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = queries.page_verdicts(spark, path).select("page_id", "host", "path", "rule", "verdict").collect()
    urls = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, *plain(url))) for i, url in urls)
    assert {"allow", "block"} == {r["verdict"] for r in found if r["rule"] is None}


def test_rules_are_filed_under_their_rarest_word():
    rules = [UrlRule("block", "example.net/en/", site=True), UrlRule("block", "win*prize-draw"), UrlRule("block", "a*")]
    index = RuleIndex(rules, {"example": 9, "net": 8, "en": 9, "draw": 1})
    assert {word: [r.text for r, _ in entries] for word, entries in index.by_word.items()} == {
        "net": ["example.net/en/"], "draw": ["win*prize-draw"],
    }
    assert [r.text for r, _ in index.anywhere] == ["a*"]
    assert UrlRule("block", "example.net/e", site=True).words() == {"example", "net"}
    host, path, rest = split_url("http://x.Example.NET/english")
    assert [r.text for r in RuleIndex([UrlRule("block", "example.net/e", site=True)], {}).fitting(host, path, rest)] == ["example.net/e"]
