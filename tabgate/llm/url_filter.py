"""Verdicts on web pages by their URL alone, before anything is fetched or parsed.

Site rules come first: a rule names a host and the start of a path, and the longest
one that fits decides. Other URLs are judged by a weighted vocabulary. One
Aho-Corasick pass over host and path finds all terms at once; a term counts only
where no letter or digit touches it, and only once. A strict term reaches the limit
alone, soft terms do so together.

Each URL is judged by itself, so the table is never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 2
STRICT, SOFT = LIMIT, 1

#: Terms of pages that hold no prose worth keeping: adult sites, gambling, sales of drugs, link farms and advertising.
TERMS = {
    **dict.fromkeys("hardcore milf porn porno pornstar xvideos xxx blackjack cialis levitra viagra warez".split(), STRICT),
    **dict.fromkeys("adult cams dating erotic escort escorts nude sex sexy x".split(), SOFT),
    **dict.fromkeys("bet bets betting bonus casino jackpot lottery poker roulette slots win".split(), SOFT),
    **dict.fromkeys("cheap discount pharmacy pill pills prescription replica".split(), SOFT),
    **dict.fromkeys("ad ads banner clicks crack farm free keygen promo seo spam torrent track tracker tracking".split(), SOFT),
}

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

VERDICT = "host string, path string, rule string, verdict string, terms array<string>"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, in lower case, and path of a URL; both are empty without a `://`."""
    found = PARTS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


@cache
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def find_terms(text: str, terms: tuple[str, ...]) -> list[str]:
    """The distinct `terms` in `text` that no letter or digit touches, in order."""
    if not terms:
        return []
    found = set()
    for last, term in _automaton(terms).iter(text):
        first = last + 1 - len(term)
        if not text[first - 1 : first].isalnum() and not text[last + 1 : last + 2].isalnum():
            found.add(term)
    return sorted(found)


def longest_rule(host: str, path: str, rules: Mapping[str, str], lengths: Mapping[str, list[int]]) -> str | None:
    """The longest of `rules` for `host` or a domain above it whose path starts `path`."""
    fitting = []
    while host:
        fitting += [rule for n in lengths.get(host, ()) if (rule := host + path[:n]) in rules and len(path) >= n]
        host = host.partition(".")[2]
    return max(fitting, key=len, default=None)


def judge_url(
    url: Column | str, rules: Mapping[str, str] | None = None, terms: Mapping[str, int] | None = None, limit: int = LIMIT
) -> Column:
    """A struct with a URL's host, path, the site rule that fits it (or null), the verdict and the terms found.

    `rules` gives a verdict, "allow" or "block", for each host and start of a path,
    like {"example.org/ads/": "block"}. It covers the host's subdomains too; of two rules
    of one length that fit, the one with the longer host wins. Without a rule, a URL is blocked if the weights of its distinct `terms` reach `limit`. A null
    URL, or one without `://`, has an empty host and path and is allowed.
    """
    rules, terms = dict(rules or {}), dict(TERMS if terms is None else terms)
    words, paths = tuple(terms), defaultdict(set)
    for rule in rules:
        host, slash, path = rule.partition("/")
        paths[host].add(len(slash + path))
    lengths = {host: sorted(sizes) for host, sizes in paths.items()}

    def judge(value: str | None) -> tuple[str, str, str | None, str, list[str]]:
        host, path = split_url(value)
        rule = longest_rule(host, path, rules, lengths)
        found = find_terms(unquote(host + path).lower(), words)
        verdict = rules[rule] if rule else "block" if sum(terms[t] for t in found) >= limit else "allow"
        return host, path, rule, verdict, found

    @F.pandas_udf(VERDICT)
    def judged(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(u) for u in urls], columns=["host", "path", "rule", "verdict", "terms"])

    return judged(url)
