"""URL verdicts against plain statements of the rules and of the vocabulary."""

import re

from tabgate.llm import queries, url_filter
from tabgate.llm.url_filter import judge_url


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(judge_url("url", **options).alias("j")).collect()
    return [r.j for r in rows]


def test_hosts_and_paths(spark):
    urls = ["HTTPS://WWW.Example.ORG:8080/A/b?c=/d#e", "x://h?q/p", "x://h#f/p", "a://b://c/d", "x://É.org/", "no host", "", None, "://"]
    parts = [(j.host, j.path) for j in judged(spark, urls)]
    assert parts == [("www.example.org:8080", "/A/b"), ("h", ""), ("h", ""), ("b:", "//c/d"), ("É.org", "/"), ("", ""), ("", ""), ("", ""), ("", "")]


def test_longest_rule_of_the_host_and_its_subdomains(spark):
    rules = {"org/": "allow", "a.org/x": "block", "a.org/xy/": "allow", "com/": "block"}
    cases = {
        "http://b.org/porn": ("org/", "allow"),
        "http://m.a.org/xx": ("a.org/x", "block"),
        "http://a.org/xy/1": ("a.org/xy/", "allow"),
        "http://ba.org/xx": ("org/", "allow"),
        "http://a.org/X": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "http://notcom/": (None, "allow"),
        "http://x.com/?a": ("com/", "block"),
    }
    assert [(j.rule, j.verdict) for j in judged(spark, cases, rules=rules)] == list(cases.values())


def test_terms_need_boundaries_and_soft_ones_company(spark):
    cases = {
        "http://xxx.example.org/": "block",  # one strict term
        "http://example.org/%78xx/": "block",  # the same, escaped
        "http://xxxl-shirts.example.org/": "allow",  # part of a word
        "http://sussex.example.org/sextant": "allow",
        "http://poker.example.org/": "allow",  # one soft term
        "http://poker.example.org/poker/poker": "allow",  # the same one again
        "http://poker.example.org/bonus": "block",  # two of them
        "http://example.org/?q=poker+bonus": "allow",  # a query tells nothing about the page
    }
    assert [j.verdict for j in judged(spark, cases)] == list(cases.values())


def test_terms_equal_a_search_word_by_word(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("url", judge_url("url").alias("j")).collect()
    for page in pages:
        text = re.sub(r"^.*?://|[?#].*", "", page.url).lower()
        assert set(page.j.terms) == set(re.split(r"[^a-z0-9]+", text)) & set(url_filter.TERMS)


def test_whole_table(spark, sf001):
    def fits(row, host, path):
        return (row.host == host or row.host.endswith("." + host)) and row.path.startswith(path)

    rows = queries.url_verdicts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    for row in rows:
        fitting = [r for r in queries.SITE_RULES if fits(row, r.split("/")[0], r[r.index("/") :])]
        assert row.rule == max(fitting, key=len, default=None)
        assert row.verdict == queries.SITE_RULES.get(row.rule, row.verdict)


def test_no_rules_terms_or_rows(spark):
    assert judged(spark, ["http://xxx.org/" + "a/" * 100_000], terms={})[0].verdict == "allow"
    assert spark.createDataFrame([], "url string").select(judge_url("url")).count() == 0
