"""Quality measures against a plain count, and the cascade against its rules one by one."""

import re
from collections import Counter

from tabgate.llm import quality, queries


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {p + j for p in range(len(words) - 2) if windows[tuple(words[p : p + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "a b c", "a b c a b c", "a a a a a", PROSE, PROSE + "\n" + PROSE,
         "x\nx\n \n \nx y z", "été# été#\r\nété#", PROSE.replace(" ", " # "), "go on " * 20_000]


def test_measures_match_a_plain_count(spark, sf001, tmp_path):
    rows = [(i, text, "en", i) for i, text in enumerate(TEXTS + TEXTS[4:7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, words int")
    for row in quality.measure(docs).collect():
        expected = by_hand(rows[row.doc_id][1])
        assert {k: row[k] for k in expected} == expected
        assert not (row.base_failed and row.kept)


def test_query_over_a_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = queries.quality_rules(spark, sf001).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = by_hand(texts[row.doc_id])
        assert {k: row[k] for k in expected} == expected


def test_cascade_keeps_the_same_rows_in_any_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    judged = quality.judge(docs)
    assert judged.columns == docs.columns + ["rejected_by"]
    kept = {r.doc_id for r in judged.where("rejected_by is null").select("doc_id").collect()}
    assert kept == {r.doc_id for r in queries.quality_rules(spark, sf001).where("kept").collect()}


def test_most_clean_documents_stay_and_most_junk_goes(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = queries.quality_rules(spark, sf01).join(labels, "doc_id").where("n_words >= 50").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) / len(clean) > 0.98
    assert sum(junk) / len(junk) < 0.1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.measure(docs).count() == 0
    assert quality.judge(docs).count() == 0
