"""Leak search against the exact containment of every pair."""

import re

from tabgate.llm import decontamination, queries


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def leaks(docs, items, least=0.8):
    wanted = {i: shingles(t) for i, t in items}
    found = set()
    for doc_id, text in docs:
        held = shingles(text)
        found |= {(doc_id, i) for i, s in wanted.items() if s and len(s & held) / len(s) >= least}
    return found


def test_finds_every_leak_in_a_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text").collect()
    rows = queries.benchmark_leaks(spark, sf01).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == leaks(docs, items) and len(rows) > 10


def test_odd_rows(spark):
    filler = " ".join(f"w{i}" for i in range(30_000))
    item = " ".join(f"item{i}" for i in range(40))
    items = [(0, item), (1, None), (2, ""), (3, "two words"), (4, item), (5, " ".join(f"w{i}" for i in range(300)))]
    docs = [
        (0, None), (1, ""), (2, "Two\nWORDS"), (3, filler.replace("w15000", item.upper())), (4, item), (4, item),
        (5, item.replace("item20", "changed")), (6, " ".join(item.split()[:20])), (7, "two words more"),
    ]
    rows = decontamination.find_leaks(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, containment int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == leaks(docs, items)
    assert sum((r.doc_id, r.item_id) == (4, 0) for r in rows) == 2


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 3)
    texts = [" ".join(f"t{j}x{i}" for i in range(12)) for j in range(8)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.find_leaks(table, table.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i) for i in range(8)]


def test_empty_tables(spark, sf001):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert decontamination.find_leaks(docs, items).count() == 0
    assert decontamination.find_leaks(spark.read.parquet(f"{sf001}/documents.parquet"), items.limit(0)).count() == 0
