"""Similarity classes against the Jaccard similarity of every pair."""

import random
import re

from tabgate.llm import components, near_duplicates, queries


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def by_hand(docs, least=0.8):
    sets = [shingles(t) for _, t in docs]
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    near = [set() for _ in docs]
    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders[x]} | {j for j, d in enumerate(docs) if (d[1] or "") == (docs[i][1] or "")}:
            if j != i and ((docs[j][1] or "") == (docs[i][1] or "") or len(s & sets[j]) >= least * len(s | sets[j])):
                near[i].add(j)
    classes = {}
    for i in range(len(docs)):
        if i in classes:
            continue
        reached, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - reached:
                reached.add(j)
                todo.append(j)
        classes |= dict.fromkeys(reached, min(docs[j][0] for j in reached))
    return sorted((docs[i][0], classes[i], len(near[i])) for i in range(len(docs)))


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    got = queries.near_duplicate_classes(spark, sf01).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == by_hand(docs)


def edited(words, rng):
    words = list(words)
    words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_odd_rows_and_a_component_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(base, rng) for _ in range(60)] + [" ".join(base)] * 5
    texts += [None, "", "", " \n", "one", "one", "One two", " ".join(f"x{i}" for i in range(30_000)), "a b c d e f"]
    docs = [(i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, copy string, class_id int")
    got = near_duplicates.similarity_classes(table).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == by_hand(docs)
    kept = near_duplicates.keep_one_of_each(table.union(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in by_hand(docs)})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 6), (None, 3)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert {r.node: r.component for r in got.collect()} in (expected, expected | {200: 200})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.similarity_classes(docs).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (None, "a b c d e f"), (3, "m n o p q r"), (3, "s t u v w x"), (4, "m n o p q r")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted({(i or 0, t) for i, t in rows[:5]})
