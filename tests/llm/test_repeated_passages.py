"""Repeated passages against a search for every run of 50 words."""

import random
import re

from tabgate.llm import queries
from tabgate.llm.repeated_passages import find_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_repeats(docs, size):
    """Documents with a run of `size` words that starts in a document with a smaller id."""
    first, found = {}, set()
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        w = words(text)
        for i in range(len(w) - size + 1):
            if first.setdefault(hash(tuple(w[i : i + size])), doc_id) < doc_id:
                found.add(doc_id)
    return found


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    texts = dict(docs)
    rows = queries.repeated_passages(spark, sf01).collect()
    got = {r.doc_id for r in rows}
    wanted = with_repeats(docs, 50)
    assert len(got & wanted) > 0.97 * len(wanted)
    for r in rows:
        own = words(texts[r.doc_id])[r.start_word : r.start_word + r.n_words]
        assert len(own) == r.n_words >= 32 and r.kept_id < r.doc_id and r.cluster_id <= r.kept_id
        kept = words(texts[r.kept_id])[r.kept_start_word :][: r.n_words + 20]
        assert own[:5] == kept[:5] or set(zip(own, own[1:], own[2:])) & set(zip(kept, kept[1:], kept[2:]))


def test_passages_inside_other_text(spark):
    rng = random.Random(2)

    def prose(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    passage, other = prose(51), prose(60)
    docs = [(i, " ".join(prose(30 + i) + passage + prose(40))) for i in range(20)]
    docs += [(100 + i, " ".join(prose(9) + other[: 20 + i] + ["new"] + other[21 + i :] + prose(9))) for i in range(5)]
    docs += [(200 + i, " ".join(prose(60) + passage[:25] + prose(60))) for i in range(5)]
    docs += [(300, None), (301, ""), (302, "a b c"), (303, " ".join(prose(30_000))), (None, " ".join(passage)), (5, docs[5][1])]
    got = find_repeated_passages(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, low int")).collect()
    assert {r.doc_id for r in got} == set(range(1, 20)) | set(range(101, 105))
    assert {r.cluster_id for r in got if r.doc_id < 20} == {0} and {r.cluster_id for r in got if r.doc_id > 20} == {100}
    assert {(r.doc_id, r.start_word, r.n_words) for r in got} >= {(i, 30 + i, 51) for i in range(1, 20)}


def test_passages_whose_parts_are_older_elsewhere(spark):
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    docs, passages = [], 40
    for i in range(passages):
        passage = prose(60)
        parts = [passage[:30], passage[30:], passage, passage]
        docs += [(k * 100 + i, " ".join(prose(40) + part + prose(40))) for k, part in enumerate(parts)]
    got = find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    covered = {}
    for r in got:
        assert r.kept_id == r.doc_id - 100 and r.kept_start_word == r.start_word
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    assert covered == {300 + i: set(range(40, 100)) for i in range(passages)}


def test_passages_that_go_on_where_another_repeat_ends(spark):
    rng = random.Random(4)

    def prose(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    docs, passages = [], 40
    for i in range(passages):
        passage = prose(90)
        docs += [(k * 100 + i, " ".join(prose(40) + part + prose(40))) for k, part in enumerate([passage[:50], passage[20:], passage, passage])]
    covered = {}
    for r in find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    assert covered == {k * 100 + i: set(range(40, 130)) for k in (2, 3) for i in range(passages)}


def test_edited_passages_whose_parts_are_older_elsewhere(spark):
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    docs, passages = [], 40
    for i in range(passages):
        passage = prose(62)
        edited = passage[:31] + prose(1) + passage[32:]
        parts = [passage[:31], passage[31:], passage, edited]
        docs += [(k * 100 + i, " ".join(prose(40) + part + prose(40))) for k, part in enumerate(parts)]
    got = find_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.kept_id) for r in got if r.start_word == r.kept_start_word == 40 and r.n_words == 62}
    assert found == {(300 + i, 200 + i) for i in range(passages)}


def test_empty_table(spark):
    assert find_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
