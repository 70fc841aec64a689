"""Removal of repeated bytes against a table of every 50-byte string."""

import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabgate.llm import queries, repeated_bytes
from tabgate.llm.repeated_bytes import ANCHOR, LENGTH, SuffixIndexes, entries, remove_repeated_bytes, string_hashes


def by_hand(docs):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc_id is not None else ():
            first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone, end = [False] * len(data), 0
        for i in range(len(data) - 49) if doc_id is not None else ():
            if first[data[i : i + 50]] < doc_id:
                for j in range(max(i, end), i + 50):
                    gone[j] = True
                end = i + 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((str(doc_id), len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def rows(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert rows(queries.repeated_byte_removal(spark, sf001)) == by_hand(docs)


@pytest.mark.parametrize("batches", [1, 5])
def test_odd_rows_in_batches(spark, batches):
    rng = random.Random(4)

    def noise(n):
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    shared = noise(300)
    texts = [None, "", noise(49), "a" * 700, "a" * 400 + noise(60), noise(5_000), "ab" * 300]
    texts += [noise(rng.randrange(60)) + shared[a : a + rng.randrange(30, 120)] + noise(rng.randrange(60)) for a in range(0, 200, 4)]
    docs = [(i * 3 - 20, t) for i, t in enumerate(texts)]
    docs += [(docs[9][0], docs[20][1]), docs[12], docs[12], (None, shared), (None, None), (10**12, shared)]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, row int")
    assert rows(remove_repeated_bytes(table, batches)) == by_hand(docs)


def test_levels_merge_in_the_query(spark, sf001, monkeypatch):
    sizes, push = [], SuffixIndexes._push
    monkeypatch.setattr(SuffixIndexes, "_push", lambda self, size, entries: (sizes.append(size), push(self, size, entries)))
    tables = spark.catalog.listTables()
    queries.repeated_byte_removal(spark, sf001)
    assert sizes == [1, 1, 2] and spark.catalog.listTables() == tables


def test_contents_around_a_common_string_stay_apart():
    rng, count = np.random.default_rng(6), 400_000
    letters = rng.integers(97, 123, 200_000).astype(np.uint8)
    at = int(np.argmin(string_hashes(letters)[0]))
    texts = rng.integers(97, 123, (count, LENGTH)).astype(np.uint8)
    texts[:, 12 : 12 + ANCHOR] = letters[at : at + ANCHOR]
    found, _ = entries(texts.ravel(), np.arange(count + 1) * LENGTH)
    assert len(np.unique(found[["key", "content"]])) == len(found) == count


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def peak_of(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_follows_a_few_texts_and_not_the_whole_group():
    texts = pd.DataFrame({"doc_id": range(2_000), "text": [random.Random(i).randbytes(1_000).hex() for i in range(2_000)]})
    texts["row"] = texts["doc_id"]
    none = pd.DataFrame({"marks": []})
    assert peak_of(lambda: repeated_bytes._judge(texts, none)) < 3 * 4_000_000

    column, kept = pa.array(texts["text"][:500]), []
    assert peak_of(lambda: kept.extend(repeated_bytes._entries_of(column))) < 40 * 1_000_000
    whole, keys = entries(*repeated_bytes.text_bytes(column))
    assert (kept[0] == whole).all() and (kept[1] == keys).all()


def test_a_part_has_only_the_ids_of_its_own_texts():
    records = np.zeros(6, repeated_bytes.ENTRY)
    records["doc"], records["start"] = [0, 0, 1, 1, 2, 2], range(6)
    found = list(repeated_bytes._by_part(records, np.array([1, 0, 0, 0, 1, 1]), np.array([70, 80, 90]), np.array([7, 8, 9])))
    shown = [(p, *(np.frombuffer(x, "<i8").tolist() for x in keys), np.frombuffer(r, records.dtype)[["doc", "start"]].tolist()) for p, *keys, r in found]
    assert shown == [(0, [70, 80], [7, 8], [(0, 1), (1, 2), (1, 3)]), (1, [70, 90], [7, 9], [(0, 0), (1, 4), (1, 5)])]
    assert not list(repeated_bytes._by_part(records[:0], np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)))
