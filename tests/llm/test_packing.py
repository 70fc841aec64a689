"""Packed sequences hold every token of every document once, in order."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabgate.llm import packing, queries

FOLDER = os.environ["TOKENIZER_DIR"]


def check(docs, pieces, length):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = defaultdict(list)
    for doc_id, text in docs:
        expected[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        ids = next(x for x in expected[p.doc_id] if len(x) == p.doc_tokens)
        piece = np.array(ids[p.start : p.start + p.length], "<u4").tobytes()
        assert zlib.crc32(piece) == p.ids_crc32 and len(piece) == 4 * p.length > 0
    total = sum(len(x) for lists in expected.values() for x in lists)
    assert sum(p.length for p in pieces) == total
    assert sorted(sequences) == list(range(-(-total // length)))
    for number, parts in sequences.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == (length if number < total // length else total % length)


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    check(docs, queries.packed_sequences(spark, sf001).collect(), 2048)


def test_odd_texts_and_partitions(spark):
    texts = [None, "", "<|endoftext|> in a text", "it's  \n\n x é𝄞", "a" * 5_000, "word " * 9_000, "", "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    pieces = packing.pack(docs.repartition(5), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length=100)
    pieces = pieces.selectExpr("*", "crc32(ids) ids_crc32")
    check(list(enumerate(texts)), pieces.collect(), 100)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
