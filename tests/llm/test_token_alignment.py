"""Token alignment against whole texts, tokenized and aligned one pair at a time."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabgate.llm import queries
from tabgate.llm.token_alignment import PerfectHash, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_of():
    """The byte that each character of the byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, characters = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_of()

    def token_b(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(characters[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [token_b(pieces.id_to_piece(i)) for i in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            rows.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        cuts = [(ends_a.index(end), ends_b.index(end)) for end in ends_a if end in set(ends_b)]
        links = [(a[i], b[j]) for i, j in cuts]
        groups = [
            ",".join(map(str, a[i0 + 1 : i1 + 1])) + "|" + ",".join(map(str, b[j0 + 1 : j1 + 1]))
            for (i0, j0), (i1, j1) in zip([(-1, -1), *cuts], cuts)
        ]
        counts.update(links)
        rows.append((a, b, list(zip(links, groups))))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [
        (len(a), len(b), len(g), len(g), sum(counts[x] == highest[x[1]] for x, _ in g), sum(counts[x] for x, _ in g), ";".join(s for _, s in g))
        for a, b, g in rows
    ]


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, sf001).collect()}
    assert len(rows) == len(docs)
    for doc, (*numbers, groups) in zip(docs, expected([d.text for d in docs])):
        assert rows[doc.doc_id] == (*numbers, sha256(groups.encode()).hexdigest() if groups else "")


def test_odd_texts(spark):
    rng = random.Random(5)
    signs = [*"ab1.,'\"\n\t  é中▁\x1c\x85　\r\x00", "  ", " the", "'s", "\U0001d11e", "<s>", "<0x41>", "<|endoftext|>", "ﬁ", "é"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "", " ", "a ", "<unk>", "word " * 20_000, "x" * 5_000, "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_a long, text string").repartition(40)
    rows = {r[0]: tuple(r)[1:] for r in align_tokens(docs.withColumnRenamed("n_a", "key"), *FILES, doc_id="key").collect()}
    wanted = expected(texts)
    assert [rows[i] for i in range(len(texts))] == wanted
    assert sum(row[0] == 0 for row in wanted) > 10


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**60, 50_000, np.uint64))
    numbers = PerfectHash(keys)
    assert sorted(numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbers(np.array([2**61], np.uint64))
    assert len(PerfectHash(keys[:0])(keys[:0])) == 0
