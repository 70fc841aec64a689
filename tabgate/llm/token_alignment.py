"""Which tokens of two vocabularies stand for each other, counted over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, the two are
linked, and these common ends cut a text into groups of tokens that cover equal bytes.

The shorter token of a link is always a suffix of the longer one. So the two
vocabularies alone tell every pair that can ever be linked, a few hundred thousand,
however large the corpus is. A minimal perfect hash numbers these pairs without gaps.
The first pass aligns the documents and counts each partition's links in a dense vector
under these numbers; the vectors are summed in a tree. The second pass aligns the
documents again and looks the sums up, checking the stored pair each time.

Texts are tokenized once, and both passes read the stored ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import stored
from tabgate.llm.packing import load_encoding

#: Documents aligned at once.
BATCH = 256
#: Vectors that one task adds up on each level of the tree.
FAN_IN = 32


class Tokenizers:
    """Two tokenizers of the same texts: a byte-level one (a), given as ranks, and a piece model (b)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.encoding, self.pieces = load_encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab - 1)]
        self.b = list(map(self._bytes_of_piece, range(self.pieces.get_piece_size())))

    def _bytes_of_piece(self, i: int) -> bytes:
        if self.pieces.is_control(i) or self.pieces.is_unknown(i):
            return b""
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of both vocabularies, as little-endian 32-bit numbers, of a text with a space before it.

        A text that is null or empty, or that b's tokens don't spell, has none.
        """
        b = self.pieces.encode(text or "")
        if not text or b"".join([self.b[i] for i in b]) != f" {text}".encode():
            return b"", b""
        return tuple(np.array(ids, "<u4").tobytes() for ids in (self.encoding.encode_ordinary(f" {text}"), b))

    def linkable(self) -> np.ndarray:
        """The keys of all pairs of which one token is a suffix of the other, in order."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for tokens, ids in ((self.a, ids_a), (self.b, ids_b)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        keys = {i << 32 | j for token, ids in ids_a.items() for at in range(len(token)) for j in ids_b.get(token[at:], ()) for i in ids}
        keys |= {i << 32 | j for token, ids in ids_b.items() for at in range(len(token)) for i in ids_a.get(token[at:], ()) for j in ids}
        return np.array(sorted(keys), np.uint64)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Each level hashes the keys that are left into twice as many places. Keys that are alone
    at theirs are numbered in order, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, first = [], keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, first + np.cumsum(alone) - 1, -1).astype(np.int32))
            first, left = first + int(alone.sum()), left[~alone[places]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, count: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(count)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        for level, numbers in enumerate(self.levels):
            left = np.flatnonzero(out < 0)
            out[left] = numbers[self._places(keys[left], level, len(numbers))]
        return out

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of `keys`. One that was not among those numbered raises an error."""
        out = self._numbers(keys)
        if np.any(out < 0) or np.any(self.keys[out] != keys):
            raise KeyError("not one of the numbered keys")
        return out


class Aligner:
    """Aligns the ids of both vocabularies, many documents at once."""

    def __init__(self, tokenizers: Tokenizers):
        self.lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (tokenizers.a, tokenizers.b)]
        self.pairs = PerfectHash(tokenizers.linkable())

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places in `a` and `b` of the tokens that end together, and the numbers of these pairs."""
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ending = np.zeros(ends_a[-1] + 1 if len(a) else 1, np.int8)
        ending[ends_a] = 1
        ending[ends_b] += 1
        last_a, last_b = np.flatnonzero(ending[ends_a] == 2), np.flatnonzero(ending[ends_b] == 2)
        return last_a, last_b, self.pairs(a[last_a].astype(np.uint64) << np.uint64(32) | b[last_b])

    def labels(self) -> np.ndarray:
        """The texts of all ids in a list of groups: of a's within and at the end of a group's part, then of b's."""
        return np.array([f"{i}{mark}" for lengths, marks in zip(self.lengths, (",|", ",;")) for mark in marks for i in range(len(lengths))], object)

    def in_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """The places in `labels` that spell the groups `a1,a2|b1;a3|b2,b3;` of all tokens."""
        n_a, n_b = map(len, self.lengths)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(a) + len(b), np.int32)
        label_a, label_b = a.astype(np.int32), b.astype(np.int32) + 2 * n_a
        label_a[last_a] += n_a
        label_b[last_b] += n_b
        out[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = label_a
        out[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = label_b
        return out


def ids_of(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a column, and where each row's start and the last one's end."""
    rows = batch.column(name).to_pylist()
    return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *[len(ids) // 4 for ids in rows]])


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, BATCH) for start in range(0, batch.num_rows, BATCH))


def tree_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all `counts` in `vectors` (part, counts), `FAN_IN` neighbouring parts at a time."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(size, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"part": pa.array([rows.column("part")[0].as_py() // FAN_IN], pa.int32()), "counts": [total.tobytes()]})

    vectors = stored(vectors, "counts")
    while vectors.count() > 1:
        vectors = stored(vectors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(add, vectors.schema), "counts")
    row = vectors.first()
    return np.frombuffer(row.counts, np.int64) if row else np.zeros(size, np.int64)


def align_tokens(docs: DataFrame, rank_file: str, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's tokens of both vocabularies, aligned.

    Columns: the document's id, `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `n_best`
    (links whose pair is the most frequent in the corpus for its b token, ties included),
    `count_sum` (how often the links' pairs are linked in the corpus) and `groups`, the
    ids like `a1,a2|b1;a3|b2,b3`. Texts are tokenized with a space before them. A text
    that is null or empty, or that one of the vocabularies can't spell, has no tokens and
    counts nowhere. Repeated rows count each time.
    """
    context = docs.sparkSession.sparkContext
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        content = ranks.read(), model.read()
    files, aligner = context.broadcast(content), Aligner(Tokenizers(*content))
    shared, size = context.broadcast(aligner), len(aligner.pairs.keys)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        for batch in slices(batches):
            a, b = zip(*map(tokenizers.encode, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["id", "a", "b"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in slices(batches):
            numbers = shared.value.links(ids_of(batch, "a")[0], ids_of(batch, "b")[0])[2]
            counts += np.bincount(numbers, minlength=size)
        part = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.RecordBatch.from_arrays([part, pa.array([counts.tobytes()])], ["part", "counts"])

    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    tokens = stored(texts.mapInArrow(tokenize, f"id {kind}, a binary, b binary"), "tokens")
    counts = tree_sum(tokens.select("a", "b").mapInArrow(count, "part int, counts binary"), size)

    b_ids = (aligner.pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(aligner.lengths[1]), np.int64)
    np.maximum.at(highest, b_ids, counts)
    totals = context.broadcast((counts, counts == highest[b_ids]))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (counts, best) = shared.value, totals.value
        labels = aligner.labels()
        for batch in slices(batches):
            (a, starts_a), (b, starts_b) = ids_of(batch, "a"), ids_of(batch, "b")
            last_a, last_b, numbers = aligner.links(a, b)
            starts = np.searchsorted(last_a, starts_a)
            n_links, n_best, count_sum = (
                np.diff(np.concatenate([[0], np.cumsum(x)])[starts]) for x in (np.ones_like(numbers), best[numbers], counts[numbers])
            )
            spelled, at = labels[aligner.in_groups(a, b, last_a, last_b)], (starts_a + starts_b).tolist()
            groups = ["".join(spelled[i:j].tolist())[:-1] for i, j in zip(at, at[1:])]
            columns = [np.diff(starts_a), np.diff(starts_b), n_links, n_links, n_best, count_sum, groups]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    names = [doc_id, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    columns = ", ".join([f"`{doc_id}` {kind}", *[f"{name} bigint" for name in names[1:-1]], "groups string"])
    return tokens.mapInArrow(look_up, columns)
