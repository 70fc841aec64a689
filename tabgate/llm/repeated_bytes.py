"""Exact removal of byte strings that an earlier document has, with a logarithmic family of indexes.

A match of 50 bytes is found through suffixes that both documents are sure to
sample: of the 25-byte strings in every 50-byte window the one with the least
hash is its anchor, so equal windows have equal anchors. Neighbouring windows
mostly share one; such a run of windows is one index entry, with hashes of its
anchor and of its whole content.

Documents come in batches by rising id. A batch's entries, dealt by anchor into
parts of bounded size and sorted there, are its (sparse) suffix arrays. They are
merge-scanned against each other and against the levels of earlier batches.
Then the batch becomes a level itself, and levels of equal size merge. Levels are
tables in buckets of their parts, so only a new batch's entries are shuffled.

An entry whose content an earlier document has is covered whole. Where only the
anchor is shared, as at the ends of a match, the run's single windows are
compared by their own hashes. Every document's bytes are then judged at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.llm.columns import passing_folder, stored
from tabgate.llm.shingles import mix

LENGTH, ANCHOR = 50, 25
#: Windows in an entry at most; its first and last window then overlap and fix its content.
RUN = 50
#: Bytes of text for each part of the index and for each group of documents.
PART_BYTES = 4_000_000
#: The first two batches merge into one level before the last is compared with it.
BATCHES = 3
#: A part's entries are sorted and compared in this many slices by their hash, one after another, which bounds a task's memory.
SLICES = 4
#: Texts hashed or judged at a time.
TEXTS = 100

ENTRY = np.dtype([("key", "<u4"), ("content", "<u8"), ("start", "<i4"), ("size", "u1"), ("doc", "<u2")])
MARK = np.dtype([("row", "<i8"), ("start", "<i4"), ("size", "u1"), ("covered", "u1")])
WINDOW = np.dtype([("hash", "<u8"), ("start", "<i4"), ("doc", "<u2")])
BYTE_HASH = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends."""
    joined = pa.array(["" if t is None else t for t in texts.to_pylist()], pa.large_string())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
    data = joined.buffers()[2]
    return np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8), offsets


def _append(a: np.ndarray, length: int, b: np.ndarray) -> np.ndarray:
    """Hashes of strings of `length` bytes followed by the strings of `b`."""
    b = b[length:]
    a = a[: len(b)]
    return (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors' and the windows' length at every position that has room for them."""
    one = BYTE_HASH[data]
    two = _append(one, 1, one)
    four = _append(two, 2, two)
    eight = _append(four, 4, four)
    sixteen = _append(eight, 8, eight)
    anchors = mix(_append(_append(sixteen, 16, eight), 24, one))
    return anchors, mix(_append(_append(_append(sixteen, 16, sixteen), 32, sixteen), 48, two))


def window_starts(offsets: np.ndarray) -> np.ndarray:
    """Positions of all windows that lie inside one text."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    return np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)


def entries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of all texts, and the 64-bit hashes of their anchors."""
    starts = window_starts(offsets)
    if not len(starts):
        return np.zeros(0, ENTRY), np.zeros(0, np.uint64)
    anchors, windows = string_hashes(data)
    least, width, wanted = anchors, 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    least, doc = least[starts], np.searchsorted(offsets, starts, "right") - 1
    opens = np.append(True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]))
    at = np.flatnonzero(opens)
    since = np.arange(len(starts)) - np.repeat(at, np.diff(np.append(at, len(starts))))
    first = np.flatnonzero(since % RUN == 0)
    size = np.diff(np.append(first, len(starts)))
    content = mix(windows[starts[first]]) + windows[starts[first + size - 1]] + size.astype(np.uint64)
    key, out = mix(least[first]), np.zeros(len(first), ENTRY)
    out["key"], out["content"] = key & np.uint64(0xFFFFFFFF), mix(content)
    out["start"], out["size"], out["doc"] = starts[first] - offsets[doc[first]], size, doc[first]
    return out, key


def _entries_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`entries` of many texts, worked out for `TEXTS` at a time."""
    found, keys = [np.zeros(0, ENTRY)], [np.zeros(0, np.uint64)]
    for start in range(0, len(texts), TEXTS):
        some, key = entries(*text_bytes(texts.slice(start, TEXTS)))
        some["doc"] += start
        found.append(some), keys.append(key)
    return np.concatenate(found), np.concatenate(keys)


def _dealt(records: np.ndarray, to: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The records for each number in `to`."""
    order = np.argsort(to, kind="stable")
    records, to = records[order], to[order]
    starts = np.flatnonzero(np.append(True, to[1:] != to[:-1])[: len(to)])
    for start, end in zip(starts, np.append(starts[1:], len(to)), strict=True):
        yield int(to[start]), records[start:end].tobytes()


def _by_part(records: np.ndarray, part: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(part, ids, rows, records) for each part, with the ids and row keys of only the texts it has records of.

    Records come in the order of their texts.
    """
    order = np.argsort(part, kind="stable")
    records, part = records[order], part[order]
    changes = np.append(True, part[1:] != part[:-1])[: len(part)]
    opens = changes | np.append(True, records["doc"][1:] != records["doc"][:-1])[: len(part)]
    texts, number, starts = records["doc"][opens], np.cumsum(opens) - 1, np.flatnonzero(changes)
    first, lengths = number[starts], np.diff(np.append(starts, len(part)))
    records["doc"] = number - np.repeat(first, lengths)
    for start, end, low, high in zip(starts, starts + lengths, first, np.append(first, len(texts))[1:], strict=True):
        own = texts[low:high]
        yield int(part[start]), ids[own].tobytes(), rows[own].tobytes(), records[start:end].tobytes()


def _index(docs: DataFrame, parts: int) -> DataFrame:
    """(part, ids, rows, entries): what a few hundred documents have in each part."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found, key = _entries_of(rows.column(1))
                ids, keys = (rows.column(i).to_numpy().astype("<i8") for i in (0, 2))
                columns = list(zip(*_by_part(found, (key >> np.uint64(32)) % np.uint64(parts), ids, keys), strict=True)) or [()] * 4
                kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "ids", "rows", "entries"]
                )

    return docs.where("doc_id is not null").mapInArrow(index, "part int, ids binary, rows binary, entries binary")


def _gather(group: pd.DataFrame, column: str, kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All records of a group with the document id and row key of each, in slices by rising hash, the records' first field."""
    name = kind.names[0]
    width = 2 ** (8 * kind[name].itemsize) // SLICES
    for i in range(SLICES):
        records = [r[r[name] // width == i] for r in (np.frombuffer(r, kind) for r in group[column])]
        if sum(map(len, records)):
            ids, rows = (
                np.concatenate([np.frombuffer(k, "<i8")[r["doc"]] for k, r in zip(group[keys], records, strict=True)]) for keys in ("ids", "rows")
            )
            yield np.concatenate(records), ids, rows


def _group_starts(*columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns, the number of the first row with equal values."""
    changed = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    first = np.flatnonzero(np.append(True, changed))
    return np.repeat(first, np.diff(np.append(first, len(columns[0]))))


def _marks(slices: Iterable[np.ndarray], groups: int) -> pd.DataFrame:
    records = np.concatenate([np.zeros(0, MARK), *slices])
    dealt = list(_dealt(records, records["row"] % groups))
    return pd.DataFrame({"bucket": [b for b, _ in dealt], "marks": [m for _, m in dealt]})


def _scan(new: DataFrame, old: DataFrame, groups: int) -> DataFrame:
    """(bucket, marks): entries that an earlier document covers, and those to compare window by window."""

    def compare(found: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, found["content"], found["key"]))
        found, ids, rows = found[order], ids[order], rows[order]
        covered = ids > ids[_group_starts(found["key"], found["content"])]
        same_key = _group_starts(found["key"])
        starts = np.unique(same_key)
        many = np.add.reduceat(~covered, starts) > 1
        mixed = many & (np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts))
        open_ = ~covered & np.repeat(mixed, np.diff(np.append(starts, len(ids))))
        chosen = covered | open_
        marks = np.zeros(chosen.sum(), MARK)
        marks["row"], marks["covered"] = rows[chosen], covered[chosen]
        marks["start"], marks["size"] = found["start"][chosen], found["size"][chosen]
        return marks

    def scan(added: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return _marks((compare(*some) for some in _gather(pd.concat([added, known]), "entries", ENTRY)), groups)

    return new.groupBy("part").cogroup(old.groupBy("part")).applyInPandas(scan, "bucket int, marks binary")


def _merge(a: DataFrame, b: DataFrame) -> DataFrame:
    """One level of two: for each content the entry of the earliest document.

    A row has all that some documents have in the part, sorted, so that their ids are stored once.
    """

    def merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        group, out = pd.concat([left, right]), []
        for found, ids, rows in _gather(group, "entries", ENTRY):
            order = np.lexsort((ids, found["content"], found["key"]))
            order = order[np.unique(_group_starts(found["key"][order], found["content"][order]))]
            by_row = np.argsort(rows[order], kind="stable")
            for start in range(0, len(order), 60_000):
                piece = order[np.sort(by_row[start : start + 60_000])]
                kept_rows, first, doc = np.unique(rows[piece], return_index=True, return_inverse=True)
                kept = found[piece]
                kept["doc"] = doc
                out.append((int(group["part"].iloc[0]), ids[piece][first].tobytes(), kept_rows.tobytes(), kept.tobytes()))
        return pd.DataFrame(out, columns=["part", "ids", "rows", "entries"])

    return a.groupBy("part").cogroup(b.groupBy("part")).applyInPandas(merge, a.schema)


class SuffixIndexes:
    """The levels of all batches so far; batches must come by rising document id.

    Leaving the `with` block drops the levels.
    """

    def __init__(self, spark: SparkSession, parts: int) -> None:
        self.spark, self.parts, self.levels = spark, parts, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def __enter__(self) -> SuffixIndexes:
        return self

    def __exit__(self, *_: object) -> None:
        for _, _, drop in self.levels:
            drop.close()

    def _push(self, size: int, entries: DataFrame) -> None:
        """Keep `entries`, which must be dealt to tasks by `part`, as the newest level."""
        name = f"suffixes_{uuid4().hex}"
        with ExitStack() as made:
            path = made.enter_context(passing_folder(self.spark, "suffixes"))
            # Hashes hardly repeat, so a dictionary of them would only take memory.
            plain = entries.write.option("parquet.enable.dictionary", "false")
            plain.bucketBy(self.buckets, "part").option("path", path).saveAsTable(name)
            made.callback(self.spark.sql, f"DROP TABLE {name}")
            self.levels.append((size, self.spark.table(name), made.pop_all()))

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Marks for a batch's matches with itself and earlier batches. The last batch is not kept."""
        new = _index(docs, self.parts)
        old = [table for _, table, _ in self.levels] or [self.spark.createDataFrame([], new.schema)]
        if not last:
            self._push(1, new.repartition(self.buckets, "part"))
            new = self.levels[-1][1]
        marks = stored(reduce(DataFrame.union, [_scan(new, level, self.parts) for level in old]), "marks")
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a, drop_a), (_, b, drop_b) = self.levels[-2:]
            self._push(2 * size, _merge(a, b))
            del self.levels[-3:-1]
            drop_a.close(), drop_b.close()
        return marks


def _windows(docs: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """(part, ids, rows, windows): the single windows of all entries that are still open."""

    def hashes(texts: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        texts = texts[texts["doc_id"].notna()].drop_duplicates("row").sort_values("row")
        if texts.empty or marked.empty:
            return pd.DataFrame({"part": [], "ids": [], "rows": [], "windows": []})
        todo = np.unique(np.concatenate([np.frombuffer(m, MARK) for m in marked["marks"]]))
        todo = todo[todo["covered"] == 0]
        out = []
        for start in range(0, len(texts), 500):
            some = texts.iloc[start : start + 500]
            rows = some["row"].to_numpy()
            own = todo[np.isin(todo["row"], rows)]
            if not len(own):
                continue
            data, offsets = text_bytes(pa.array(some["text"], pa.large_string()))
            doc, size = np.searchsorted(rows, own["row"]), own["size"].astype(int)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            found = np.zeros(size.sum(), WINDOW)
            found["doc"], found["start"] = np.repeat(doc, size), np.repeat(own["start"], size) + within
            found["hash"] = string_hashes(data)[1][offsets[found["doc"]] + found["start"]]
            out += _by_part(found, found["hash"] % np.uint64(parts), some["doc_id"].to_numpy().astype("<i8"), rows.astype("<i8"))
        return pd.DataFrame(out, columns=["part", "ids", "rows", "windows"])

    pairs = docs.groupBy("bucket").cogroup(marks.groupBy("bucket"))
    return pairs.applyInPandas(hashes, "part int, ids binary, rows binary, windows binary")


def _covered_windows(windows: DataFrame, groups: int) -> DataFrame:
    def compare(found: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, found["hash"]))
        later = order[ids[order] > ids[order][_group_starts(found["hash"][order])]]
        marks = np.zeros(len(later), MARK)
        marks["row"], marks["start"], marks["size"], marks["covered"] = rows[later], found["start"][later], 1, 1
        return marks

    def cover(group: pd.DataFrame) -> pd.DataFrame:
        return _marks((compare(*some) for some in _gather(group, "windows", WINDOW)), groups)

    return windows.groupBy("part").applyInPandas(cover, "bucket int, marks binary")


def _judge(texts: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
    """What is left of each text of a bucket."""
    unique = texts.drop_duplicates("row").sort_values("row")
    marks = np.concatenate([np.zeros(0, MARK), *(m[m["covered"] == 1] for m in (np.frombuffer(m, MARK) for m in marked["marks"]))])
    marks = marks[np.argsort(marks["row"])]
    owners, results = marks["row"].copy(), {}
    for first in range(0, len(unique), TEXTS):
        some = unique.iloc[first : first + TEXTS]
        rows = some["row"].to_numpy()
        data, offsets = text_bytes(pa.array(some["text"], pa.large_string()))
        own = marks[np.searchsorted(owners, rows[0]) : np.searchsorted(owners, rows[-1], "right")]
        start = offsets[np.searchsorted(rows, own["row"])] + own["start"]
        change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + own["size"] + LENGTH - 1, minlength=len(data) + 1)
        removed = np.cumsum(change[: len(data)]) > 0
        for row, low, high in zip(rows.tolist(), offsets[:-1], offsets[1:], strict=True):
            gone = removed[low:high]
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            results[row] = high - low, int(gone.sum()), spans, hashlib.sha256(data[low:high][~gone].tobytes()).hexdigest()
    out = pd.DataFrame([results[row] for row in texts["row"]], columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    out.insert(0, "doc_id", texts["doc_id"].array)
    return out


def remove_repeated_bytes(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """For each document what is left without the 50-byte strings of documents with a smaller doc_id.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256
    of the bytes that stay. Matches are judged on the whole input. A null text is
    empty. Rows without an id neither lose bytes nor cause others to; rows that
    share an id don't affect each other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.approxQuantile("doc_id", shares, 0.01) if shares else []
    borders = [None, *sorted({int(c) for c in cuts}), None]
    marks = []
    with SuffixIndexes(docs.sparkSession, parts) as index:
        for low, high in zip(borders, borders[1:]):
            batch = docs if low is None else docs.where(F.col("doc_id") > low)
            marks.append(index.add(batch if high is None else batch.where(F.col("doc_id") <= high), last=high is None))
    found = reduce(DataFrame.union, marks)
    placed = docs.withColumn("bucket", (((F.col("row") % parts) + parts) % parts).cast("int"))
    windows = stored(_covered_windows(_windows(placed, found, parts), parts), "covered-windows")
    pairs = placed.groupBy("bucket").cogroup(found.union(windows).groupBy("bucket"))
    return pairs.applyInPandas(
        _judge, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
