"""Numbered records of quoted CSV files, read in splits.

Spark reads a CSV file whose fields may hold line breaks in one task, since no split
can tell by itself whether it starts inside a field. Here each split counts its quotes
and the records that would start in it in both cases. These counts, added up in
file order, give every split its true start and its first record's number. A second
pass then numbers the records in parallel, and the lines of a record are put together
by that number, wherever the files were split.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.functions.text import quote

ROW = "row_number"
PARSING = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass
class Split:
    """Where a split of a file stands: inside a quoted field or not, and after how many records of the file."""

    inside: int = 0
    records: int = 0


@dataclass(frozen=True)
class CsvFiles:
    """One or more CSV files with the same header: their column names, number of records and splits.

    ``starts`` has, for each split, its place and how many records other files have before it.
    """

    path: str
    names: list[str]
    count: int
    starts: dict[tuple[str, int], tuple[Split, int]]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each split, a piece at a time and in order."""
    for batch in batches:
        files, starts = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        codes = files.indices.to_numpy()
        edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        for lo, hi in zip([0, *edges], [*edges, len(codes)]):
            if lo < hi:
                yield (files.dictionary[codes[lo]].as_py(), int(starts[lo])), batch.column(2).slice(lo, hi - lo)


def _walk(split: Split, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line, whether it starts inside a field, and whether it is blank. Moves ``split`` behind the lines."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
    inside = (split.inside + np.concatenate([[0], quotes[:-1]])) % 2 == 1
    split.inside = int(split.inside + quotes[-1]) % 2
    blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
    return inside, blank


def _first_record(lines: pa.Array) -> str:
    balanced = np.cumsum(pc.count_substring(lines, '"').to_numpy()) % 2 == 0
    return "\n".join(lines.slice(0, int(np.argmax(balanced)) + 1).to_pylist())


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each split's quotes, the records that start in it from outside and from inside a field, and a file's header."""
    found = {}
    for key, lines in _pieces(batches):
        split, counts, header = found.setdefault(key, (Split(), np.zeros(2, np.int64), _first_record(lines) if key[1] == 0 else None))
        inside, blank = _walk(split, lines)
        counts += [np.count_nonzero(~inside & ~blank), np.count_nonzero(inside & ~blank)]
    rows = [(file, start, split.inside, *map(int, counts), header) for (file, start), (split, counts, header) in found.items()]
    names = ["file", "start", "quotes", "outside", "inside", "header"]
    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
        [("file", pa.string()), *[(n, pa.int64()) for n in names[1:5]], ("header", pa.string())]))


def scan(spark: SparkSession, path: str) -> CsvFiles:
    """Count the records of the file ``path``, or of the files in that folder in the order of their names.

    Blank lines are no records. A column without a name is called ``_c`` and its position.
    Fails if a file ends inside a quoted field or if the headers differ.
    """
    counts = _lines(spark, path).mapInArrow(
        _count, "file string, start bigint, quotes bigint, outside bigint, inside bigint, header string").collect()
    starts, headers, before = {}, set(), 0
    for file, rows in groupby(sorted(counts, key=lambda r: (r.file, r.start)), key=lambda r: r.file):
        now = Split()
        for row in rows:
            if row.start == 0:
                headers.add(row.header.removesuffix("\r").removeprefix("\ufeff"))
            starts[file, row.start] = Split(now.inside, now.records), before
            now = Split((now.inside + row.quotes) % 2, now.records + (row.inside if now.inside else row.outside))
        if now.inside:
            raise ValueError(f"{file} ends inside a quoted field")
        before += max(now.records - 1, 0)
    if len(headers) != 1:
        raise ValueError(f"{path} has {len(headers)} different headers, not one")
    names = next(csv.reader(io.StringIO(headers.pop(), newline="")))
    return CsvFiles(path, [name or f"_c{i}" for i, name in enumerate(names)], before, starts)


def read_records(spark: SparkSession, files: CsvFiles) -> DataFrame:
    """All fields as text, with ``row_number``: a record's place in file order, from 0."""
    starts = spark.sparkContext.broadcast(files.starts)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line = {}, 0
        for key, lines in _pieces(batches):
            first, before = starts.value[key]
            split = current.setdefault(key, Split(first.inside, first.records))
            inside, blank = _walk(split, lines)
            records = split.records + np.cumsum(~inside & ~blank)
            split.records = int(records[-1])
            kept = np.flatnonzero((inside | ~blank) & (records > 1))
            at = np.arange(line, line + len(lines))[kept]
            line += len(lines)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before + records[kept] - 2), pa.array(np.full(len(kept), key[1])), pa.array(at), lines.take(pa.array(kept))],
                [ROW, "start", "line", "value"])

    lines = _lines(spark, files.path).mapInArrow(number, f"{ROW} bigint, start bigint, line bigint, value string")
    in_order = F.array_sort(F.collect_list(F.struct("start", "line", "value")))["value"]
    records = lines.groupBy(ROW).agg(F.regexp_replace(F.array_join(in_order, "\n"), "\r$", "").alias("record"))
    schema = ", ".join(f"{quote(name)} string" for name in files.names)
    return records.select(ROW, F.from_csv("record", schema, PARSING).alias("fields")).select(ROW, "fields.*")
