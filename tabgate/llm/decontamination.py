"""Benchmark items that leaked into documents, by size-partitioned MinHash containment search.

An item is short and a document can be long, so their Jaccard similarity says
nothing. Items are therefore partitioned by size, and for each size class a
document is seen as overlapping windows of twice that size: a copied item lies
wholly in one window, whose similarity with it has a known lower bound. That
bound gives the number of MinHash values needed for the target recall. Whatever
they propose is verified by the exact share of the item's shingles in the
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.llm.shingles import Ragged, minima, shingle_hashes, word_hashes

SMALLEST = 8
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000


def hashes_needed(containment: float, recall: float) -> int:
    """MinHash values that find an item of at least half its class's size with probability `recall`.

    With n shingles, n >= size / 2, of which the share `containment` is among
    the 2 * size of a window, the similarity is least for n = size / 2.
    """
    least = containment * 0.5 / (2 + 0.5 - containment * 0.5)
    return math.ceil(math.log(1 - recall) / math.log(1 - least))


@dataclass(frozen=True)
class SizeClass:
    """Items of size / 2 to size shingles: their numbers and MinHash values, sorted for each permutation."""

    size: int
    values: np.ndarray
    items: np.ndarray
    seen: np.ndarray

    def lookup(self, k: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index into `values`, item) with equal MinHash value number `k`."""
        at = np.flatnonzero(self.seen[k, values & np.uint32(0xFFFF)])
        low = np.searchsorted(self.values[k], values[at], "left")
        high = np.searchsorted(self.values[k], values[at], "right")
        many = high - low
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(at, many), self.items[k, np.repeat(low, many) + within]


def _shingles(texts: pa.Array) -> Ragged:
    return shingle_hashes(word_hashes(pc.utf8_lower(texts)))


def index_items(shingles: Ragged, count: int) -> list[SizeClass]:
    """The size classes that occur, from small to large."""
    numbers = np.flatnonzero(shingles.lengths)
    if not len(numbers):
        return []
    signatures = minima(shingles.values, shingles.offsets[numbers], count)
    sizes = np.maximum(SMALLEST, 2 ** np.ceil(np.log2(shingles.lengths[numbers])).astype(int))
    classes = []
    for size in np.unique(sizes):
        own = signatures[:, sizes == size]
        order = np.argsort(own, axis=1)
        seen = np.zeros((count, 0x10000), bool)
        np.put_along_axis(seen, (own & np.uint32(0xFFFF)).astype(int), True, axis=1)
        classes.append(
            SizeClass(int(size), np.take_along_axis(own, order, 1), numbers[sizes == size][order], seen)
        )
    return classes


def candidates(documents: Ragged, classes: list[SizeClass], count: int) -> set[tuple[int, int]]:
    """Pairs (document, item) that share a MinHash value in some window."""
    found: set[tuple[int, int]] = set()
    if not len(documents.values) or not classes:
        return found
    size = classes[0].size
    blocks = -(-documents.lengths // size)
    owner = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    least = minima(documents.values, documents.offsets[owner] + number * size, count)
    for of_size in classes:
        while size < of_size.size:
            starts = np.flatnonzero(number % 2 == 0)
            least = np.minimum.reduceat(least, starts, axis=1)
            owner, number, size = owner[starts], number[starts] // 2, size * 2
        together = np.append(owner[1:] == owner[:-1], False)
        following = np.where(together, np.arange(len(owner)) + 1, np.arange(len(owner)))
        for k in range(count):
            windows, items = of_size.lookup(k, np.minimum(least[k], least[k][following]))
            found.update(zip(owner[windows].tolist(), items.tolist(), strict=True))
    return found


def _search(docs: DataFrame, items: list, containment: float, recall: float, columns: tuple[str, str, str]) -> DataFrame:
    doc_id, item_id, text = columns
    count = hashes_needed(containment, recall)
    shingles = _shingles(pa.array([item[1] for item in items], pa.string()))
    shared = docs.sparkSession.sparkContext.broadcast(
        ([item[0] for item in items], [np.unique(shingles[i]) for i in range(len(items))], index_items(shingles, count))
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, classes = shared.value
        for batch in batches:
            documents = _shingles(batch.column(1))
            rows = []
            for row, item in sorted(candidates(documents, classes, count)):
                share = float(np.isin(wanted[item], documents[row]).mean())
                if share >= containment:
                    rows.append((row, ids[item], share))
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64())],
                [doc_id, item_id, "containment"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(search, f"`{doc_id}` {kind}, `{item_id}` bigint, containment double")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    recall: float = 0.999,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Pairs of document and benchmark item where the document holds at least `containment` of the item.

    Case is ignored. The result has one row (doc_id, item_id, containment) for
    each pair of rows. Null and empty texts match nothing; repeated rows are
    reported each time. Items are read in blocks of ITEMS_PER_PASS, each
    broadcast and searched for in all documents.
    """
    rows = benchmark.select(F.col(item_id).cast("bigint"), text).toLocalIterator()
    passes = []
    while block := list(islice(rows, ITEMS_PER_PASS)):
        passes.append(_search(docs, block, containment, recall, (doc_id, item_id, text)))
    return reduce(DataFrame.unionAll, passes or [_search(docs.limit(0), [], containment, recall, (doc_id, item_id, text))])
