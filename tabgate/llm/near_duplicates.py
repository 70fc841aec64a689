"""Documents joined by the Jaccard similarity of their word shingles, with MinHash bands.

1. Equal texts are one copy class, compared once.
2. Each class gets a MinHash signature, cut into bands. One length for all bands is
   worked out beforehand: the longest at which similar pairs still meet in some band
   with the target recall. Classes with an equal band are candidates.
3. Candidates are linked to their band's first class only, and the components of
   those links hold every pair that has to be compared. Large components are cut
   into blocks, so that each task compares two blocks at most, exactly.
4. A task returns sums and a spanning forest for its documents, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import free_name, stored
from tabgate.llm.components import connected_components
from tabgate.llm.shingles import minima, mix, shingle_hashes, word_hashes

SIMILARITY = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.9999
BLOCK = 256


def prefix_length(trees: int = TREES, depth: int = DEPTH, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which a pair of this similarity meets in some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _copy_key(text: str):
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def _sign(docs: DataFrame, doc_id: str, text: str, trees: int, length: int) -> DataFrame:
    """(id, copy, prefixes): one 64-bit key for each tree; none for a text without words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                rows = batch.slice(start, 2_000)
                shingles = shingle_hashes(word_hashes(rows.column(2)))
                filled = np.flatnonzero(shingles.lengths)
                values = minima(shingles.values, shingles.offsets[filled], trees * length).astype(np.uint64)
                keys = np.tile(np.arange(1, trees + 1, dtype=np.uint64)[:, None], len(filled))
                for level in range(length):
                    keys = mix(keys ^ values[level::length]) + np.uint64(level)
                offsets = np.concatenate([[0], np.cumsum(np.where(shingles.lengths > 0, trees, 0))])
                prefixes = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(keys.T.ravel().view(np.int64), pa.int64())
                )
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), prefixes], [doc_id, "copy", "prefixes"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(doc_id, _copy_key(text).alias("copy"), text)
    return rows.mapInArrow(sign, f"`{doc_id}` {kind}, copy string, prefixes array<bigint>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets of distinct values."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    sizes = np.diff(np.append(first, len(values)))
    columns = np.repeat(np.arange(len(first)), sizes)
    common = np.repeat(sizes > 1, sizes)
    owners, columns = owners[common], np.unique(columns[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, 8192):
        low, high = np.searchsorted(columns, [start, start + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[owners[low:high], columns[low:high] - start] = 1
        shared += held @ held.T
    return np.rint(shared).astype(np.int64)


def _compare(similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, a, b), rows in group.groupby(["component", "a", "b"], sort=False):
            rows = rows.drop_duplicates("copy")
            if len(rows) < 2:
                continue
            shingles = shingle_hashes(word_hashes(pa.array(rows["text"], pa.string())))
            sets = [np.unique(shingles[i]) for i in range(len(rows))]
            sizes = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            close = shared >= similarity * (sizes[:, None] + sizes - shared)
            np.fill_diagonal(close, False)
            if a != b:
                block = rows["block"].to_numpy()
                close &= block[:, None] != block
            root, before = np.arange(len(rows)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(close, root, len(rows)).min(axis=1))
            linked = close.any(axis=1)
            copies = rows["copy"].to_numpy()
            links = close @ rows["copies"].to_numpy()
            found.append(pd.DataFrame({"copy": copies[linked], "root": copies[root[linked]], "links": links[linked]}))
        return pd.concat(found) if found else pd.DataFrame({"copy": [], "root": [], "links": []})

    return compare


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, component) for copy classes that may be similar to another."""
    entries = classes.select(F.xxhash64("copy").alias("node"), F.explode("prefixes").alias("prefix"))
    nodes = entries.groupBy("prefix").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    met = entries.join(nodes.where("first < last"), "prefix").where("node > first")
    return connected_components(met.select("node", "first"))


def _verified(docs: DataFrame, members: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """(copy, root, links): exact links inside each pair of blocks of a component."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("copy", F.lit(1)), "blocks"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), _copy_key(text).alias("copy"))
    same = (texts["id"].eqNullSafe(placed["first_id"])) & (texts["copy"] == placed["copy"])
    rows = texts.join(placed, same).select(
        "component", placed["copy"], "copies", "text", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    )
    pairs = rows.withColumn("a", F.least("block", "with")).withColumn("b", F.greatest("block", "with")).drop("with")
    groups = members.count() // BLOCK + 1
    task = F.pmod(F.xxhash64("component", "a", "b"), F.lit(groups)).alias("task")
    return pairs.groupBy(task).applyInPandas(_compare(similarity), "copy string, root string, links bigint")


def similarity_classes(
    docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each document: id, `copy`, `class_id`, `class_copy` and `n_links`.

    `n_links` counts the other documents with at least this similarity, copies
    included. `class_id` is the smallest id among all documents reached over
    such links; a document without links is a class of its own. `copy` is a
    digest of the text, and `class_copy` that of the class's first document,
    which tells classes apart where different texts have the same id. A null text counts as empty; texts without words are
    similar to equal texts only. Repeated rows count as copies.
    """
    signed = stored(_sign(docs, doc_id, text, TREES, prefix_length(similarity=similarity)), "signatures")
    classes = signed.groupBy("copy").agg(
        F.min(doc_id).alias("first_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")
    )
    classes = stored(classes, "copy-classes")
    groups = _candidate_groups(classes)
    slim = classes.select("copy", "first_id", "copies", F.xxhash64("copy").alias("node"))
    members = stored(slim.join(groups, "node").drop("node"), "candidates")
    verified = stored(_verified(docs, members, doc_id, text, similarity), "verified-links")

    components = connected_components(verified.select("copy", "root")).withColumnRenamed("node", "copy")
    links = verified.groupBy("copy").agg(F.sum("links").alias("links"))
    linked = components.join(links, "copy").join(slim, "copy")
    smallest = linked.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.min(F.struct(F.col("first_id").isNull(), "first_id", "copy")).alias("first")
    )
    linked = linked.join(smallest, "component").select("copy", "class_id", "first.copy", "links").toDF(
        "copy", "class_id", "class_copy", "links"
    )
    result = slim.join(linked, "copy", "left").select(
        "copy",
        F.coalesce("class_id", "first_id").alias("class_id"),
        F.coalesce("class_copy", "copy").alias("class_copy"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.select(doc_id, "copy").join(result, "copy").select(doc_id, "copy", "class_id", "class_copy", "n_links")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with only the smallest id of each similarity class, all columns unchanged.

    Different texts with the same id, or none, each count as documents.
    """
    classes = similarity_classes(docs, similarity, doc_id, text)
    copy, first_copy, first_id = (free_name(docs.columns, name) for name in ("copy", "first_copy", "first_id"))
    first = classes.where("copy = class_copy").groupBy(F.col("copy").alias(first_copy)).agg(F.min(doc_id).alias(first_id))
    same = F.col(doc_id).eqNullSafe(F.col(first_id)) & (F.col(copy) == F.col(first_copy))
    kept = docs.withColumn(copy, _copy_key(text)).join(first, same, "left_semi")
    return kept.dropDuplicates([doc_id, copy]).drop(copy)
