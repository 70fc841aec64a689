"""Passages that repeat across documents, by MinHash banding of paragraphs.

A repeated passage rarely starts and ends where a line does, so a paragraph here
is any run of 32 words. Two permutations pick each paragraph's least shingles as
its bands of one row, which meet with high probability at a similarity of 0.8
and always for equal paragraphs. Neighbouring paragraphs mostly pick the same
shingles, so a text has only about one band for every seven words.

Bands that meet another document's are chained into passages, each against the
earliest document. Both sides' words are then compared exactly.

The earliest document with a band may have no more than a common phrase, while a
later one has the whole passage. Paragraphs that are in no repeat yet are
therefore looked up as a whole: the earliest document with the same 32 words is
sure to have a repeat. Only paragraphs whose bands all stand in several
documents can be equal to another, so few have to be looked up.

An edited passage may have no 32 words in a row as they were, and each of its
bands an earlier document with only a part of it. Two bands on both sides of an
edit seldom stand together in such a part, so bands that stand outside the
repeats somewhere are looked up in pairs too, which lead to the earliest document
that has both.

Removals that overlap or share a source form clusters, the components of their
links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgate.llm.columns import passing_folder, stored, stored_at
from tabgate.llm.components import connected_components
from tabgate.llm.shingles import WORDS, Ragged, low_bits, mix, permutations, shingle_hashes, word_hashes

PARAGRAPH = 32
BANDS = 2
SIMILARITY = 0.8
#: Bands of one chain keep their distance to the source within this many words.
DRIFT = 128
#: Bands that more than one in this many rows have are dealt to all tasks.
FREQUENT = 1_000
#: An edit may add or hide some bands between two that stand on both sides of it.
NEIGHBOURS = 4
#: Shingles in a paragraph.
SPAN = PARAGRAPH - WORDS + 1


def paragraph_bands(shingles: Ragged, bands: int = BANDS) -> tuple[np.ndarray, np.ndarray]:
    """Where each paragraph starts, and the indexes of its least shingles, one row for each permutation."""
    count = len(shingles.values)
    starts = np.arange(max(0, count - SPAN + 1))
    owner = np.repeat(np.arange(len(shingles.lengths)), shingles.lengths)
    starts = starts[owner[: len(starts)] == owner[SPAN - 1 :]] if len(starts) else starts
    least = np.zeros((bands, len(starts)), int)
    for row, (factor, addend) in enumerate(zip(*permutations(bands, seed=5), strict=True)):
        value = (low_bits(shingles.values) * factor + addend).astype(np.uint64)
        value = (value << np.uint64(32)) | np.arange(count, dtype=np.uint64)
        width = 1
        while width < SPAN and len(starts):
            step = min(width, SPAN - width)
            value = np.minimum(value[: len(value) - step], value[step:])
            width += step
        least[row] = value[starts] & np.uint64(0xFFFFFFFF) if len(starts) else 0
    return starts, least


def band_positions(shingles: Ragged, bands: int = BANDS) -> np.ndarray:
    """Indexes of the shingles that are least in some paragraph of their text under some permutation."""
    chosen = np.zeros(len(shingles.values), bool)
    chosen[paragraph_bands(shingles, bands)[1]] = True
    return np.flatnonzero(chosen)


def _bands(docs: DataFrame) -> DataFrame:
    """(band, doc_id, at): hashes of the chosen shingles and their place in the text."""

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                rows = batch.slice(start, 1_000)
                shingles = shingle_hashes(word_hashes(rows.column(1)))
                at = band_positions(shingles)
                owner = np.searchsorted(shingles.offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shingles.values[at].view(np.int64)),
                        rows.column(0).take(pa.array(owner)),
                        pa.array((at - shingles.offsets[owner]).astype(np.int32)),
                    ],
                    ["band", "doc_id", "at"],
                )

    return docs.mapInArrow(pick, "band bigint, doc_id bigint, at int")


def _split_frequent(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` whose key is none of the most frequent ones, and the other rows.

    A key is frequent if a sample of one row in a hundred has it more than once
    in `1 / FREQUENT` rows, so there are at most `FREQUENT` of them. The sample
    only decides how rows are dealt to tasks, not what becomes of them.
    """
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "at"), F.lit(100)) == 0).groupBy(key).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    top = sample.where("n > 10").orderBy(F.desc("n")).limit(FREQUENT).withColumn("total", total)
    is_frequent = F.col(key).isin([found[0] for found in top.where(F.col("n") * FREQUENT > F.col("total")).select(key).collect()])
    return rows.where(~is_frequent), rows.where(is_frequent)


def _shared(rows: DataFrame, key: str, unfold: Callable[[DataFrame], DataFrame] = lambda rows: rows, keep: Iterable[str] = ()) -> DataFrame:
    """(band, doc_id, at, kept_id, kept_at) for all bands of several documents, with their first place in the earliest one.

    The columns `keep` stay too. Rows are dealt to tasks by `key`, once, and then unfolded to bands; equal
    bands have equal keys. Rows with a frequent key stay where they are, and the
    first places of their bands, found by partial aggregates, are joined to them;
    where bands are the keys, these are `FREQUENT` rows at most.
    """
    usual, frequent = _split_frequent(rows, key)
    first, last = F.min(F.struct("doc_id", "at")), F.max("doc_id")
    along = Window.partitionBy(*dict.fromkeys([key, "band"]))
    usual = unfold(usual.repartition(key)).withColumns({"first": first.over(along), "last": last.over(along)})
    frequent = unfold(frequent)
    places = frequent.groupBy("band").agg(first.alias("first"), last.alias("last"))
    frequent = frequent.join(F.broadcast(places) if key == "band" else places, "band")
    columns = ["band", "doc_id", "at", *keep, F.col("first.doc_id").alias("kept_id"), F.col("first.at").alias("kept_at")]
    return usual.where("first.doc_id < last").select(*columns).union(frequent.where("first.doc_id < last").select(*columns))


def _chains(met: DataFrame, drift: int = DRIFT, gap: int = 2 * PARAGRAPH, before: int = SPAN - 1, more: str = "0") -> DataFrame:
    """Stretches of a document whose bands all lead to nearby places of one earlier document.

    A row stands for its place and as many after it as `more` says.
    `low` and `high` bound the shingles of the stretch, `kept_low` and `kept_high` those of its source.
    """
    met = met.withColumn("drift", F.floor((F.col("at") - F.col("kept_at")) / drift))
    along = Window.partitionBy("doc_id", "kept_id", "drift").orderBy("at")
    broken = F.coalesce((F.col("at") - F.lag("at").over(along) > gap).cast("int"), F.lit(0))
    chained = met.withColumn("broken", broken).withColumn("chain", F.sum("broken").over(along))
    edge = F.expr(more) + SPAN - 1
    return chained.groupBy("doc_id", "kept_id", "drift", "chain").agg(
        F.greatest(F.min("at") - before, F.lit(0)).alias("low"),
        F.max(F.col("at") + edge).alias("high"),
        F.greatest(F.min("kept_at") - before, F.lit(0)).alias("kept_low"),
        F.max(F.col("kept_at") + edge).alias("kept_high"),
    ).drop("drift", "chain")


def _outside(met: DataFrame, repeats: DataFrame, before: int, more: str = "0") -> DataFrame:
    """Rows of `met` for which no single repeat holds the words from `before` shingles ahead to a paragraph's length behind its last place."""
    spans = repeats.select(F.col("doc_id").alias("in_id"), "start_word", (F.col("start_word") + F.col("n_words")).alias("end_word"))
    low, high = F.greatest(F.col("at") - before, F.lit(0)), F.col("at") + F.expr(more) + PARAGRAPH
    return met.join(spans, (F.col("doc_id") == F.col("in_id")) & (F.col("start_word") <= low) & (F.col("end_word") >= high), "left_anti")


def _paragraphs(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """The paragraphs whose bands are all in `bands`.

    Neighbours that pick the same shingles share a row: `pair` is a hash of
    these shingles, `at` the place of the first, and `contents` has a hash of
    all words of each.
    """
    listed = bands.groupBy("doc_id").agg(F.collect_list("at").alias("places"))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                words = word_hashes(rows.column(1))
                shingles, whole = shingle_hashes(words), shingle_hashes(words, PARAGRAPH)
                places, counts = rows.column(2).flatten().to_numpy(), rows.column(2).value_lengths().to_numpy()
                lengths = np.repeat(shingles.lengths, counts)
                wanted = np.zeros(len(shingles.values), bool)
                wanted[(np.repeat(shingles.offsets[:-1], counts) + places)[places < lengths]] = True
                starts, least = paragraph_bands(shingles)
                open_ones = wanted[least].all(axis=0)
                starts, least = starts[open_ones], least[:, open_ones]
                owner = np.searchsorted(shingles.offsets, starts, "right") - 1
                at = starts - shingles.offsets[owner]
                follows = (np.diff(starts) == 1) & (np.diff(owner) == 0) & (np.diff(least) == 0).all(axis=0)
                heads = np.flatnonzero(np.concatenate([[True], ~follows])[: len(starts)])
                picked = shingles.values[least[:, heads]]
                contents = pa.array(whole.values[whole.offsets[owner] + at].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(mix(picked[0] + mix(picked[1])).view(np.int64)),
                        rows.column(0).take(pa.array(owner[heads])),
                        pa.array(at[heads].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.append(heads, len(starts)).astype(np.int32)), contents),
                    ],
                    ["pair", "doc_id", "at", "contents"],
                )

    rows = docs.join(listed, "doc_id").select("doc_id", "text", "places")
    return rows.mapInArrow(pick, "pair bigint, doc_id bigint, at int, contents array<bigint>")


def _each_paragraph(rows: DataFrame) -> DataFrame:
    """(pair, doc_id, at, more, band) with the hash of each paragraph's words as its band, for the first of rows with equal contents."""
    firsts = rows.groupBy("pair", "contents").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    each = firsts.select("pair", "first.*", F.lit(0).alias("more"), F.posexplode("contents").alias("step", "band"))
    return each.withColumn("at", F.col("at") + F.col("step")).drop("step")


def _equal_paragraphs(rows: DataFrame) -> DataFrame:
    """Places of paragraphs that an earlier document has too, with one of its places.

    Rows with equal contents lead to the first of them, and only this one's
    paragraphs are looked up singly, so copies add no more than a row each. A row
    stands for the paragraph at its place and the `more` that follow.
    """
    whole = rows.select(F.xxhash64("pair", "contents").alias("band"), "doc_id", "at", (F.size("contents") - 1).alias("more"))
    copies = _shared(whole, "band", keep=["more"])
    return copies.union(_shared(rows, "pair", _each_paragraph, keep=["more"])).where("doc_id > kept_id")


def _neighbouring_bands(bands: DataFrame) -> DataFrame:
    """(band, doc_id, at, more): each band with each of the next `NEIGHBOURS`, as one hash, and the distance between them.

    Bands more than two paragraphs apart make no pair.
    """
    behind = Window.partitionBy("doc_id").orderBy("at").rowsBetween(1, NEIGHBOURS)
    pairs = bands.withColumn("following", F.collect_list(F.struct("band", "at")).over(behind)).withColumn("next", F.explode("following"))
    pairs = pairs.select(F.xxhash64("band", "next.band").alias("band"), "doc_id", "at", (F.col("next.at") - F.col("at")).alias("more"))
    return pairs.where(F.col("more") <= 2 * PARAGRAPH)


@contextmanager
def _texts_by_id(docs: DataFrame) -> Iterator[DataFrame]:
    """`docs` as a table in buckets of `doc_id`, so that the joins with places in them move no text."""
    spark = docs.sparkSession
    name, buckets = f"passage_texts_{uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    with passing_folder(spark, "texts") as path:
        docs.repartition(buckets, "doc_id").write.bucketBy(buckets, "doc_id").option("path", path).saveAsTable(name)
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def _stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, low, high, shingles) for the wanted (doc_id, low, high), with 32 bits of each shingle's hash."""
    listed = wanted.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                shingles = shingle_hashes(word_hashes(rows.column(1)))
                ids, lists = rows.column(0).to_pylist(), rows.column(2).to_pylist()
                found = [
                    (doc_id, r["low"], r["high"], low_bits(shingles[i][r["low"] : r["high"] + 1]).view(np.int32))
                    for i, (doc_id, ranges) in enumerate(zip(ids, lists, strict=True))
                    for r in ranges
                ]
                columns = list(zip(*found, strict=True)) or [()] * 4
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "low", "high", "shingles"]
                )

    rows = docs.join(listed, "doc_id").select("doc_id", "text", "ranges")
    return rows.mapInArrow(cut, "doc_id bigint, low int, high int, shingles array<int>")


def compare(own: np.ndarray, kept: np.ndarray, similarity: float = SIMILARITY) -> list[tuple[int, int, int, float]]:
    """Repeats of `kept` in `own`: first shingle and words in `own`, first shingle in `kept`, and similarity.

    Runs of common shingles are joined over the edits between them for as long
    gaps are small for what they join. Stretches as long as a paragraph are then
    verified exactly, as a whole or else run by run.
    """
    common = np.concatenate([[False], np.isin(own, kept), [False]])
    starts, ends = np.flatnonzero(~common[:-1] & common[1:]), np.flatnonzero(common[:-1] & ~common[1:])
    runs = list(zip(starts.tolist(), ends.tolist(), strict=True))
    stretches: list[list[tuple[int, int]]] = []
    for start, end in runs:
        if stretches:
            held = sum(b - a for a, b in stretches[-1]) + end - start
            if held >= similarity * (held + 2 * (start - stretches[-1][-1][1])):
                stretches[-1].append((start, end))
                continue
        stretches.append([(start, end)])
    found = []
    for stretch in stretches:
        whole = _repeat(own, kept, stretch[0][0], stretch[-1][1], similarity)
        found += [whole] if whole else [r for a, b in stretch if (r := _repeat(own, kept, a, b, similarity))]
    return found


def _repeat(own: np.ndarray, kept: np.ndarray, start: int, end: int, similarity: float) -> tuple | None:
    """`own[start:end]` as a repeat, if it is long enough and similar to a stretch of `kept` of about its length."""
    size = end - start
    if size < SPAN:
        return None
    mine = np.unique(own[start:end])
    for at in np.flatnonzero(kept == own[start]).tolist():
        near = np.flatnonzero(np.isin(kept[at : at + size + size // 4], mine))
        theirs = np.unique(kept[at : at + near[-1] + 1])
        both = len(np.intersect1d(mine, theirs, assume_unique=True))
        share = both / (len(mine) + len(theirs) - both)
        if share >= similarity:
            return start, size + WORDS - 1, at, share
    return None


def _verify(chains: DataFrame, stretches: DataFrame, similarity: float) -> DataFrame:
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, kept = batch.column(4), batch.column(5)
            rows = []
            for i, (doc_id, low, kept_id, kept_low) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True)):
                for start, words, kept_start, share in compare(own[i].values.to_numpy(), kept[i].values.to_numpy(), similarity):
                    rows.append((doc_id, low + start, words, kept_id, kept_low + kept_start, share))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "start_word", "n_words", "kept_id", "kept_start_word", "similarity"],
            )

    source = stretches.toDF("kept_id", "kept_low", "kept_high", "kept_shingles")
    both = chains.join(stretches, ["doc_id", "low", "high"]).join(source, ["kept_id", "kept_low", "kept_high"])
    return both.select("doc_id", "low", "kept_id", "kept_low", "shingles", "kept_shingles").mapInArrow(
        verify, "doc_id bigint, start_word bigint, n_words bigint, kept_id bigint, kept_start_word bigint, similarity double"
    )


def _repeats(docs: DataFrame, chains: DataFrame, similarity: float) -> DataFrame:
    """The repeats in `chains` after a comparison of both sides' words."""
    wanted = chains.select("doc_id", "low", "high").union(chains.select("kept_id", "kept_low", "kept_high"))
    with passing_folder(docs.sparkSession, "stretches") as path:
        stretches = stored_at(_stretches(docs, wanted), path)
        return stored(_verify(chains, stretches, similarity).distinct(), "repeats")


def _clusters(repeats: DataFrame) -> DataFrame:
    """`repeats` with `cluster_id`, the smallest document among passages linked by a repeat or an overlap."""
    own = repeats.select("doc_id", F.col("start_word").alias("start"), "n_words")
    kept = repeats.select(F.col("kept_id").alias("doc_id"), F.col("kept_start_word").alias("start"), "n_words")
    by_start = Window.partitionBy("doc_id").orderBy("start")
    spans = own.union(kept).groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("n_words")).alias("end"))
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.when(F.coalesce(F.col("start") >= reached, F.lit(True)), F.col("start")))
    spans = spans.select("doc_id", "start", F.struct("doc_id", F.max("opens").over(by_start).alias("at")).alias("region"))
    spans = stored(spans, "passage-regions")
    kept_spans = spans.toDF("kept_id", "kept_start_word", "kept_region")
    linked = repeats.join(spans.withColumnRenamed("start", "start_word"), ["doc_id", "start_word"])
    linked = stored(linked.join(kept_spans, ["kept_id", "kept_start_word"]), "linked-passages")
    components = connected_components(linked.select("region", "kept_region")).select(
        F.col("node").alias("region"), F.col("component.doc_id").alias("cluster_id")
    )
    return linked.join(components, "region").drop("region", "kept_region")


def find_repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of 32 words or more that an earlier document, one with a smaller doc_id, also has.

    One row for each removal: doc_id, start_word, n_words (both count words from
    the start of the text), kept_id and kept_start_word (where the passage
    stays), similarity and cluster_id. Documents without such a passage have no
    row, nor have null texts and rows without an id. Rows with one id count as
    one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    spark = docs.sparkSession
    with passing_folder(spark, "bands") as path, passing_folder(spark, "shared-bands") as shared_path, _texts_by_id(docs) as texts:
        shared = stored_at(_shared(stored_at(_bands(docs), path), "band"), shared_path)
        met = shared.where("doc_id > kept_id")
        repeats = _repeats(texts, stored(_chains(met), "chains"), similarity)
        open_bands = _outside(met, repeats, SPAN - 1).select("band").distinct()
        uncovered = _outside(met, repeats, 0, str(1 - SPAN)).select("band").distinct()
        with passing_folder(spark, "uncovered-bands") as uncovered_path, passing_folder(spark, "paragraphs") as paragraphs_path:
            paragraphs = stored_at(_paragraphs(texts, shared.join(open_bands, "band", "left_semi")), paragraphs_path)
            equal = _outside(_equal_paragraphs(paragraphs), repeats, 0, "more")
            holders = stored_at(shared.join(uncovered, "band", "left_semi").select("band", "doc_id", "at"), uncovered_path)
            together = _shared(_neighbouring_bands(holders), "band", keep=["more"]).where("doc_id > kept_id")
            together = _outside(together, repeats, 0, f"more - {SPAN - 1}")
            chains = _chains(equal, drift=1, gap=SPAN, before=0, more="more").union(_chains(together, more="more"))
            chains = stored(chains.distinct(), "paragraph-chains")
        return _clusters(repeats.union(_repeats(texts, chains, similarity)).distinct())
