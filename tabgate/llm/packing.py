"""Documents packed into training sequences of a fixed number of tokens: concatenate and cut.

All documents in order form one long stream of tokens. The first pass tokenizes
them and counts within each partition; prefix sums over the partitions' totals
then give every document's place in the stream, and the stream is cut into
windows. A document that crosses a cut gives one piece on each side. Only the
last sequence can fall short of the length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.session import fresh_dir

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; the end-of-text mark gets the next free id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: max(merges.values()) + 1}
    )


def tokenize(docs: DataFrame, rank_file: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids with `end_id` behind them, and its place within its partition.

    `ids` holds little-endian unsigned 32-bit numbers; `part` and `before` are
    the partition and the tokens that precede the document there.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = load_encoding(ranks.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [
                    np.array(encoding.encode(t or "", allowed_special="all") + [end_id], "<u4").tobytes()
                    for t in rows.column(1).to_pylist()
                ]
                sums = list(accumulate((len(x) // 4 for x in ids), initial=before))
                before = sums.pop()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(sums, pa.int64()), pa.array(ids, pa.binary())],
                    [doc_id, "part", "before", "ids"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"`{doc_id}` {kind}, part int, before bigint, ids binary")


def pack(
    docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of all documents, each with its sequence and its tokens.

    Columns: the document's id, `start` (its tokens before the piece),
    `length`, `doc_tokens`, `sequence_id`, `offset` (place in the sequence) and
    `ids` (little-endian unsigned 32-bit numbers). A null or empty text is just
    the end token; repeated rows are packed each time.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "tokens")
    tokens = tokenize(docs, rank_file, end_id, doc_id, text)
    tokens.write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(tokens.schema).parquet(path)

    size = F.octet_length("ids") / 4
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + size).cast("bigint").alias("total")).orderBy("part").collect()
    bases = accumulate((row.total for row in totals), initial=0)
    base = spark.createDataFrame([(row.part, at) for row, at in zip(totals, bases)], "part int, base bigint")

    placed = tokens.join(F.broadcast(base), "part").select(
        doc_id, "ids", size.cast("bigint").alias("doc_tokens"), (F.col("base") + F.col("before")).alias("at")
    )
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.col("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        )

    pieces = F.transform(F.sequence(F.floor(F.col("at") / length), last), piece)
    return placed.select(doc_id, F.inline(pieces))
