"""The text operators applied to whole tables of a data folder, each with its production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.llm import decontamination, main_text, manifest, near_duplicates, packing, pii, quality, secrets, token_alignment, url_filter, warc
from tabgate.llm import repeated_bytes
from tabgate.llm import repeated_passages as repeated
from tabgate.llm.columns import read_table
from tabgate.session import fresh_dir

#: Sites whose pages are taken or left whatever their URLs say otherwise; the longest that fits decides.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, a digest of those spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = [F.col(f.kind) for f in secrets.FORMATS]
    return found.select(
        "doc_id",
        *[F.size(f.kind).cast("long").alias(f"n_{f.kind}") for f in secrets.FORMATS],
        F.sha2(secrets.joined(secrets.by_start(*known)), 256).alias("base_sha256"),
        secrets.joined(secrets.by_start(*known, F.col("random"))).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the base rules and the whole cascade keep it."""
    return quality.measure(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), rank_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archive back and reports each record."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links to others."""
    classes = near_duplicates.similarity_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of those spans, and all spans as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.find_personal_data(docs).alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS],
        F.sha2(secrets.joined(known), 256).alias("base_sha256"),
        secrets.joined(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat an earlier document, with what they repeat and their cluster."""
    return repeated.find_repeated_passages(read_table(spark, data_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that an earlier one has."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of the whole table of documents, and for each row the proof that it is in there unchanged.

    To show that a proof tells changed rows, one in three is checked with its text in lower case.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.when(changed, lower).otherwise(F.col("text")))
    docs = read_table(spark, data_dir, "documents").withColumn("found", found)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = manifest.build_manifest(docs, fields, row_id="doc_id", group="lang", keep=["found"])
    digests = {
        "leaf": F.col("leaf"),
        "subroot": F.col("subroot"),
        "root": F.col("root"),
        "proof_sha256": manifest.digest_of_all(manifest.siblings(F.col("path"))),
        "folded_root": manifest.fold(F.col("found"), F.col("path")),
    }
    shown = rows.select("doc_id", *[F.lower(F.hex(digest)).alias(name) for name, digest in digests.items()])
    return shown.withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual its matches are in all of them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rows.withColumn("groups_sha256", digest).drop("groups")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's URL lets it into the corpus, by site rules and by its vocabulary."""
    judged = url_filter.judge_url("url", SITE_RULES).alias("judged")
    return read_table(spark, data_dir, "pages").select("page_id", judged).select("page_id", "judged.*")
