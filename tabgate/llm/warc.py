"""A content-addressed web archive: payload bytes once for each digest, record headers apart.

`write_archive` writes two tables. `payloads` holds every distinct payload under
its SHA-256 digest, `records` one exact WARC/1.1 header for each page. A page
whose payload another page already has becomes a revisit record that refers to
it. `read_archive` joins the two into whole records again and verifies each
stored payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line; null, which concat_ws leaves out, for a null value. Line breaks in values are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe)


def write_archive(pages: DataFrame, path: str, min_shared_bytes: int = SMALLEST_SHARED) -> None:
    """Archive `pages` (page_id, url, html) under `path`.

    Of the pages with equal payloads of at least `min_shared_bytes`, that with
    the smallest page_id is the response and the others revisit it; smaller
    payloads are always responses. A null html is an empty payload, a null url
    leaves its header line out. Rows that repeat the smallest page_id are all
    responses.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    bodies = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = bodies.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_page"))
    stored.write.parquet(f"{path}/payloads")

    known = spark.read.parquet(f"{path}/payloads")
    originals = known.select("digest", "first_page", F.octet_length("payload").cast("bigint").alias("size"))
    revisit = (F.col("size") >= min_shared_bytes) & (F.col("page_id") != F.col("first_page"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_uri(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, _record_uri(F.col("first_page")))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    records = bodies.select("page_id", "url", "digest").join(originals, "digest")
    records.select("page_id", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records, one row for each page.

    `header` and `payload` are the exact bytes, `record` the WARC record made of
    them (a revisit has no body of its own, but its payload is found all the
    same). The other columns are read from the header. A payload that doesn't
    have its digest raises an error.
    """
    text = F.decode("header", "UTF-8")

    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    records = spark.read.schema("page_id bigint, header binary").parquet(f"{path}/records").select(
        "page_id",
        "header",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("digest"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("refers_to"),
    )
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    verified = payloads.select(
        F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.lit("damaged payload in the archive"))).alias("digest"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(verified, "digest").withColumn("record", F.concat("header", body, F.lit(b"\r\n\r\n")))
