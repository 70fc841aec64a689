"""Round trips through the web archive."""

import hashlib

import pytest

from tabgate.llm import queries, warc

BIG = "<p>" + "é" * 100


def archived(spark, rows, path):
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path)
    return {r.page_id: r for r in warc.read_archive(spark, path).collect()}


def test_records_come_back_exactly(spark, tmp_path):
    rows = [(5, "http://a/", BIG, 0), (3, "http://b/\r\nX: y", BIG, 0), (9, None, BIG, 0), (1, "u", None, 0), (2, "u", "", 0),
            (7, "u", "short", 0), (8, "u", "short", 0)]
    got = archived(spark, rows, str(tmp_path / "a"))
    assert len(got) == len(rows)
    for page_id, url, html, _ in rows:
        r, payload = got[page_id], (html or "").encode()
        assert bytes(r.payload) == payload and r.digest == hashlib.sha256(payload).hexdigest()
        assert r.payload_bytes == len(payload)
        revisit = html == BIG and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        body = b"" if revisit else payload
        head = bytes(r.header)
        assert bytes(r.record) == head + body + b"\r\n\r\n" and head.endswith(b"\r\n\r\n")
        assert f"\r\nContent-Length: {len(body)}\r\n".encode() in head and b"\r\nX: y" not in head


def test_payload_bytes_are_stored_once(spark, tmp_path):
    archived(spark, [(i, "u", BIG, 0) for i in range(50)], str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 1


def test_damage_is_noticed(spark, tmp_path):
    path = str(tmp_path / "a")
    archived(spark, [(1, "u", BIG, 0)], path)
    spark.read.parquet(f"{path}/payloads").selectExpr("digest", "encode('other', 'UTF-8') payload").write.parquet(f"{path}/x")
    (tmp_path / "a" / "payloads").rename(tmp_path / "a" / "old")
    (tmp_path / "a" / "x").rename(tmp_path / "a" / "payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, path).collect()


def test_whole_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    got = {r.page_id: r for r in queries.web_archive(spark, sf001).collect()}
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        payload = p.html.encode()
        original = first.setdefault(payload, p.page_id) if len(payload) >= 100 else p.page_id
        r = got[p.page_id]
        assert r.payload_digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        assert r.refers_to == (None if original == p.page_id else original)


def test_empty_table(spark, tmp_path):
    assert archived(spark, [], str(tmp_path / "a")) == {}
