from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from biasfit.llm import warc

BIG = "<p>é</p>" * 200
PAGES = [(1, "http://a/1", BIG), (7, "http://a/7", BIG), (3, None, BIG), (4, "u", "small"), (5, "u", "small"), (6, "v\r\nX: y", None)]


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, datetime(2020, 1, 2, tzinfo=UTC))
    return path


def test_index(spark, archive):
    found = {r.page_id: r for r in warc.read_index(spark, archive).collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 3)
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))


def test_records_state_their_length_and_payloads_are_stored_once(spark, archive):
    for row in warc.read_records(spark, archive).collect():
        head, block = bytes(row.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
    assert spark.read.parquet(f"{archive}/payloads").count() == 3
    assert {(r.page_id, r.html) for r in warc.read_pages(spark, archive).collect()} == {(i, h or "") for i, _, h in PAGES}


def test_damage_is_noticed(spark, archive, tmp_path):
    stored = spark.read.parquet(f"{archive}/payloads")
    stored.selectExpr("digest", "concat(payload, cast('x' as binary)) as payload").write.parquet(str(tmp_path / "bad/payloads"))
    spark.read.parquet(f"{archive}/records").write.parquet(str(tmp_path / "bad/records"))
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_index(spark, str(tmp_path / "bad")).collect()


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_index(spark, str(tmp_path / "none")).count() == 0
