"""A content-addressed web archive in WARC 1.1 records.

The archive is a folder of two Parquet tables. ``payloads`` holds the bytes of
each distinct payload once, under their SHA-256. ``records`` holds the exact
header bytes of every record and the digest of its payload. Joined, they give
the original records back byte for byte; digests are verified on the way.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads from this size on are written as one response that others revisit.
REVISIT_FROM_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
FIELD_END = "\r\n"


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def record_head(response: Column, original: Column, written_at: datetime) -> Column:
    """The WARC fields and the HTTP header of a record, up to where the payload begins."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{FIELD_END}Content-Type: text/html; charset=utf-8{FIELD_END}Content-Length: "),
        F.col("length").cast("string"),
        F.lit(FIELD_END * 2),
    )
    # Line ends inside a URL would end the field.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    block = F.length(http) + F.when(response, F.col("length")).otherwise(0)
    fields = [
        (F.lit("WARC-Type"), F.when(response, "response").otherwise("revisit")),
        (F.lit("WARC-Record-ID"), record_id(F.col("page_id"))),
        (F.lit("WARC-Date"), F.lit(written_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        (F.lit("WARC-Target-URI"), url),
        (F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha256:"), F.col("digest"))),
        (F.lit("WARC-Profile"), F.when(~response, F.lit(REVISIT_PROFILE))),
        (F.lit("WARC-Refers-To"), F.when(~response, record_id(original))),
        (F.lit("Content-Type"), F.lit("application/http; msgtype=response")),
        (F.lit("Content-Length"), block.cast("string")),
    ]
    # concat_ws leaves out the fields that are null.
    lines = F.concat_ws(FIELD_END, F.lit("WARC/1.1"), *[F.concat(name, F.lit(": "), value) for name, value in fields])
    return F.concat(lines, F.lit(FIELD_END * 2), http).cast("binary")


def write_archive(pages: DataFrame, path: str, written_at: datetime | None = None) -> None:
    """Archives every row of ``pages(page_id, url, html)`` into the new folder ``path``.

    A null ``html`` is an empty payload. Of records with equal payloads of at
    least ``REVISIT_FROM_BYTES``, that with the largest ``page_id`` is the
    response and the others revisit it; rows that repeat this page are responses
    too. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
        "page_id", "url", F.octet_length("payload").cast("bigint").alias("length"), F.sha2("payload", 256).alias("digest"), "payload"
    )
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    facts = rows.drop("payload")
    originals = (
        facts.where(F.col("length") >= REVISIT_FROM_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"))
    )
    joined = facts.join(originals, "digest", "left")
    response = F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original"))
    head = record_head(response, F.col("original"), written_at or datetime.now(UTC))
    joined.select("page_id", "digest", head.alias("head")).write.parquet(f"{path}/records")


def verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest, payload``; reading fails where stored bytes do not have their digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn(
        "payload", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    )


def field(head: Column, name: str) -> Column:
    """Value of a WARC field, null where the record lacks it."""
    found = F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What each record says of itself and of its full payload, also for revisits.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type and
    refers_to. Payloads are hashed once each, before they meet their records.
    """
    payloads = verified_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    head = F.col("head").cast("string")
    records = spark.read.parquet(f"{path}/records").select(
        F.regexp_extract(field(head, "WARC-Record-ID"), r"<urn:page:(-?\d+)>", 1).try_cast("bigint").alias("page_id"),
        F.regexp_extract(field(head, "WARC-Payload-Digest"), "sha256:(.*)", 1).alias("digest"),
        field(head, "WARC-Type").alias("record_type"),
        F.regexp_extract(field(head, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).try_cast("bigint").alias("refers_to"),
    )
    return records.join(payloads, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record``: the complete bytes of every WARC record, as a WARC file would hold them."""
    heads = spark.read.parquet(f"{path}/records").withColumn("type", field(F.col("head").cast("string"), "WARC-Type"))
    block = F.when(F.col("type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return heads.join(verified_payloads(spark, path), "digest").select(
        "page_id", F.concat("head", block, F.lit(RECORD_END)).alias("record")
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, html`` as archived, with revisits resolved to their full payload."""
    heads = spark.read.parquet(f"{path}/records")
    return heads.join(verified_payloads(spark, path), "digest").select(
        "page_id",
        F.coalesce(field(F.col("head").cast("string"), "WARC-Target-URI"), F.lit("")).alias("url"),
        F.col("payload").cast("string").alias("html"),
    )
