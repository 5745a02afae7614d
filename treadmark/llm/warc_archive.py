"""Content-addressed web archive.

Captured pages become WARC records. The archive keeps two Parquet tables:
``payloads`` holds every distinct payload once, under its SHA-256 digest, and
``headers`` holds each record's exact header lines with the digest of the
payload they belong to. Reading joins the two, so a payload captured a
million times costs one stored copy and a million headers.

Pages with equal payloads of at least ``min_revisit_bytes`` share one
``response`` record, that of the smallest ``page_id``; the others become
``revisit`` records that refer to it. Rows that repeat that smallest id are
responses too, and so is every page of a payload that only pages without an id
carry. A null ``html`` is an empty payload; a null ``url`` leaves out the
target header. An empty table gives an empty archive.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, scratch_folder

CRLF = "\r\n"


def _header(capture_time: str) -> Column:
    """Header lines of one record, up to and without the empty line."""
    revisit = F.col("record_type") == "revisit"

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def record_urn(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    no_line = F.lit("")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.col("record_type")),
        F.coalesce(line("WARC-Record-ID", record_urn(F.col("page_id"))), no_line),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), no_line),
        line("WARC-Date", F.lit(capture_time)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", record_urn(F.col("first_id")))).otherwise(no_line),
        F.when(revisit, F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            + CRLF)).otherwise(no_line),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes"))
             .cast("string")))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 100,
                  capture_time: str = "2026-11-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Equal payloads meet after each task has reduced its own copies to one, so
    a payload that a third of all pages share moves once per task.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload"),
                            F.sha2(payload, 256).alias("digest"),
                            F.length(payload).cast("long").alias("n_bytes"))
    (captured.groupBy("digest")
     .agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id"))
     .write.option("compression", "zstd").parquet(posixpath.join(path, "payloads")))

    firsts = (spark.read.parquet(posixpath.join(path, "payloads"))
              .select("digest", "first_id"))
    revisit = ((F.col("n_bytes") >= min_revisit_bytes) & F.col("first_id").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    headers = (captured.drop("payload").join(firsts, "digest")
               .withColumn("record_type",
                           F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))))
    (headers.select(
        "page_id", "digest", "record_type",
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        _header(capture_time).alias("header"))
     .write.option("compression", "zstd").parquet(posixpath.join(path, "headers")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record with its header and full payload.

    Each stored payload is hashed again and must still match the digest it is
    filed under; a damaged one stops the read.
    """
    stored = F.sha2("payload", 256)
    payloads = spark.read.parquet(posixpath.join(path, "payloads")).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.when(stored == F.col("digest"), stored)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"))
    headers = spark.read.parquet(posixpath.join(path, "headers"))
    return headers.join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """Add ``record``: the record as it stands in a WARC file. A revisit has
    an empty block, since its payload stands in the record it refers to."""
    block = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(
        F.col("payload"))
    end = F.lit(CRLF).cast("binary")
    return records.withColumn(
        "record", F.concat(F.col("header").cast("binary"), end, block, end, end))


def _field(name: str) -> Column:
    """Value of one header line of ``record``; NULL without such a line."""
    head = F.substring_index(F.col("record").cast("string"), CRLF + CRLF, 1)
    value = F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def parse_records(records: DataFrame) -> DataFrame:
    """Read size, digest, type and reference back from each whole ``record``.

    A revisit has no block; its size is that of the payload it shares. A record
    whose header names another payload than it was joined with stops the read.
    """
    kind, digest = _field("WARC-Type"), _field("WARC-Payload-Digest")
    refers_to = F.regexp_extract(_field("WARC-Refers-To"), "^<urn:page:(.*)>$", 1)
    return records.select(
        "page_id",
        F.when(kind == "revisit", F.col("payload_bytes"))
        .otherwise(_field("Content-Length").cast("long")).alias("payload_bytes"),
        F.when(digest == F.concat(F.lit("sha256:"), "payload_digest"), F.col("payload_digest"))
        .otherwise(F.raise_error(F.lit("a header names another payload"))).alias("payload_digest"),
        kind.alias("record_type"),
        refers_to.cast(records.schema["page_id"].dataType).alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every captured page, rebuild each record from the archive and report
    its payload size, digest, type and the record it refers to."""
    path = scratch_folder(spark, "web-archive")
    write_archive(read_corpus(spark, root, "pages"), path)
    return parse_records(record_bytes(read_archive(spark, path)))
