"""A web archive that stores every payload once.

Two tables hold an archive.  ``payloads`` has the bytes of each distinct
payload under its SHA-256 digest; ``headers`` has the exact header block of
each record and the digest of its payload.  A join of the two gives back the
original records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

# Equal payloads of at least this many bytes are archived as revisits.
REVISIT_BYTES = 100
# Every capture without a date of its own gets this one.
NO_DATE = "1970-01-01T00:00:00Z"


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Archive each row of ``pages`` as one WARC record under ``path``.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes the
    one with the smallest id becomes a ``response`` and the others ``revisit``
    it; every shorter payload is a response.  A null payload is empty, a null
    url or id leaves its field out, and line breaks in a url are percent-encoded.
    A repeated row is a record each time, of the same type.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        F.regexp_replace(F.regexp_replace(F.col(url).cast("string"), "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Written first, so a short list of repeated payloads is known to be short
    # and the pages need not be shuffled to find theirs.
    repeated = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated")
    # Several rows can have the smallest id, or none can have an id at all.
    several = (rows.join(repeated, "digest").where(F.col("page_id").eqNullSafe(F.col("first")))
               .select("digest", "payload").dropDuplicates(["digest"]))
    (rows.join(repeated, "digest", "left_anti").select("digest", "payload").unionByName(several)
     .write.parquet(f"{path}/payloads"))
    rows = rows.join(repeated.withColumn("again", F.lit(True)), "digest", "left")

    size = F.octet_length("payload")
    revisit = (F.col("again").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
               & (size >= revisit_bytes))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    size, F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(size)
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))), F.lit("")),
        field("WARC-Date", F.lit(NO_DATE)),
        F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))),
            field("WARC-Profile",
                  F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", length), F.lit("\r\n"), http)
    rows.select("page_id", header.alias("header"), "digest").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id, header, payload, digest``.

    ``header`` is the exact text up to the payload.  A revisit has the payload
    it refers to.  A payload that no longer has its digest fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "page_id", "header", "payload", "digest")


def header_field(name: str):
    """A field of column ``header``, or null where the record has none."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files that other tools can read."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(
        F.col("payload").cast("string"))
    (records.select(F.concat("header", body)).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
