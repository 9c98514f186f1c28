"""Content-addressed WARC archive.

An archive is two tables: ``payloads`` holds the bytes of each distinct payload
once, under their SHA-256 digest; ``headers`` holds the exact header bytes of
every record and the digest of its payload.  Joining the two gives the original
records back.  A payload that was stored before is a revisit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.places import located

RECORD_DATE = "2020-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 40 bits are 10 hexadecimal or 8 base-32 digits."""
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
                        for start in range(1, 41, 10)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(row["page_id"].cast("string"), F.lit("")), F.lit("/"),
                    F.hex(F.xxhash64(row["place"])), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for null; line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "),
                               F.lit(LINE)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", date: str = RECORD_DATE, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` into a new archive at ``folder``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id (of equal ids, the last row) is the response and the others revisit it;
    below that size each is a response.  A null payload is empty, a null URL has no
    target line, a null id loses to any other.  Each payload is shuffled once.
    """
    pages, place = located(pages)
    rows = pages.select(F.col(page_id).alias("page_id"), place.alias("place"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.min("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    index = rows.select(F.struct("page_id", "place").alias("row"), "url", "digest",
                        F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    first = index.groupBy("digest").agg(F.max("row").alias("response"))
    records = index.join(first, "digest").withColumn(
        "revisit", (F.col("row") != F.col("response")) & (F.col("bytes") >= min_revisit_bytes))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(LINE + LINE))
    length = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    revisit = F.col("revisit")
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("row"))), _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("response")))),
        _field("WARC-Profile", F.when(revisit, PROFILE)),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length), F.lit(LINE), F.col("http"))
    (records.withColumn("http", http)
     .select(header.cast("binary").alias("header"), "digest").write.parquet(f"{folder}/headers"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``header`` (as written), ``payload`` (full, for revisits too) and ``record``.

    ``record`` holds the record's exact bytes.  A payload that does not
    match its digest fails the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload differs from its digest "), F.col("digest"))).cast("binary"))
    joined = spark.read.parquet(f"{folder}/headers").join(
        payloads.select("digest", whole.alias("payload")), "digest")
    is_revisit = header_field("WARC-Type") == "revisit"
    end = F.lit(LINE + LINE).cast("binary")
    record = F.when(is_revisit, F.concat("header", end)).otherwise(F.concat("header", "payload", end))
    return joined.select("header", "payload", record.alias("record"))


def header_field(name: str, header: str = "header") -> Column:
    """Value of a WARC header line, or null without such a line."""
    text = F.col(header).cast("string")
    return F.nullif(F.regexp_extract(text, rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def page_of(record_id: Column) -> Column:
    """The page id inside a record id, or null."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d*)/", 1).try_cast("long")
