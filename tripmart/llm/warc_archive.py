"""A content-addressed archive of web captures.

The archive is two tables: ``payloads`` holds each distinct payload once, under its SHA-256, and ``records`` holds
every record's exact header and the SHA-256 of its payload. Joining them gives the original WARC records back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hot_keys import join_groups

LINE = "\r\n"
#: Digits of base 32 as numbers are printed, and as digests are.
NUMBER_DIGITS, DIGEST_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URN = "urn:capture:"


def sha1_base32(content: Column) -> Column:
    """The SHA-1 as WARC headers write it: 32 characters of upper-case base 32."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), NUMBER_DIGITS, DIGEST_DIGITS)


def _headers(named: dict[str, Column | str | None]) -> Column:
    """Header lines; one whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(LINE)) for name, value in named.items()]
    return F.concat(*(F.coalesce(line, F.lit("")) for line in lines))


def header_value(head: Column, name: str) -> Column:
    """The value of a header in a record's head, or null."""
    found = F.regexp_extract(head, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 0, archived_at: dt.datetime | None = None) -> None:
    """Archive every page in a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id becomes a response record
    and the others revisit it. A null payload counts as empty. A null id revisits any page that has an id; where ids
    repeat within equal payloads, each row with the smallest id is a response. Characters that an address can't hold in
    a header are written as ``%XX``; a null address has no header.
    """
    payload = F.coalesce(pages[payload_col], F.lit("")).cast("binary")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
    # Grouped by the bytes as well, copies collapse before the shuffle and no digest can stand for two payloads.
    held = (rows.groupBy("sha256", F.col("payload").cast("string").alias("payload")).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_records"))
            .select("sha256", F.col("payload").cast("binary").alias("payload"), "first_id", "n_records"))
    held.write.parquet(f"{folder}/payloads")

    spark = pages.sparkSession
    stored = spark.read.parquet(f"{folder}/payloads")
    facts = stored.select("sha256", "first_id", "n_records", F.octet_length("payload").alias("n_bytes"), sha1_base32(F.col("payload")).alias("sha1"))
    found = join_groups(rows.select("id", "url", "sha256"), facts, "sha256", "n_records", "id")
    same = F.col("id").eqNullSafe(F.col("first_id")) | (F.col("n_bytes") < least_bytes)
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                      F.col("n_bytes"), F.lit(LINE + LINE))
    urn = lambda record: F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))
    plain_url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    head = F.concat(F.lit(f"WARC/1.1{LINE}"), _headers({
        "WARC-Type": F.when(same, "response").otherwise("revisit"),
        "WARC-Record-ID": urn(F.col("id")),
        "WARC-Date": (archived_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": plain_url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Profile": F.when(~same, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(~same, urn(F.col("first_id"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": (F.octet_length(answer) + F.when(same, F.col("n_bytes")).otherwise(0)).cast("string"),
    }), F.lit(LINE), answer)
    found.select("id", head.alias("head"), "sha256").write.parquet(f"{folder}/records")


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of an archive with its whole payload, also where the record only revisits another.

    Returns ``id``, ``record_type``, ``refers_to`` (the id in text form, or null), ``head``, ``payload`` and
    ``payload_digest``. A stored payload that doesn't match its SHA-256 stops the job.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select("sha256", "n_records", "payload")
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary"))
    checked = stored.withColumn("payload", sound)
    found = join_groups(spark.read.parquet(f"{folder}/records"), checked, "sha256", "n_records", "id")
    refers_to = F.regexp_extract(header_value(F.col("head"), "WARC-Refers-To"), f"<{RECORD_URN}(.*)>", 1)
    return found.select("id", header_value(F.col("head"), "WARC-Type").alias("record_type"), refers_to.alias("refers_to"), "head", "payload",
                        F.substring(header_value(F.col("head"), "WARC-Payload-Digest"), 6, 32).alias("payload_digest"))


def original_records(captures: DataFrame) -> DataFrame:
    """The exact bytes of every record, without the two line ends that part it from the next one."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return captures.select("id", F.concat(F.col("head").cast("binary"), block).alias("record"))


def export_warc(captures: DataFrame, folder: str) -> None:
    """Write the records as gzipped WARC files into a new folder."""
    (original_records(captures).select(F.col("record").cast("string"))
     .write.option("lineSep", LINE + LINE).option("compression", "gzip").text(folder))
