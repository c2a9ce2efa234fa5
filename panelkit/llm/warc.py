"""Web archive that stores every payload once.

An archive folder holds two tables. ``payloads`` has each distinct payload under its
SHA-256 digest. ``headers`` has the exact WARC header of every record, with the digest
of its payload. Joining the two gives the records back.

Of records with equal payloads, the one with the largest id is a ``response`` and the
others are ``revisit`` records that refer to it; payloads under ``revisit_bytes`` are
all responses. A null payload is an empty one. Rows that repeat the id of a response,
with the same payload, are responses too. Null ids count as smaller than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.common import quoted

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    letters = [F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _header(records: DataFrame, date: str) -> Column:
    """The header block, up to and with the empty line that ends it."""
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    response = F.col("type") == "response"
    fields = [
        ("WARC-Type", F.col("type")),
        ("WARC-Record-ID", urn(F.col("id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(~response, urn(F.col("holder")))),
        ("WARC-Profile", F.when(~response, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.when(response, F.lit("text/html"))),
        ("Content-Length", F.when(response, F.col("bytes")).otherwise(0).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields]
    return F.concat(F.lit("WARC/1.1" + CRLF), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(CRLF))


def write_archive(records: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``records`` (``id, url, payload``) to a new archive ``folder``.

    Copies of a payload are merged before they are shuffled. A second digest of each
    copy guards against different payloads under one address.
    """
    payload = F.coalesce(quoted("payload").cast("binary"), F.lit(b""))
    named = records.select(quoted("id").alias("id"), quoted("url").alias("url"), payload.alias("payload"))
    named = named.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    guard = F.struct(F.xxhash64("payload"), F.octet_length("payload"))
    merged = named.groupBy("digest").agg(
        F.max("id").alias("holder"), F.first("payload").alias("payload"), F.min(guard).alias("low"), F.max(guard).alias("high")
    )
    proven = F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(F.raise_error(F.lit("different payloads with one digest")).cast("binary"))
    merged.select("digest", "holder", proven.alias("payload")).write.parquet(f"{folder}/payloads")

    holders = records.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "holder")
    facts = named.select("id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    alone = F.col("id").eqNullSafe(F.col("holder")) | (F.col("bytes") < revisit_bytes)
    typed = facts.join(holders, "digest").withColumn("type", F.when(alone, "response").otherwise("revisit"))
    typed.select("id", "digest", _header(typed, date).alias("header")).write.parquet(f"{folder}/headers")


def header_field(name: str) -> Column:
    """The value of a header field, null if the header has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``id, header, payload`` of every record, revisits with the payload they refer to."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select("id", "header", "payload")


def record_bytes() -> Column:
    """A record of ``read_archive`` as it stands in a WARC file."""
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return reduce(F.concat, [F.col("header").cast("binary"), body, F.lit((CRLF * 2).encode())])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every record, the sizes and digests taken from the stored payloads:
    ``id, bytes, sha1, type, refers_to``. Payloads themselves do not move."""
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    refers_to = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:([^>\r]*)>", 1)
    return spark.read.parquet(f"{folder}/headers").join(stored, "digest").select(
        "id", "bytes", "sha1", header_field("WARC-Type").alias("type"), F.when(refers_to != "", refers_to).alias("refers_to")
    )
