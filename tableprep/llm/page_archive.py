"""Archive web pages as WARC records, storing equal payloads once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.warc import read_warc, write_warc
from tableprep.workspace import materialize

ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, least: int = 100) -> None:
    """Write one record for each row of ``pages(page_id, url, html)``.

    Of the pages with equal payloads of at least ``least`` bytes, the one with
    the smallest ``page_id`` is a ``response`` that holds the payload; the
    others are ``revisit`` records that refer to it. A null html is an empty
    payload. A page without an id is always a ``response``; rows that repeat
    the smallest id are too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    whole = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_length"), F.sha2("payload", 256).alias("digest")
    )
    # Stored, so that Spark knows its size and moves the payloads only if it is large.
    first = materialize(
        pages.select("page_id", payload.alias("payload"))
        .where(F.octet_length("payload") >= least)
        .groupBy(F.sha2("payload", 256).alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    revisit = F.col("page_id") > F.col("first")
    records = whole.join(first, "digest", "left").select(
        F.concat(F.lit(f"<{ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_length",
        F.when(revisit, F.concat(F.lit(f"<{ID}"), F.col("first").cast("string"), F.lit(">"))).alias("refers_to"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(spark, path: str) -> DataFrame:
    """Archived pages: page_id, url, record_type, refers_to, and the full payload's length and digest.

    Both are computed from the payload itself where the record holds it.
    """

    def page(column: str):
        return F.regexp_extract(column, f"{ID}(-?[0-9]+)", 1).try_cast("long")

    records = read_warc(spark, path)
    held = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(held, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
    )
