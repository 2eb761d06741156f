"""Archive web pages to WARC with payload deduplication, and restore them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from clickrank.functions.numeric import is_true
from clickrank.llm.corpus import join_lookup, text_or_empty
from clickrank.llm.warc.source import read_warc, write_warc
from clickrank.operators.skew import find_hot_keys, salted_join
from clickrank.sources.schema import INTEGER, STRING, require_columns
from clickrank.sources.scratch import stored

MIN_REVISIT_BYTES = 100

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row. `captured_at` defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a response
    record and the others as revisit records that refer to it. Rows with a null ID are always
    responses, duplicate rows produce duplicate records, and a null URL is written as `about:blank`.
    """
    require_columns(pages_df, page_id=INTEGER, url=STRING, html=STRING)
    payloads_df = pages_df.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    duplicates_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = is_true(col("page_id") != col("first_id"))
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    records_df = join_lookup(
        payloads_df, stored(duplicates_df), "digest", spread_by="page_id"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        when(is_revisit, IDENTICAL_PAYLOAD).alias("profile"),
        "page_id",
        lit("application/http;msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, output_dir)


def restore_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each response or revisit as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit is resolved to the payload of its original response, with that page's ID in
    `refers_to`. Both are null if the response is not in `input_dir`. Other record types are
    skipped without loading their content blocks.
    """

    def read_by_type(record_type: str, extra_columns_ddl: str) -> DataFrame:
        schema = (
            f"page_id long, target_uri string, record_type string, {extra_columns_ddl}"
        )
        records_df = read_warc(
            spark, input_dir, schema, where=col("record_type") == record_type
        )
        return records_df.withColumnRenamed("target_uri", "url")

    responses_df = read_by_type("response", "record_id string, payload binary")
    revisits_df = read_by_type("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits_df = stored(revisits_df)
    referenced_ids_df = stored(revisits_df.select("record_id").distinct())
    originals_df = (
        join_lookup(responses_df, referenced_ids_df, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select("record_id", col("page_id").alias("refers_to"), "payload")
    )
    hot_keys = find_hot_keys(revisits_df, "record_id")
    resolved_df = salted_join(revisits_df, originals_df, hot_keys, spread_by="page_id")
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page ID and digest, so a revisit can derive its response's ID."""
    md5_hex = md5(concat_ws(" ", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
