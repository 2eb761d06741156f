"""Tests for the WARC data source. All pages and archives, including malformed ones, are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from clickrank.llm import queries
from clickrank.llm.warc.pages import archive_pages, restore_pages
from clickrank.llm.warc.records import MalformedArchive, encode_record, read_records
from clickrank.llm.warc.source import SCHEMA, WarcReader, read_warc, write_warc
from clickrank.sources.scratch import local_table
from tests.helpers import assert_same_rows, physical_plan, run_sql
from tests.llm.corpora import sorted_rows, random_text

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n\x1f\x8b",
    random_text(1, 50_000).encode(),
    b"last",
]


def make_archive(layout):
    records = [
        encode_record({"N": n}, block, layout == "sized")
        for n, block in enumerate(BLOCKS)
    ]
    content = b"".join(map(gzip.compress, records) if layout == "members" else records)
    return gzip.compress(content) if layout == "whole" else content


def read_all(content, header_filter=lambda headers: True, with_blocks=True):
    return list(read_records(io.BytesIO(content), header_filter, with_blocks))


@pytest.mark.parametrize("layout", ["plain", "sized", "members", "whole"])
def test_reads_and_filters_records_in_every_layout(layout):
    content = make_archive(layout)
    assert [record.block for record in read_all(content)] == BLOCKS
    odd_records = read_all(content, lambda headers: headers["n"] in "13")
    assert [record.block for record in odd_records] == BLOCKS[1::2]
    assert [record.block for record in read_all(content, with_blocks=False)] == [
        None
    ] * 4
    for with_blocks in (True, False):
        with pytest.raises(MalformedArchive, match="ends inside"):
            read_all(content[: len(content) // 2], with_blocks=with_blocks)


def test_archives_are_valid_gzip_and_skipped_blocks_are_not_decompressed():
    content = bytearray(make_archive("sized"))
    assert gzip.decompress(content) == make_archive("plain")
    content[20_000:30_000] = bytes(10_000)
    (last,) = read_all(content, lambda headers: headers["n"] == "3")
    assert (
        last.block == b"last" and read_all(content[last.offset :])[0].block == b"last"
    )


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.0\r\nA: b\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 1\r\n\r\nabc\r\n\r\n",
    ],
)
def test_rejects_malformed_records(content):
    with pytest.raises(MalformedArchive):
        read_all(content)


def test_parses_folded_and_repeated_headers():
    (record,) = read_all(
        b"WARC/1.0\nA: one\n\ttwo\nb:1\nB: 2\ncontent-length: 1\n\nx\n\n"
    )
    assert record[1:] == ({"a": "one two", "b": "1, 2", "content-length": "1"}, b"x")


def test_small_files_share_a_partition_and_hidden_files_are_ignored(tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 30,
        "_draft.warc": 5,
        "notes.txt": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), StructType(), 80, 1, push_down=False
    ).partitions()
    names = [[Path(path).name for path in partition.value] for partition in partitions]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_predicate_pushdown_matches_spark_filter(spark, out):
    record_types = ["request", "response", "metadata"]
    uris = ["http://a.example/é", "ftp://b", None, ""]
    rows = [
        (record_types[n % 3], f"<{n}>", "2025", uris[n % 4], n or None, b"x" * n)
        for n in range(24)
    ]
    schema = "record_type string, record_id string, date string, target_uri string, rank long"
    records = local_table(spark, rows, f"{schema}, payload binary")
    write_warc(records.coalesce(2), out, compression="none")

    def read_filtered(predicate):
        return read_warc(spark, out, f"{SCHEMA}, rank long", predicate).select(
            records.columns
        )

    for predicate in [
        "record_type IN ('request', 'metadata') AND rank >= 5 AND length(payload) < 20",
        "NOT target_uri LIKE 'http%' AND record_type != 'request'",
    ]:
        actual = read_filtered(predicate).collect()
        expected = records.where(predicate).collect()
        assert sorted_rows(actual) == sorted_rows(expected), predicate

    # The predicate is fully pushed down, and one query's filter does not leak into the next.
    null_uri_df = read_filtered("target_uri IS NULL")
    assert "isnull(target_uri" not in physical_plan(null_uri_df)
    assert [null_uri_df.where("rank > 10").count(), null_uri_df.count()] == [3, 6]


def test_pages_round_trip_and_payloads_are_deduplicated(crowded_spark, out):
    large_html, url = "é" * 50, "http://a.example/"
    pages = [(n, url, large_html) for n in range(5, 50)] + [
        (6, url, large_html),
        (None, url, large_html),
    ]
    pages += [
        (1, None, None),
        (2, f"{url}\r\nWARC-Type: forged", ""),
        (60, url, random_text(1, 200_000)),
    ]
    pages += [(n, url, "x" * 99) for n in (3, 4)]
    pages_df = local_table(
        crowded_spark, pages, "page_id long, url string, html string"
    ).coalesce(2)
    archive_pages(pages_df.selectExpr("*", "1 AS payload", "1 AS digest"), f"{out}/a b")

    restored = restore_pages(crowded_spark, f"{out}/a b")
    sanitized_urls = {
        None: "about:blank",
        pages[-4][1]: f"{url}%0D%0AWARC-Type: forged",
    }
    expected = [
        (n, sanitized_urls.get(page_url, page_url), (html or "").encode())
        + (("revisit", 5) if n in range(6, 50) else ("response", None))
        for n, page_url, html in pages
    ]
    rows = restored.select(
        "page_id", "url", "payload", "record_type", "refers_to"
    ).collect()
    assert sorted_rows(rows) == sorted_rows(expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out, "a b").iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_restores_no_rows(spark, out):
    archive_pages(local_table(spark, [], "page_id long, url string, html string"), out)
    assert restore_pages(spark, out).collect() == []


def test_round_trip_query_matches_reference_sql(spark, tiny_dir):
    pages = spark.read.parquet(f"{tiny_dir}/pages.parquet").toArrow()
    expected = run_sql(queries.WARC_ROUND_TRIP_SQL, tiny_dir, pages=pages)
    assert_same_rows(queries.warc_round_trip(spark, tiny_dir).toArrow(), expected)
