"""WARC reader and writer tests using synthetic pages and archives, some deliberately corrupted."""

import gzip
import hashlib
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from stopwise.llm.page_archives import archive_pages, read_archived_pages
from stopwise.llm.plain_sql import PAGE_RECORDS_SQL
from stopwise.llm.queries import page_archive_round_trip
from stopwise.llm.warc import WarcReader, WarcWriter, read_warc
from stopwise.llm.warc_records import encode_record
from stopwise.sources.files import resolve_hadoop_path
from tests.llm.samples import read_parquet_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEAD = b"HTTP/1.1 404 No\r\nServer: x\r\n\r\n"
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n\x1f\x8b\xff"


def make_warc_record(record_type, uri, block, content_type="text/plain"):
    uri_header = f"WARC-Target-URI: {uri}\r\n" if uri else ""
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{uri_header}Note: one\r\n two\r\nContent-Type: {content_type}\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [
    make_warc_record("warcinfo", None, b""),
    make_warc_record(
        "response",
        "http://a.invalid/",
        HTTP_HEAD + WARC_LIKE_PAYLOAD,
        "application/http",
    ),
    make_warc_record("resource", "https://b.invalid/x", WARC_LIKE_PAYLOAD),
]


def read_all_rows(reader):
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_reads_plain_and_gzipped_third_party_archives(tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = read_all_rows(WarcReader({"path": str(tmp_path)}))
    expected = [
        ("warcinfo", None, b""),
        ("response", 404, WARC_LIKE_PAYLOAD),
        ("resource", None, WARC_LIKE_PAYLOAD),
    ]
    assert [
        (row["record_type"], row["http_status"], row["payload"]) for row in rows
    ] == expected * 3
    assert dict(rows[1]["headers"])["note"] == "one two" and rows[1][
        "http_headers"
    ] == [("server", "x")]
    for options, sizes in (
        ({}, [4]),
        ({"minPartitions": "4"}, [1] * 4),
        ({"maxPartitionBytes": "2500000"}, [2, 2]),
    ):
        assert [
            len(partition.value)
            for partition in WarcReader({"path": str(tmp_path), **options}).partitions()
        ] == sizes


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    records_df = read_warc(spark, str(tmp_path), payloads=False)
    reference_df = spark.createDataFrame(records_df.toArrow())
    predicates = [
        "record_type IN ('response', 'warcinfo') AND content_length > 0",
        "NOT (target_uri <=> 'http://a.invalid/')",
        "target_uri NOT LIKE 'https%' AND target_uri LIKE '%invalid%'",
        "target_uri IS NULL OR headers['note'] = 'other'",
    ]
    for predicate in predicates:
        actual = read_warc(
            spark, str(tmp_path), expr(predicate), payloads=False
        ).collect()
        assert actual and actual == reference_df.filter(predicate).collect()


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    responses_df, resources_df = (
        records_df.filter(col("record_type") == record_type)
        for record_type in ("response", "resource")
    )
    assert sorted(
        row.record_type for row in responses_df.union(resources_df).collect()
    ) == ["resource", "response"]
    assert records_df.count() == 3


def test_skipped_blocks_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record(
            [("WARC-Type", "resource")], random.Random(1).randbytes(200_000), 1
        )
    )
    corrupt_record[5000:-8] = b"\xff" * len(corrupt_record[5000:-8])
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record([("WARC-Type", "metadata")], b"fine", 1)
    )
    metadata_df = read_warc(spark, str(tmp_path), expr("record_type = 'metadata'"))
    assert [row.payload for row in metadata_df.collect()] == [b"fine"]
    assert (
        len(read_all_rows(WarcReader({"path": str(tmp_path), "payloads": "false"})))
        == 2
    )
    with pytest.raises(ValueError, match="a.warc.gz"):
        read_all_rows(WarcReader({"path": str(tmp_path)}))


@pytest.mark.parametrize("payloads", ["true", "false"])
def test_truncated_archives_raise_value_error(tmp_path, payloads):
    file_contents = [
        RECORDS[2],
        gzip.compress(RECORDS[2]),
        encode_record([], WARC_LIKE_PAYLOAD, 1),
        b"<html>no archive</html>",
    ]
    for i, content in enumerate(file_contents):
        (path := tmp_path / f"{i}.warc").write_bytes(content[:-12])
        with pytest.raises(ValueError, match=path.name):
            read_all_rows(WarcReader({"path": str(path), "payloads": payloads}))


def test_reader_ignores_files_from_uncommitted_attempts(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "maxFileBytes": "1"})
    batch = pa.record_batch(
        {
            "headers": pa.array(
                [None, [("A", "b")]], pa.map_(pa.string(), pa.string())
            ),
            "block": [b"x", None],
        }
    )
    _ = writer.write(iter([batch]))
    retry_message = writer.write(iter([batch]))
    assert read_all_rows(WarcReader({"path": str(tmp_path)})) == []
    writer.commit([retry_message])
    assert sorted(
        row["payload"] for row in read_all_rows(WarcReader({"path": str(tmp_path)}))
    ) == [b"", b"x"]
    assert [gzip.decompress(file.read_bytes())[:10] for file in tmp_path.iterdir()] == [
        b"WARC/1.1\r\n"
    ] * 2


def test_edge_case_pages_round_trip(spark, table, tmp_path):
    long_html = "\r\n\r\nWARC/1.1\U0001f600" * 200_000
    rows = [
        (2, "u", long_html),
        (2, "u", long_html),
        (1, "u\r\nPage-ID: 9", long_html),
        (3, None, None),
        (None, "u", "x"),
    ]
    archive_pages(
        table(PAGES_SCHEMA, rows).selectExpr("*", "1 AS digest", "2 AS payload"),
        str(tmp_path / "odd"),
    )
    size_and_digest = (
        len(long_html.encode()),
        hashlib.sha256(long_html.encode()).hexdigest(),
    )
    assert sorted(
        map(tuple, read_archived_pages(spark, str(tmp_path / "odd")).collect())
    ) == [
        (1, *size_and_digest, "response", None, "u Page-ID: 9"),
        (2, *size_and_digest, "revisit", 1, "u"),
        (3, 0, hashlib.sha256().hexdigest(), "response", None, "urn:page:3"),
    ]
    archive_pages(table(PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert read_archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_page_archive_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    sample_pages = read_parquet_rows(small_dir, "pages")
    payloads = [page["html"] for page in sample_pages[:5]] + [
        "é" * 50,
        "a" * 99,
        "",
        None,
    ] * 3
    extra_pages = [
        {"page_id": 1000 - i, "url": None, "html": html}
        for i, html in enumerate(payloads)
    ]
    pq.write_table(
        pa.Table.from_pylist(sample_pages + extra_pages), tmp_path / "pages.parquet"
    )
    conn = duckdb.connect()
    conn.read_parquet(str(tmp_path / "pages.parquet")).create_view("pages")
    expected = sorted(conn.sql(PAGE_RECORDS_SQL).fetchall())
    assert sum(row[3] == "revisit" for row in expected) == 7
    assert (
        sorted(map(tuple, page_archive_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )


def test_path_without_scheme_resolves_against_hadoop_filesystem(
    spark, table, tmp_path, monkeypatch
):
    filesystem, working_dir = resolve_hadoop_path(spark, str(tmp_path / "of spark"))
    original_working_dir = filesystem.getWorkingDirectory()
    monkeypatch.chdir(tmp_path)
    filesystem.setWorkingDirectory(working_dir)
    try:
        archive_pages(
            table("page_id long, url string, html string", [(1, None, "<p>")]),
            "archives",
        )
        assert read_archived_pages(spark, "archives").count() == 1
    finally:
        filesystem.setWorkingDirectory(original_working_dir)
    assert [file.parent for file in tmp_path.rglob("*.warc*")] == [
        tmp_path / "of spark" / "archives"
    ]
