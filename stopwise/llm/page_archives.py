"""Writes web pages to WARC archives with payload deduplication, and reads back their record metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    when,
)

from stopwise.llm.tables import deduplicate_by_id, salted_join, exclude_ids
from stopwise.llm.warc import read_warc, write_warc
from stopwise.workspace import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (page_id, url, html), with the UTF-8 encoded html as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written as a response
    record and the rest as revisit records that reference it. Records are dated ``fetched_at`` (default: now).

    Null html is treated as empty, and a null url falls back to a URN built from the page id. Ids are deduplicated
    with ``deduplicate_by_id``, other columns are ignored, and empty input produces an empty folder. Pages are never
    split, so even a very large one must fit in a single task's memory.
    """
    deduplicated = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = deduplicated.select(
        "page_id", "url", payload.alias("payload")
    ).withColumns({"size": length("payload"), "digest": sha2("payload", 256)})
    digests = materialize(
        hashed_pages.drop("payload").filter(col("size") >= min_revisit_bytes), "digests"
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, originals.filter(col("copies") > 1).drop("copies"), "digest", "page_id"
    )
    revisits = materialize(
        duplicates.filter(col("page_id") != col("original")), "revisits"
    )
    responses = exclude_ids(hashed_pages, revisits.select("page_id"))
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_warc(
        _build_warc_records(
            responses.unionByName(revisits, allowMissingColumns=True), date
        ),
        path,
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata of each record written by ``archive_pages``.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url. Size and SHA-256 are computed
    from the stored payload. A revisit inherits both from its response record (null if that record is missing),
    and ``refers_to`` is the response's page_id.
    """
    common_columns = [
        col("headers")["page-id"].cast("long").alias("page_id"),
        "record_type",
        col("target_uri").alias("url"),
    ]
    response_metadata = read_warc(spark, path, col("record_type") == "response").select(
        *common_columns,
        "record_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    responses = materialize(response_metadata, "responses")
    revisit_refs = read_warc(
        spark, path, col("record_type") == "revisit", payloads=False
    )
    revisit_refs = materialize(
        revisit_refs.select(*common_columns, col("refers_to").alias("record_id")),
        "revisits",
    )
    targets = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = salted_join(revisit_refs, targets, "record_id", "page_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _build_warc_records(pages: DataFrame, date: str) -> DataFrame:
    def build_record_id(id_column: str) -> Column:
        hex_digest = md5(concat(lit(date), "digest", col(id_column).cast("string")))
        return regexp_replace(
            hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        )

    is_revisit = col("original").isNotNull()
    page_id = col("page_id").cast("string")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce("url", concat(lit("urn:page:"), page_id)),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": build_record_id("original"),
        "Page-ID": page_id,
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), col("size").cast("string"), lit("\r\n\r\n")
    ).cast("binary")
    return pages.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
