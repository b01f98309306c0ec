"""Read and write web pages as WARC 1.1 records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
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
    replace,
    sha2,
    struct,
    when,
)

from rowtide.frames import lookup_join, named
from rowtide.llm.columns import text_bytes
from rowtide.storage.scratch import Workspace

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new directory of archives, each a single gzip stream.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response and the others become revisits. Null HTML is written as an empty payload and a null
    URL as ``about:blank``. Rows with a null ID are responses and are excluded from deduplication.
    Duplicate rows produce identical records. Other columns are ignored, and empty input produces
    an archive with no records.
    """
    payload = text_bytes(named(html_column))
    url = coalesce(named(url_column), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    hashed_pages = pages.select(
        named(id_column).cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    can_deduplicate = (length("payload") >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    with Workspace(pages.sparkSession, "archives") as workspace:
        originals = workspace.store(
            hashed_pages.filter(can_deduplicate)
            .groupBy("digest")
            .agg(
                F.min(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
        )
        # Use a shuffle hash join built on the small side to avoid sorting the pages.
        records = hashed_pages.join(originals.hint("shuffle_hash"), "digest", "left")
        writer = records.select(_format_record(captured_at).cast("string")).write
        with workspace.releasing_shuffles():
            writer.option("zlib.compress.level", "BEST_SPEED").text(
                output_dir, "gzip", _BLANK_LINE
            )


def extract_pages(records: DataFrame, with_html: bool = True) -> DataFrame:
    """Extract pages from the records returned by :func:`warc_members.read_records`.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page ID), ``html``,
    ``payload_bytes`` and ``payload_digest``, the last two computed from the stored bytes. A revisit
    has no ``html`` and gets its ``refers_to``, size and digest from the referenced response; these
    are null if the response is missing. Records are fetched once and materialised in scratch
    storage. Payloads are not stored if ``with_html`` is false.
    """
    pages = _parse_page_records(records)
    with Workspace(records.sparkSession, "pages") as workspace:
        return _resolve_revisits(
            workspace.result(pages if with_html else pages.drop("html"))
        )


def _parse_page_records(records: DataFrame) -> DataFrame:
    """Parse responses and unresolved revisits. ``refers_to`` holds the response's record ID."""
    fields = col("fields")
    is_response = col("record_type") == "response"
    payload = when(is_response, col("payload"))
    return (
        records.withColumn("record_type", fields["warc-type"])
        .filter(col("record_type").isin("response", "revisit"))
        .select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            "record_type",
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "refers_to"
            ),
            payload.cast("string").alias("html"),
            length(payload).cast("long").alias("payload_bytes"),
            sha2(payload, 256).alias("payload_digest"),
        )
    )


def _resolve_revisits(pages: DataFrame) -> DataFrame:
    """Join each revisit to its response's page ID, size and digest without shuffling payloads."""
    is_response = col("record_type") == "response"
    metadata = struct("page_id", "payload_bytes", "payload_digest")
    responses = (
        pages.filter(is_response)
        .groupBy("refers_to")
        .agg(F.min(metadata).alias("found"))
    )
    resolved_columns = {
        "refers_to": col("found.page_id"),
        "payload_bytes": col("found.payload_bytes"),
        "payload_digest": col("found.payload_digest"),
    }
    revisits = lookup_join(
        pages.filter(~is_response), responses, ["refers_to"]
    ).withColumns(resolved_columns)
    originals = pages.filter(is_response).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return originals.unionByName(revisits.drop("found"))


def _format_record(captured_at: datetime) -> Column:
    """Format a record's header and block. The writer's line separator adds the final blank line."""
    original = col("original")
    is_revisit = coalesce(original["page_id"] < col("page_id"), lit(False))
    http_header = concat(lit(_HTTP_HEADER_PREFIX), length("payload"), lit(_BLANK_LINE))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    headers = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE), http_header
    )
    return concat(headers.cast("binary"), body)


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    hex_digest = md5(concat_ws(" ", page_id, url, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
