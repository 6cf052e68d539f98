"""Write pages to WARC files and read them back, recovering valid records from corrupt files."""

from __future__ import annotations

import io
import itertools
import logging
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha2,
    struct,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.llm.runtime import (
    new_file,
    open_file,
    qualify_path,
    ship_package,
    materialize,
)
from floodgauge.llm.warc_format import (
    Gap,
    Record,
    compute_digest,
    encode_record,
    recover_records,
)
from floodgauge.session import get_shuffle_partitions
from floodgauge.sources.files import (
    HadoopFileSystem,
    require_input_exists,
    require_output_absent,
)

_log = logging.getLogger(__name__)

_MANIFEST = "manifest.parquet"
# The profile that the WARC 1.1 standard defines for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class ArchiveReadResult(NamedTuple):
    """The valid ``records`` read from archives, and the skipped byte ranges (``gaps``)."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits. A null html becomes an empty payload, a null
    url is written as ``about:blank``, null ids sort last, and duplicate rows are each written.

    Each task writes its own files and rolls over to a new one after ``file_bytes``. The returned
    manifest lists the files (``name``, ``records``, ``bytes``). It is also saved in the directory
    so that readers ignore files left by failed task attempts.
    """
    spark = pages.sparkSession
    require_output_absent(spark, output_dir)
    ship_package(spark)
    output_uri = qualify_path(spark, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        records = (
            _encode_page(page, warc_date, compress) for page in _iter_rows(batches)
        )
        for file_index, first_record in enumerate(records):
            file_name = f"pages-{task_context.partitionId():05}-{task_context.taskAttemptId()}-{file_index:03}.warc"
            file_name += ".gz" if compress else ""
            num_records = bytes_written = 0
            with new_file(f"{output_uri}/{file_name}") as file:
                for record in itertools.chain([first_record], records):
                    num_records, bytes_written = (
                        num_records + 1,
                        bytes_written + file.write(record),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "name": [file_name],
                    "records": [num_records],
                    "bytes": [bytes_written],
                }
            )

    annotated_df = _with_originals(pages, min_revisit_bytes)
    manifest_df = annotated_df.mapInArrow(
        write_partition, "name string, records bigint, bytes bigint"
    )
    manifest_df.write.parquet(f"{output_uri}/{_MANIFEST}")
    return spark.read.parquet(f"{output_uri}/{_MANIFEST}")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> ArchiveReadResult:
    """Read the plain or gzipped WARC files under ``input_dir``, skipping corrupt data.

    A record is valid if its gzip checksum, version line, mandatory headers, length and digest pass
    validation. ``records`` has one row per valid record, with its ``payload`` unless ``payloads``
    is false. ``gaps`` has the ``file``, ``start``, ``end`` and ``reason`` of all other byte ranges,
    including records larger than ``max_record_bytes``. If a gzip member holds several records,
    those before any corruption are recovered as long as their digests match. Each file is streamed
    by a single task.
    """
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _read_file(row["path"], max_record_bytes)

    paths_df = _list_archive_paths(spark, input_dir).repartition(
        get_shuffle_partitions(spark)
    )
    entries_df = paths_df.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))
    columns = [*_record_columns(), *(["payload"] if payloads else [])]
    entries_df = materialize(
        entries_df.select("file", "start", "end", "reason", *columns), "warc-entries"
    )
    is_gap = col("reason").isNotNull()
    return ArchiveReadResult(
        records=entries_df.where(~is_gap).drop("reason"),
        gaps=entries_df.where(is_gap).select("file", "start", "end", "reason"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling in each revisit's payload from its original response.

    ``payload_bytes`` and, if present, ``payload`` are copied from that response, and ``refers_to``
    is its ``page_id``. If the response is missing, the revisit is kept with nulls in these columns.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses_df = records.where(col("record_type") == "response")
    originals_df = responses_df.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["original_id"])
    revisits_df = (
        records.where(col("record_type") == "revisit")
        .drop(*payload_columns)
        .join(materialize(originals_df, "warc-originals"), "original_id", "left")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each page with the ``original`` that it revisits, or null if there is none."""
    payloads_df = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    page_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    duplicates_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    # Materialize the aggregate so Spark can split join partitions skewed by a very common payload.
    joined_df = payloads_df.join(
        materialize(duplicates_df, "warc-repeats"), "content", "left"
    )
    return joined_df.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _encode_page(page: dict, warc_date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_header_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, page["content"])
        headers["WARC-Refers-To-Target-URI"] = _encode_header_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return encode_record(
        headers, http_headers if original else http_headers + payload, compress
    )


def _record_id(page: dict, content_hash: str) -> str:
    """Return a deterministic id, so revisits can reference a response without task coordination."""
    name = f"{page['page_id']} {content_hash} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header_uri(url: str) -> str:
    """Percent-encode anything that could end a header line or be mistaken for a record start."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=").replace("WARC/1.", "WARC/1%2E")


def _list_archive_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    require_input_exists(spark, input_dir)
    input_dir = qualify_path(spark, input_dir)
    if HadoopFileSystem(spark, input_dir).exists(f"{input_dir}/{_MANIFEST}"):
        manifest_df = spark.read.parquet(f"{input_dir}/{_MANIFEST}")
        return manifest_df.select(concat(lit(f"{input_dir}/"), "name").alias("path"))
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(input_dir, "binaryFile", **options).select("path")


def _read_file(path: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(path) as raw:
        for entry in recover_records(
            io.BufferedReader(raw, 1 << 20), raw.size(), max_record_bytes
        ):
            if isinstance(entry, Gap):
                _log.warning("%s: quarantined bytes %d to %d: %s", path, *entry)
            rows.append({"file": path, **entry._asdict()})
            buffered_bytes += 1024 + (
                len(entry.payload) if isinstance(entry, Record) else 0
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _record_columns() -> list[Column]:
    headers = col("headers")
    return [
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        try_to_timestamp(headers["warc-date"]).alias("captured_at"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-payload-digest"].alias("payload_digest"),
        length("payload").cast("bigint").alias("payload_bytes"),
    ]
