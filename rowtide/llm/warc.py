"""Distributed writer and corruption-tolerant reader for WARC web archives.

Spark lists the files and distributes them to tasks, which stream them through Arrow filesystems.
Archives can be much larger than memory and live on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm import warc_format
from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import prepare_workers, chunk_texts, workspace
from rowtide.operators.joins import lookup_join
from rowtide.sinks import folders

_PAGE_URN = "<urn:rowtide:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 2**22

# Maps output column names to WARC header field names.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    payload_bytes_per_file: int = 2**27,
    gzip_level: int | None = 1,
) -> int:
    """Write a record per page (`page_id`, `url`, `html`) to a new directory and return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest id becomes a
    response record and the rest become revisit records. Files get their final name only once
    complete, and task retries are idempotent, writing the same pages under the same name.

    Null html becomes an empty payload and a null url becomes `about:blank`. Rows with a null id
    are dropped, duplicate ids keep the row with the greatest html, and other columns are ignored.
    Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    if folders.list_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    folders.create(spark, output_dir)
    target = folders.qualify_path(spark, output_dir)
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    corpus = Corpus.of(
        pages.select(F.col("page_id").cast("long"), payload, "url"),
        F.octet_length("payload"),
    )
    num_files = max(
        corpus.bytes // payload_bytes_per_file, spark.sparkContext.defaultParallelism
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page(page, date, gzip_level) for page in _iter_pages(batches)
        )
        suffix = "warc" if gzip_level is None else "warc.gz"
        yield pa.record_batch({"records": [_write_file(target, suffix, records)]})

    with workspace(spark) as stage:
        digests = corpus.rows.where(F.octet_length("payload") >= min_revisit_bytes)
        digests = stage(
            digests.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
        )
        originals = digests.groupBy("digest").agg(F.min("page_id").alias("original_id"))
        revisits = (
            lookup_join(digests, originals, "digest")
            .where("page_id != original_id")
            .drop("digest")
        )
        record_counts = (
            corpus.rows.repartition(num_files, "page_id")
            .join(stage(revisits).repartition(num_files, "page_id"), "page_id", "left")
            .mapInArrow(write_partition, "records long")
        )
        return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read records and quarantined byte ranges from `.warc` and `.warc.gz` files, recursively.

    Every row has `path`, `offset` and `length`. Quarantined ranges set `problem` to `bad_gzip`,
    `bad_header`, `bad_length`, `bad_digest`, `no_version_line`, `truncated`, or `too_large` (a
    record or gzip member exceeds `max_record_bytes`). Valid records have a null `problem` and set
    `record_type`, `record_id`, `date`, `url`, `refers_to`, `stated_digest` and `payload`. An empty
    file or directory produces no rows.
    """
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true")
        .load(path)
        .select("path", "length")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(file["path"], file["length"], max_record_bytes)

    return files.mapInArrow(read_partition, from_arrow_schema(_SEGMENT_SCHEMA))


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids written by `write_archives`; null for any other id."""
    return F.regexp_extract(record_id_col, _PAGE_URN.format(r"(-?\d+)"), 1).try_cast(
        "long"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path (an unescaped URI)."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@")))


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for rows, payloads in chunk_texts(batch["payload"]):
            for page, payload in zip(
                batch[rows].drop_columns("payload").to_pylist(), payloads
            ):
                yield {**page, "payload": payload}


def _encode_page(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    original_id = page["original_id"]
    url = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _PAGE_URN.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = _HTTP_HEADER % len(payload)
    if original_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _PAGE_URN.format(original_id)
    return warc_format.encode(fields, block, gzip_level)


def _write_file(output_dir: str, suffix: str, records: Iterator[bytes]) -> int:
    first_record = next(records, None)
    if first_record is None:
        return 0
    task = TaskContext.get()
    arrow_fs, dir_path = _resolve_filesystem(output_dir)
    tmp_path = f"{dir_path}/_attempt-{task.taskAttemptId()}"
    count = 1
    with arrow_fs.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.write(first_record)
        for record in records:
            file.write(record)
            count += 1
    arrow_fs.move(tmp_path, f"{dir_path}/part-{task.partitionId():06d}.{suffix}")
    return count


def _read_file(path: str, size: int, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    arrow_fs, file_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(
        arrow_fs.open_input_file(file_path), _BUFFER_BYTES
    ) as archive:
        for offset, length, record, problem in warc_format.scan_archive(
            archive, size, max_record_bytes
        ):
            row = {"path": path, "offset": offset, "length": length, "problem": problem}
            if record:
                row |= {
                    column: record.fields.get(name)
                    for column, name in _FIELD_COLUMNS.items()
                }
                row["payload"] = record.payload
                buffered_bytes += length + len(record.payload)
            rows.append(row)
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
