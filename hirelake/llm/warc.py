"""Parallel reading and writing of Zstandard-compressed web archives (``.warc.zst``)."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import SHARD_BYTES, iter_shards
from hirelake.llm.corpus import read_corpus
from hirelake.llm.warc_format import (
    encode_archive_frames,
    read_part,
    read_records,
    serialize_record,
    sha1_digest,
    split_archive,
)
from hirelake.operators.joins import lookup_join
from hirelake.operators.rows import spread
from hirelake.sources.files import Folder
from hirelake.sources.scratch import materialize, scratch_path

ARCHIVE_BYTES = 16 << 20
PART_BYTES = 64 << 20
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read a folder of archives into one row per record: ``archive, offset, length, headers, payload, error``.

    Header names are lowercased, and the payload of an HTTP record is its body. A frame or record that fails format,
    length, checksum or digest validation has only its location and an ``error``; subsequent records are still read.
    An empty file or folder produces no rows.

    A task holds about ``part_bytes`` in memory at a time. Larger archives, of any size, are split at frame boundaries
    and decoded in parallel. Spark can only read binary files whole, so these archives must be accessible to PyArrow.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path, content in _iter_rows(batches):
            yield from _to_record_batches(archive_path, read_records(content))

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path, length in _iter_rows(batches):
            with _open_input_file(archive_path) as file:
                starts, ends = zip(*split_archive(file.read_at, length, part_bytes))
            yield pa.record_batch(
                {"path": [archive_path] * len(starts), "begin": starts, "end": ends}
            )

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path, start, end in _iter_rows(batches):
            with _open_input_file(archive_path) as file:
                yield from _to_record_batches(
                    archive_path, read_part(file.read_at, start, end)
                )

    files = spark.read.load(path, format="binaryFile", pathGlobFilter="*.warc.zst")
    schema = from_arrow_schema(RECORD_SCHEMA)
    records = (
        files.where(col("length") <= part_bytes)
        .select("path", "content")
        .mapInArrow(decode_files, schema)
    )
    large_files = files.where(col("length") > part_bytes).select("path", "length")
    if large_files.isEmpty():
        return records
    parts = spread(
        large_files.mapInArrow(split_files, "path string, begin long, end long"),
        ["path", "begin"],
    )
    return records.union(parts.mapInArrow(decode_parts, schema))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one record per ``page_id, url, html`` row to new archives in ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record and the others become revisit records. Null html is written as an empty payload and a null url as
    ``about:blank``. Duplicate rows are kept, a row without an id is always a response, and other columns are ignored.
    An archive rolls over once it reaches ``archive_bytes``; records are never split, whatever their size. A retried
    task atomically replaces each of its own files.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    uri = target.uri
    run_id = uuid4().hex
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        records = (
            _build_page_record(date, **page)
            for shard in iter_shards(batches, "payload")
            for page in shard.to_pylist()
        )
        for file_index, chunk in enumerate(
            _runs(((record, len(record)) for record in records), archive_bytes)
        ):
            temp_path = f"{root}/_draft-{uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(b"".join(encode_archive_frames(chunk)))
            fs.move(
                temp_path,
                f"{root}/{run_id}-{TaskContext.get().partitionId():06}-{file_index:04}.warc.zst",
            )
            yield pa.record_batch({"records": [len(chunk)]})

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    digests = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        ),
        "digests",
    )
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = materialize(
        lookup_join(digests, responses, ["digest"])
        .where("page_id < refers_to")
        .distinct(),
        "revisits",
    )
    sorted_pages = hashed_pages.join(
        revisits, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    return (
        sorted_pages.drop("digest")
        .mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def extract_response_pages(records: DataFrame) -> DataFrame:
    """Return the response records of any WARC archive as ``page_id, url, html`` rows, ready for extraction.

    Payloads are decoded as UTF-8, replacing invalid bytes with U+FFFD. If a record id contains no page id, its hash
    is used instead. Revisit and corrupt records have no payload of their own and are skipped.
    """
    headers = col("headers")
    return records.where(headers["warc-type"] == "response").select(
        coalesce(
            _parse_page_id(headers["warc-record-id"]),
            xxhash64(headers["warc-record-id"]),
        ).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        make_valid_utf8(col("payload").cast("string")).alias("html"),
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index records from ``write_archives`` as ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.

    A revisit record takes the payload size of the response it refers to. A corrupt record fails the job.
    """
    headers = col("headers")
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "error")
    page_id = when(
        isnull("error"), _parse_page_id(headers["warc-record-id"])
    ).otherwise(raise_error(error_message))
    index = records.select(
        page_id.alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )
    index = materialize(index, "archive-index")
    responses = index.where("record_type = 'response'").select(
        "page_id", "payload_digest", "payload_bytes"
    )
    responses = responses.distinct().toDF("refers_to", "payload_digest", "full_bytes")
    resolved = lookup_join(
        index.where("refers_to IS NOT NULL"), responses, ["refers_to", "payload_digest"]
    )
    revisits = resolved.withColumn("payload_bytes", col("full_bytes")).drop(
        "full_bytes"
    )
    return index.where("refers_to IS NULL").union(revisits)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_record_batches(
    archive_path: str, records: Iterable[dict]
) -> Iterator[pa.RecordBatch]:
    sized_rows = (
        ({"archive": archive_path, **record}, 500 + len(record.get("payload", "")))
        for record in records
    )
    return (
        pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)
        for chunk in _runs(sized_rows, SHARD_BYTES)
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = sha1_digest(payload)
    record_id = (
        uuid5(NAMESPACE_URL, f"{url} {digest}").urn
        if page_id is None
        else f"urn:page:{page_id}"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return serialize_record(headers, HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
    return serialize_record(
        headers | {"WARC-Refers-To": f"<urn:page:{refers_to}>"},
        HTTP_HEADER_TEMPLATE % len(payload),
    )


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _runs(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each chunk once its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item, item_size in sized_items:
        chunk.append(item)
        chunk_size += item_size
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back and return their page index."""
    folder = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return build_page_index(read_archives(spark, folder))
