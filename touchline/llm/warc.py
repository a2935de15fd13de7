"""Write web pages as WARC archives, and read archives back even if they are partly corrupt.

File I/O goes through Spark's own writer and reader, so any storage that Spark supports works, and a retried task
leaves no partial or duplicate archive.
"""

import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline import filesystem
from touchline.llm.expressions import null_to_empty
from touchline.llm.resources import stage, limit_arrow_batch_size
from touchline.llm.warc_format import (
    RECORD_END,
    Entry,
    format_record,
    recover_entries,
    sha1_digest,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 * 2**20

# Header fields exposed as columns. The page id is stored in an extension field.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
}
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
    | dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {"http_header": pa.binary(), "payload": pa.binary()}
)
# Bypass Hadoop's local checksum files, which would cause it to reject a partly corrupt archive entirely.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    records_per_archive: int = 10_000,
    fetched_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last,
    then by URL) is written as a response and the others as revisits of it. Duplicate rows produce duplicate records.
    Null html becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URL characters are escaped.
    With ``compress``, each record is a separate gzip member, so corruption in one does not affect the others.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank"))
    page = struct(isnull("page_id").alias("unnamed"), "page_id", url.alias("url"))
    payloads = pages.select(
        page.alias("page"), null_to_empty("html").cast("binary").alias("payload")
    )
    hashed_payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = stage(
        hashed_payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Spark's text writer appends a separator to each value's raw bytes, so use the record's last bytes as separator.
    ending = b"\0" if compress else RECORD_END
    records = hashed_payloads.join(originals, "content", "left").mapInArrow(
        partial(_format_pages, date=date, compress=compress, ending=ending),
        "value binary",
    )
    writer = records.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep=ending.decode())
    _rename_archives(spark, path, ".warc.gz" if compress else ".warc")


def _format_pages(
    batches: Iterator[pa.RecordBatch], date: str, compress: bool, ending: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = (_format_page(date=date, **row) for row in batch.to_pylist())
        values = [
            (_to_gzip_member(record) if compress else record).removesuffix(ending)
            for record in records
        ]
        yield pa.record_batch({"value": pa.array(values, pa.binary())})


def _format_page(
    page: dict, payload: bytes, content: bytes, original: dict | None, date: str
) -> bytes:
    def make_record_id(info: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([info['url'], str(info['page_id']), content.hex()])).urn}>"

    is_revisit = original is not None and original != page
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": date,
        }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, header.encode() + (b"" if is_revisit else payload))


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a record. If the last byte (the size's high byte) is not 0, append an empty member so that it is."""
    member = zlib.compress(record, level=3, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def _rename_archives(spark: SparkSession, path: str, suffix: str) -> None:
    for name in filesystem.list_names(spark, path):
        if name.endswith(".txt"):
            fs, source = filesystem.get_fs_and_path(spark, f"{path}/{name}")
            if not fs.rename(
                source,
                filesystem.get_fs_and_path(
                    spark, f"{path}/{name.removesuffix('.txt')}{suffix}"
                )[1],
            ):
                raise OSError(f"could not rename {path}/{name}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per valid record or gap (a corrupt byte range).

    All rows have ``archive``, ``offset`` and ``length``. Gaps are logged and have a ``problem``, the first failed
    check. Records have a null ``problem``, plus their header fields, ``http_header`` and ``payload``. Use
    :func:`select_records` and :func:`select_gaps` to separate them. Each task holds one archive in memory at a time,
    which Spark limits to 2 GB.
    """
    limit_arrow_batch_size(spark)
    archives = (
        spark.read.format("binaryFile").options(**_RAW_LOCAL_FS_OPTIONS).load(path)
    )
    entries = archives.select("path", "content").mapInArrow(
        _read_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )
    return entries.withColumn("page_id", col("page_id").try_cast("long"))


def select_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of :func:`read_archives`."""
    return entries.where(isnull("problem")).drop("problem")


def select_gaps(entries: DataFrame) -> DataFrame:
    """Return the quarantine log: the location and error of each corrupt byte range."""
    return entries.where(isnotnull("problem")).select(
        "archive", "offset", "length", "problem"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given ``columns`` from the response that each revisit refers to.

    It is null for other records, and when the referenced response is missing.
    """
    responses = records.where(col("record_type") == "response").groupBy(
        col("record_id").alias("wanted")
    )
    originals = stage(responses.agg(F.min(struct(*columns)).alias("original")))
    # Non-revisit records join on their own id to avoid skew from a null join key.
    joined = records.join(
        originals, coalesce("refers_to", "record_id") == col("wanted"), "left"
    )
    return joined.withColumn(
        "original", when(isnotnull("refers_to"), col("original"))
    ).drop("wanted")


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in recover_entries(content.as_py()):
                rows.append(_entry_to_row(path, entry))
                buffered_bytes += entry.length + len(entry.block or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _entry_to_row(archive_path: str, entry: Entry) -> dict:
    row = {
        "archive": archive_path,
        "offset": entry.offset,
        "length": entry.length,
        "problem": entry.problem,
    }
    if entry.problem:
        logging.getLogger(__name__).warning(
            "%(archive)s: %(length)d bytes at %(offset)d: %(problem)s", row
        )
        return row
    is_http = entry.fields.get("content-type", "").startswith("application/http")
    payload_start = re.search(rb"\r?\n\r?\n|\Z", entry.block).end() if is_http else 0
    header_values = {
        column: entry.fields.get(field) for column, field in _COLUMN_TO_HEADER.items()
    }
    return (
        row
        | header_values
        | {
            "http_header": entry.block[:payload_start],
            "payload": entry.block[payload_start:],
        }
    )
