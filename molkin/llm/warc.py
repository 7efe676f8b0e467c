"""Write web pages to Zstandard-compressed WARC archives and read archives into a DataFrame."""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molkin.files import change_suffixes
from molkin.llm.columns import text_or_empty, text_slices
from molkin.llm.screened_join import bloom_filtered_join
from molkin.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    ArchiveError,
    decode_archive,
    encode_record,
    compute_payload_digest,
    encode_skippable_frame_header,
)
from molkin.operators.staging import stage_measured
from molkin.sources.folders import open_file_system

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 32 * 1024
_TRAINING_BYTES = 1024 * 1024
_BATCH_BYTES, _BATCH_ROWS = 8 * 1024 * 1024, 4_096

_RECORD_SCHEMA = """
    archive string, offset bigint, record_type string, headers map<string, string>,
    payload binary, payload_bytes bigint, payload_digest string, error string
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 16 * 1024 * 1024,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives of about ``archive_bytes`` in a new directory.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id becomes the response record, and the rest become revisit records that refer
    to it and store no payload. Ids are stored in the WARC-Page-ID and WARC-Refers-To-Page-ID headers.
    Each archive has its own compression dictionary.

    Null HTML is treated as empty, and a null URL is written as about:blank. Pages with a null id and
    duplicate rows of the largest id are always responses. Empty input creates a directory with no archives.
    Spark commits the files, so task retries do not produce duplicate records.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    pages_by_hash = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = (
        pages_by_hash.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pages = bloom_filtered_join(pages, stage_measured(duplicates_df), "content", "left")
    pages = pages.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id != original, original, null) as original",
    )

    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    archives = pages.mapInArrow(
        partial(_build_archives, date=date, archive_bytes=archive_bytes),
        "archive binary",
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    change_suffixes(pages.sparkSession, output_dir, ".txt", SUFFIX)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_loaded_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files under ``input_dir``, returning one row per record.

    ``archive`` and ``offset`` locate the record's frame, and ``headers`` is keyed by lowercase field name.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisit records,
    whose ``payload`` is null. A corrupt frame, missing header, or length or digest mismatch fails the read.
    If ``strict`` is false, it produces a row with ``error`` set instead, and reading continues. The result
    is empty if no files match.

    Spark loads files of up to ``max_loaded_bytes`` fully into a task. Larger files are streamed through
    PyArrow, which must support their file system; memory use is then bounded by the largest record.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, recursiveFileLookup=True, pathGlobFilter=f"*{SUFFIX}"
    )
    is_small = F.col("length") <= max_loaded_bytes
    files = (
        files.where(is_small)
        .select("path", "content")
        .union(files.where(~is_small).selectExpr("path", "null"))
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return files.mapInArrow(
        partial(_read_record_batches, schema=to_arrow_schema(schema), strict=strict),
        schema,
    )


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = compute_payload_digest(payload)
    is_revisit = original is not None

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not is_revisit:
        return encode_record(fields, http_headers + payload)
    reference_fields = {
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Page-ID": original,
    }
    return encode_record(
        {**fields, "WARC-Profile": _REVISIT_PROFILE, **reference_fields}, http_headers
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = (_encode_page_record(date, **page) for page in pages)
    while training_records := list(_take_bytes(_TRAINING_BYTES, records)):
        dictionary_frame, compressor = _build_dictionary_frame(training_records)
        frames = [dictionary_frame, *map(compressor.compress, training_records)]
        remaining_frames = _take_bytes(
            archive_bytes - sum(map(len, frames)), map(compressor.compress, records)
        )
        # Spark's text writer appends a newline to each row, so end with a one-byte skippable frame to hold it.
        trailer = encode_skippable_frame_header(SKIPPABLE_MAGIC, 1)
        yield pa.record_batch(
            {"archive": [b"".join(chain(frames, remaining_frames, [trailer]))]}
        )


def _take_bytes(n_bytes: int, chunks: Iterator[bytes]) -> Iterator[bytes]:
    while n_bytes > 0 and (chunk := next(chunks, None)):
        n_bytes -= len(chunk)
        yield chunk


def _build_dictionary_frame(
    records: list[bytes],
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``records`` and return the archive's leading frame and a matching compressor.

    With too few records to train on, return empty bytes and a compressor without a dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        encode_skippable_frame_header(DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = open_file_system(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES)


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        rows, n_bytes = [], 0
        with _open_archive(path, content.as_py()) as stream:
            for record in decode_archive(stream):
                if strict and "error" in record:
                    raise ArchiveError(
                        f"{path} at byte {record['offset']}: {record['error']}"
                    )
                rows.append({"archive": path, **record})
                n_bytes += len(record.get("payload", b""))
                if n_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
