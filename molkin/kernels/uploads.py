"""Decode uploaded files from their raw bytes.

Spark's built-in readers cannot be used: the bytes are stored in a column, every file has its own
header, and CSV quote handling is decided per file.
"""

import csv
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
import pyarrow.parquet as pq

# Every upload must contain these columns, with exactly these names.
REQUIRED_COLUMNS = ["Molecule Name", "SMILES"]

_RECORD_SCHEMA = pa.schema(
    [
        ("molecule_name", pa.string()),
        ("smiles", pa.string()),
        ("is_overlong", pa.bool_()),
    ]
)
_RECORDS_PER_BATCH = 10_000
_SENTINEL_LINE = "\0end of upload"

# Python's CSV reader treats a bare carriage return as a line ending, so it is replaced during parsing
# with a lone surrogate, which cannot occur in valid UTF-8.
_BARE_RETURN = re.compile("\r(?!\n)")
_HIDDEN_RETURN = "\ud800"


def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a metadata row (``record_no`` 0) for each file, followed by one row per record.

    Each file is read twice, first to determine its status, so only one batch of records is in memory at a time.
    """
    for batch in batches:
        for file_name, content_scalar in zip(
            batch["file_name"].to_pylist(), batch["content"]
        ):
            content, n_rows = content_scalar.as_py() or b"", 0
            status, record_batches = _decode(file_name, content)
            for rows in chain(
                [pa.RecordBatch.from_pylist([{}], _RECORD_SCHEMA)], record_batches
            ):
                for column, value in {
                    "file_name": file_name,
                    "n_bytes": len(content),
                    "status": status,
                }.items():
                    rows = rows.append_column(column, pa.repeat(value, len(rows)))
                yield rows.append_column(
                    "record_no", pa.array(range(n_rows, n_rows + len(rows)), pa.int32())
                )
                n_rows += len(rows)


def _decode(file_name: str, content: bytes) -> tuple[str, Iterable[pa.RecordBatch]]:
    if not content:
        return "empty", ()
    if not file_name.endswith((".csv", ".parquet")):
        return "unsupported", ()
    try:
        return (
            _decode_csv(content)
            if file_name.endswith(".csv")
            else _decode_parquet(content)
        )
    except (UnicodeDecodeError, csv.Error, pa.ArrowException, OSError):
        return "unreadable", ()


def _decode_csv(content: bytes) -> tuple[str, Iterable[pa.RecordBatch]]:
    csv.field_size_limit(max(csv.field_size_limit(), 2 * len(content)))
    use_quoting = _has_balanced_quotes(content)
    rows = filter(
        None,
        csv.reader(
            _iter_lines(content),
            quoting=csv.QUOTE_MINIMAL if use_quoting else csv.QUOTE_NONE,
        ),
    )
    header = next(rows, [])
    if not set(REQUIRED_COLUMNS) <= set(header):
        return "missing_columns", ()
    record_batches = (
        _build_csv_batch(header, chunk) for chunk in batched(rows, _RECORDS_PER_BATCH)
    )
    return "ok" if use_quoting else "quotes_off", record_batches


def _has_balanced_quotes(content: bytes) -> bool:
    """Check that all quotes are closed and no row has more fields than the header.

    An unclosed quote is detected by appending a sentinel line, which then ends up inside the quoted field.
    """
    rows = filter(None, csv.reader(chain(_iter_lines(content), [_SENTINEL_LINE])))
    last_row = header = next(rows)
    max_fields = 0
    for last_row in rows:
        max_fields = max(max_fields, len(last_row))
    return last_row == [_SENTINEL_LINE] and max_fields <= len(header)


def _iter_lines(content: bytes) -> Iterator[str]:
    for line in io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n"):
        yield _BARE_RETURN.sub(_HIDDEN_RETURN, line).removesuffix("\n") + "\n"


def _build_csv_batch(
    header: list[str], records: tuple[list[str], ...]
) -> pa.RecordBatch:
    columns = [
        [
            record[index].replace(_HIDDEN_RETURN, "\r") if index < len(record) else None
            for record in records
        ]
        for index in map(header.index, REQUIRED_COLUMNS)
    ]
    return pa.record_batch(
        [*columns, [len(record) > len(header) for record in records]],
        schema=_RECORD_SCHEMA,
    )


def _decode_parquet(content: bytes) -> tuple[str, Iterable[pa.RecordBatch]]:
    file = pq.ParquetFile(pa.BufferReader(content))
    if any(file.schema_arrow.names.count(name) != 1 for name in REQUIRED_COLUMNS):
        return "missing_columns", ()

    def read_batches() -> Iterator[pa.RecordBatch]:
        for batch in file.iter_batches(
            _RECORDS_PER_BATCH, columns=REQUIRED_COLUMNS, use_threads=False
        ):
            columns = [batch[name].cast(pa.string()) for name in REQUIRED_COLUMNS]
            yield pa.record_batch(
                [*columns, pa.repeat(False, len(batch))], schema=_RECORD_SCHEMA
            )

    deque(read_batches(), maxlen=0)
    return "ok", read_batches()
