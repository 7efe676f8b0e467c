"""Encode and decode Zstandard-compressed WARC records and frames, following ISO 28500 and the IIPC proposal.

A file may start with a skippable frame containing a raw or compressed dictionary. Each record is stored
in its own frame so it can be read independently. Other skippable frames may appear between records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

import zstandard

# Magic numbers for the dictionary frame and for the first of the 16 skippable frame types.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

_FRAME_START, _FRAME_START_BYTES = "<II", 8
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def encode_skippable_frame_header(magic: int, n_bytes: int) -> bytes:
    return struct.pack(_FRAME_START, magic, n_bytes)


def encode_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def compute_payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def decode_record(record: bytes) -> dict[str, Any]:
    """Parse a record into its ``headers`` (keyed by lowercase name) and payload, validating its length and digest."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not begin with a WARC version")
    if not all(":" in line for line in lines):
        raise ArchiveError("a header line has no colon")
    headers = {
        name.strip().lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in _MANDATORY_FIELDS if not headers.get(name)]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    content_length = headers["content-length"]
    if (
        len(block) == len(body)
        or not content_length.isdecimal()
        or int(content_length) != len(block)
    ):
        raise ArchiveError("the record does not end where its content-length says")
    return {
        "record_type": headers["warc-type"],
        "headers": headers,
        **_extract_payload(headers, block),
    }


def _extract_payload(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    expected_digest = _parse_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d{1,18})\b", http_headers)
        return {
            "payload_bytes": int(length_match[1]) if length_match else None,
            "payload_digest": expected_digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    if expected_digest not in (None, digest) and "warc-truncated" not in headers:
        raise ArchiveError("the payload does not have the stated digest")
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _parse_digest(field: str) -> str | None:
    algorithm, _, value = field.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if re.fullmatch("[a-z2-7]{32}", value)
        else value
    )


def decode_archive(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield each record, or an ``error``, with its frame ``offset``. After a corrupt frame, scan for the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while frame_header := _read_at(stream, offset, _FRAME_START_BYTES):
        magic, length = struct.unpack(
            _FRAME_START, frame_header.ljust(_FRAME_START_BYTES, b"\xff")
        )
        end = None
        try:
            if magic & ~0xF != SKIPPABLE_MAGIC:
                record, end = _decompress_frame(stream, offset, decompressor)
                yield {"offset": offset, **decode_record(record)}
            else:
                end = offset + _FRAME_START_BYTES + length
                if not _read_at(stream, end - 1, 1):
                    raise ArchiveError("a skippable frame is cut off")
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(
                        _read_at(stream, end - length, length)
                    )
        except (ArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
        offset = end or _find_next_frame(stream, offset + 1)


def _read_at(stream: BinaryIO, offset: int, length: int) -> bytes:
    stream.seek(offset)
    return stream.read(length)


def _build_decompressor(dictionary_data: bytes) -> zstandard.ZstdDecompressor:
    if dictionary_data.startswith(zstandard.FRAME_HEADER):
        dictionary_data = (
            zstandard.ZstdDecompressor().decompressobj().decompress(dictionary_data)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary_data))


def _decompress_frame(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset``, verifying its size and checksum, and return its content and end offset."""
    stream.seek(offset)
    decoder = decompressor.decompressobj()
    decoded_chunks = []
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise ArchiveError("the frame is cut off")
        decoded_chunks.append(decoder.decompress(chunk))
    return b"".join(decoded_chunks), stream.tell() - len(decoder.unused_data)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    overlap = len(zstandard.FRAME_HEADER) - 1
    while chunk := _read_at(stream, offset, _READ_BYTES + overlap):
        if (match_index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            return offset + match_index
        offset += min(len(chunk), _READ_BYTES)
    return offset
