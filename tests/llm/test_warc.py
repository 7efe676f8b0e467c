"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import hashlib
import io
import random
from collections import Counter

import pytest
import zstandard

from molkin.frames import create_local_df
from molkin.llm.warc import read_archives, write_archives
from molkin.llm.warc_format import (
    DICTIONARY_MAGIC,
    decode_archive,
    encode_record,
    compute_payload_digest,
    encode_skippable_frame_header,
)
from tests.llm.corpus import LONG_TEXT, generate_text, with_clashing_columns

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
VALID_RECORD = encode_record(FIELDS, b"body")


def frame(record):
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(2)
    )


def test_pages_round_trip_through_archive_files(spark, tmp_path):
    rng = random.Random(11)
    archive_dir = tmp_path / "a b%20é"
    at_threshold = "é" * 500
    below_threshold = "é" * 499 + "."
    htmls = [
        at_threshold,
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n\0",
        LONG_TEXT,
    ]
    htmls += [
        f"<html><body>{generate_text(rng, 600)}</body></html>" for _ in range(700)
    ]
    rows = [
        (n, rng.choice([None, "http://example.com/é\r\nWARC-Type: x"]), html)
        for n, html in enumerate(htmls)
    ]
    rows += [
        (None, None, at_threshold),
        (2, None, at_threshold),
        (1, None, at_threshold),
    ]
    write_archives(make_pages_df(spark, rows), str(archive_dir), archive_bytes=100_000)

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", None, 2) if page_id in (0, 1) else ("response", payload, None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    page_id_expr = "bigint(headers['warc-page-id'])"
    refers_to_expr = "bigint(headers['warc-refers-to-page-id'])"
    for max_loaded_bytes in (10**8, 0):
        records_df = read_archives(
            spark, str(archive_dir), max_loaded_bytes=max_loaded_bytes
        )
        actual_df = records_df.selectExpr(
            page_id_expr,
            "payload_bytes",
            "payload_digest",
            "record_type",
            "payload",
            refers_to_expr,
        )
        assert Counter(map(tuple, actual_df.collect())) == Counter(
            build_expected_row(*row) for row in rows
        )

    archives = [path.read_bytes() for path in archive_dir.glob("*.warc.zst")]
    with_dictionary = [
        archive for archive in archives if archive.startswith(b"\x5d\x2a\x4d\x18")
    ]
    assert len(with_dictionary) > 2
    dictionary_end = 8 + int.from_bytes(with_dictionary[0][4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(with_dictionary[0][8:dictionary_end])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    content = decompressor.stream_reader(
        with_dictionary[0], read_across_frames=True
    ).readall()
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_loads_uncompressed_dictionary():
    rng = random.Random(12)
    dictionary = zstandard.train_dictionary(
        2_000,
        [encode_record(FIELDS, generate_text(rng, 50).encode()) for _ in range(99)],
    )
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    dictionary_frame = (
        encode_skippable_frame_header(DICTIONARY_MAGIC, len(dictionary))
        + dictionary.as_bytes()
    )
    assert [
        decoded["payload"]
        for decoded in decode_archive(io.BytesIO(dictionary_frame + record_frame))
    ] == [b"body"]
    assert [
        "error" in decoded for decoded in decode_archive(io.BytesIO(record_frame))
    ] == [True]


@pytest.mark.parametrize(
    "broken, error",
    [
        (frame(VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1")), "WARC version"),
        (frame(VALID_RECORD.replace(b"WARC-Date", b"Other")), "lacks warc-date"),
        (frame(VALID_RECORD.replace(b"WARC-Type: ", b"WARC-Type ")), "no colon"),
        (frame(VALID_RECORD.replace(b"Length: 4", b"Length: 5")), "content-length"),
        (frame(VALID_RECORD + VALID_RECORD), "content-length"),
        (frame(VALID_RECORD[:-4]), "content-length"),
        (
            frame(
                encode_record(
                    FIELDS | {"WARC-Payload-Digest": compute_payload_digest(b"other")},
                    b"body",
                )
            ),
            "digest",
        ),
        (frame(VALID_RECORD)[:-4] + b"oops", "checksum"),
        (b"junk" * 9_000, "frame descriptor"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_decodes_adjacent_records(broken, error):
    first, corrupt, last = decode_archive(
        io.BytesIO(frame(VALID_RECORD) + broken + frame(VALID_RECORD))
    )
    assert first["payload"] == last["payload"] == b"body"
    assert error in corrupt["error"] and corrupt["offset"] == len(frame(VALID_RECORD))


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((frame(VALID_RECORD) * 2)[:-9])
    assert [
        row.error for row in read_archives(spark, str(tmp_path), False).collect()
    ] == [None, "the frame is cut off"]
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()
