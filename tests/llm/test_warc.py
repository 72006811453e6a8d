import gzip
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import warc
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert warc.unchunked(warc.encode_chunked(payload, chunk_bytes)) == payload


def test_chunked_decoding_skips_extensions_and_trailers_and_detects_malformed_bodies():
    assert (
        warc.unchunked(b"A;name=x\r\n0\r\n\r\n56789\r\n0\r\nExpires: never\r\n\r\n")
        == b"0\r\n\r\n56789"
    )
    # Deliberately malformed bodies.
    assert {
        warc.unchunked(body)
        for body in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"zz\r\n")
    } == {None}


def test_segmented_pages_round_trip_across_archives(spark, tmp_path, no_broadcast):
    long_html = generate_text(random.Random(1), 9000) + "漢字😀" * 500
    nested_warc = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 9
    pages = [
        (7, "http://example.com/a", long_html),
        (3, "http://example.com/ü b\r\nWARC-Type: x", long_html),
        (None, None, long_html),
        *[(4, "http://example.com/twice", nested_warc * 20)] * 2,
        *[(page_id, "", "y" * 100) for page_id in range(100, 160)],
        *[
            (page_id, "http://example.com/", html)
            for page_id, html in enumerate(["x" * 99, "x" * 99, "", None], 10)
        ],
    ]
    path = str(tmp_path / "archives")
    pages_df = with_conflicting_columns(
        frame(spark, pages, PAGE_SCHEMA), "payload", "name"
    )
    warc.write_archives(
        pages_df, path, segment_bytes=1000, chunk_bytes=333, archive_bytes=5000
    )
    captures = warc.resolve_revisits(warc.read_captures(spark, path), "payload")

    revisit_targets = {7: 3, None: 3} | dict.fromkeys(range(101, 160), 100)
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            (html or "").encode(),
            None,
        )
        for page_id, _, html in pages
    ]
    assert_rows(
        captures.select("page_id", "record_type", "refers_to", "payload", "problem"),
        expected,
    )
    assert (
        warc.read_records(spark, path).filter("record_type = 'continuation'").count()
        > 40
    )
    assert len(list((tmp_path / "archives").glob("*.warc.gz"))) > 20


def test_writes_standard_gzipped_warc(spark, tmp_path):
    pages = frame(
        spark, [(1, "http://example.com/", "<p>Hi</p>")], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(
        pages, str(tmp_path / "out"), captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-01-02T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith(b"\r\n\r\n9\r\n<p>Hi</p>\r\n0\r\n\r\n\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path / "out"))


def make_warc_record(record_type: str, block: bytes, **fields) -> bytes:
    header_lines = [
        f"WARC-{name.replace('_', '-')}: {value}"
        for name, value in {"Type": record_type, **fields}.items()
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *header_lines, f"content-length:\r\n {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_reassembles_and_validates_segments_from_other_writers(spark, tmp_path):
    """The records are synthetic, and all but the first two captures are deliberately corrupted."""
    block = CHUNKED_HEAD + warc.encode_chunked(b"hello world", 4)

    def make_segments(origin_id: str, total_length: int = len(block)) -> list[bytes]:
        return [
            make_warc_record(
                "response", block[:20], Record_ID=origin_id, Segment_Number=1
            ),
            make_warc_record(
                "continuation",
                block[20:55],
                Segment_Origin_ID=origin_id,
                Segment_Number=2,
            ),
            make_warc_record(
                "continuation",
                block[55:],
                Segment_Origin_ID=origin_id,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        ]

    records = [
        *make_segments("sound")[::-1],
        make_segments("sound")[1],
        make_warc_record(
            "response", b"HTTP/1.1 200 OK\r\n\r\nplain", Record_ID="unchunked"
        ),
        make_warc_record("warcinfo", b"software: test", Record_ID="info"),
        *make_segments("gap")[::2],
        *make_segments("endless")[:2],
        *make_segments("headless")[1:],
        *make_segments("short", total_length=999),
        make_warc_record("response", block[:-9], Record_ID="cut"),
        make_warc_record(
            "response", block, Record_ID="forged", Payload_Digest="sha256:" + "0" * 64
        ),
        make_warc_record("revisit", b"", Record_ID="orphan", Refers_To="gap"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    captures = warc.resolve_revisits(
        warc.read_captures(spark, str(tmp_path)), "payload"
    )
    actual = collect_rows(captures, "record_id", "payload", "problem")
    assert {
        record_id: payload or problem for record_id, payload, problem in actual
    } == {
        "sound": b"hello world",
        "unchunked": b"plain",
        **dict.fromkeys(
            ["gap", "endless", "headless"], "missing or conflicting segments"
        ),
        "short": "wrong total length",
        "cut": "broken HTTP framing",
        "forged": "wrong digest",
        "orphan": "response not found",
    }


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", b"x" * 50)[:-20])
    with pytest.raises(Exception, match="cut.warc is not a readable web archive"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    warc.write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert warc.resolve_revisits(
        warc.read_captures(spark, str(tmp_path / "none")), "payload"
    ).isEmpty()
