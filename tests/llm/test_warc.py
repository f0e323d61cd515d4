import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from scoreloom.llm.warc import (
    assemble_captures,
    read_warc,
    resolve_revisits,
    write_warc,
)
from scoreloom.runtime.workspace import materialize
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows, write_files

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURE_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    fields: str = "",
) -> bytes:
    """Build a synthetic WARC record as a third-party crawler might write it."""
    extra_headers = fields + "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_captures(spark, folder, **options):
    return assemble_captures(materialize(read_warc(spark, folder)), **options)


def test_round_trip_deduplicates_large_payloads_as_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    html_by_id = {
        1: large_html,
        9: large_html,
        4: large_html,
        None: large_html,
        2: small_html,
        3: small_html,
        5: None,
        6: "",
        7: warc_like_html,
    }
    html_by_id[8] = "ab" * 3_000_000
    rows = [
        (
            page_id,
            None if page_id == 5 else f"http://a.example/{page_id} ü\r\nX: y",
            html,
        )
        for page_id, html in html_by_id.items()
    ]
    folder = str(tmp_path / "odd name")
    write_warc(
        create_documents_df(spark, [*rows, rows[1]], PAGES_SCHEMA), folder, CAPTURE_TIME
    )

    captures = read_captures(spark, folder).collect()
    captures_by_page = {
        capture.metadata[0].headers.get("page-id"): capture for capture in captures
    }
    assert len(captures) == len(captures_by_page) == len(html_by_id)
    for page_id, html in html_by_id.items():
        capture, payload = (
            captures_by_page[page_id and str(page_id)],
            (html or "").encode(),
        )
        expected = (
            ("revisit", b"", captures_by_page["9"].capture_id)
            if page_id in (1, 4, None)
            else ("response", payload, None)
        )
        assert (
            capture.response.record_type,
            capture.response.payload,
            capture.response.refers_to,
        ) == expected
        assert capture.response.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (
            len(capture.requests) == len(capture.metadata) == 1
            and capture.response.date == "2024-05-01T12:00:00Z"
        )
    (request,) = captures_by_page["2"].requests
    assert (request.start_line, request.headers) == (
        "GET /2%20%C3%BC%0D%0AX:%20y HTTP/1.1",
        {"host": "a.example"},
    )

    decompressor = zlib.decompressobj(wbits=31)
    first_member = decompressor.decompress(
        next((tmp_path / "odd name").glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and decompressor.unused_data
    )
    with pytest.raises(FileExistsError):
        write_warc(create_documents_df(spark, rows, PAGES_SCHEMA), folder, CAPTURE_TIME)


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    archive_a = (
        make_warc_record("response", "r1", "q1", block=b"one")
        + make_warc_record("metadata", "m1", "q1")
        + make_warc_record("warcinfo", "i")
    )
    archive_b = (
        make_warc_record("request", "q1")
        + make_warc_record("response", "r2")
        + make_warc_record("request", "q2", "r2") * 2
    )
    archive_c = (
        make_warc_record("metadata", "m2", "r2", "q1")
        + make_warc_record("metadata", "m3", "r2", "r1")
        + make_warc_record("request", "q9", "x")
    )
    folder = write_files(
        tmp_path,
        {
            "a.warc": archive_a,
            "b.warc.gz": gzip.compress(archive_b),
            "c.warc": archive_c,
            "d.txt": "?",
        },
    )
    captures_df = read_captures(spark, folder).selectExpr(
        "capture_id",
        "response.payload",
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
    )
    assert collect_sorted_rows(captures_df) == [
        ("<q9>", None, ["<q9>"], []),
        ("<r1>", b"one", ["<q1>"], ["<m1>", "<m3>"]),
        ("<r2>", b"", ["<q2>"], ["<m2>"]),
    ]


def test_capture_with_many_related_records_is_split_across_rows(spark, tmp_path):
    archive = make_warc_record("response", "r") + b"".join(
        make_warc_record("metadata", f"m{n}", "r") for n in range(300)
    )
    parts = read_captures(
        spark, write_files(tmp_path, {"a.warc": archive}), companions_per_row=50
    ).collect()
    assert [part.part for part in parts if part.response] == [0]
    assert (
        sum(len(part.metadata) for part in parts) == 300
        and max(len(part.metadata) for part in parts) < 100
    )


def test_revisits_resolve_to_original_capture_when_present(spark, tmp_path):
    targets = {"v1": "r", "v2": "r", "v3": "absent", "v4": "q"}
    archive = (
        make_warc_record("response", "r", block=b"body")
        + make_warc_record("request", "q")
        + make_warc_record("revisit", "v5")
    )
    archive += b"".join(
        make_warc_record(
            "revisit", record_id, fields=f"WARC-Refers-To: <{target_id}>\r\n"
        )
        for record_id, target_id in targets.items()
    )
    captures_df = read_captures(spark, write_files(tmp_path, {"a.warc": archive}))
    captures_df = materialize(
        captures_df.selectExpr("*", "1 AS target", "2 AS revisit", "3 AS original")
    )
    resolved_df = resolve_revisits(captures_df)
    assert resolved_df.columns == captures_df.columns
    assert dict(
        collect_sorted_rows(
            resolved_df.select("capture_id", "original.response.payload")
        )
    ) == {
        f"<{record_id}>": b"body" if record_id in ("v1", "v2") else None
        for record_id in ("r", "q", "v5", *targets)
    }
    assert resolve_revisits(captures_df.limit(0)).collect() == []


def test_truncated_file_is_flagged_as_damaged_or_raises_in_strict_mode(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.warc": make_warc_record("response", "a")
            + make_warc_record("response", "b", block=b"x" * 50)[:-20]
        },
    )
    assert collect_sorted_rows(
        read_warc(spark, folder, strict=False), "record_type"
    ) == [("damaged",), ("response",)]
    with pytest.raises(Exception, match="a.warc is damaged"):
        read_warc(spark, folder).collect()


def test_decodes_chunked_bodies_and_flags_invalid_content_lengths(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    content_type_header = "Content-Type: application/http\r\n"
    bodies = {
        "a": b"3;x=y\r\none\r\nA\r\n\r\n0\r\n more\r\n0\r\n\r\n",
        "b": b"joined already",
        "c": b"ff\r\ncut",
    }
    archive = b"".join(
        make_warc_record(
            "response", record_id, block=http_header + body, fields=content_type_header
        )
        for record_id, body in bodies.items()
    )
    # Deliberately corrupt the Content-Length header.
    corrupt_files = {
        f"{size}.warc": make_warc_record("response", "d").replace(
            b": 0", b": %d" % size
        )
        for size in (10**18, -1)
    }
    records_df = read_warc(
        spark, write_files(tmp_path, {"a.warc": archive, **corrupt_files}), strict=False
    )
    assert collect_sorted_rows(records_df, "record_type", "record_id", "payload") == [
        *[("damaged", None, None)] * 2,
        ("response", "<a>", b"one\r\n0\r\n more"),
        ("response", "<b>", bodies["b"]),
        ("response", "<c>", bodies["c"]),
    ]


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(
        create_documents_df(spark, [], PAGES_SCHEMA),
        str(tmp_path / "none"),
        CAPTURE_TIME,
    )
    assert read_captures(spark, str(tmp_path / "none")).collect() == []
