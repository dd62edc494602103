"""Test ARC parsing and WARC conversion. All crawl data, including corrupt records, is synthetic."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from tests.llm.corpora import documents
from tillwise.llm.archive_formats import read_arc, read_warc
from tillwise.llm.web_archives import convert_archives, list_archives, read_warc_records

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://x.example/ 192.0.2.9 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff"


def record(version, url, content, date="20010203040506", kind="text/html", length=None):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    return record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        kind="text/plain",
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_handles_spaces_in_headers_and_header_like_payloads(version):
    edge_case_record = record(
        version,
        "http://a.example/b c",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        "200102030405",
        "text/html; charset=x",
    )
    info, capture = read_arc(io.BytesIO(make_version_block(version) + edge_case_record))
    assert info.describes_file
    assert capture[:4] == (
        "http://a.example/b%20c",
        "192.0.2.1",
        "2001-02-03T04:05:00Z",
        "text/html; charset=x",
    )
    assert capture.content == HTTP_HEADERS + HEADER_LIKE_PAYLOAD


def test_read_arc_recovers_after_corrupt_records():
    parts = [
        make_version_block(1),
        b"noise\nmore noise\n",
        record(1, "a:1", b"x"),
        record(1, "a:2", b"too long", length=3),
    ]
    parts += [
        make_version_block(2),
        record(2, "a:3", b"x", date="20011341"),
        record(2, "a:4", b"x"),
    ]
    records = list(
        read_arc(
            io.BytesIO(b"".join([*parts, record(2, "a:5", b"cut", length=10**15)]))
        )
    )
    assert [
        rec.url for rec in records if not rec.problem and not rec.describes_file
    ] == ["a:1", "a:4"]
    assert [rec.url for rec in records if rec.problem] == [None, "a:2", None, "a:5"]


def test_conversion_deduplicates_payloads_and_is_deterministic(spark, tmp_path):
    large_payload = b"<p>" * 2_000_000
    crawl_dir = tmp_path / "old crawl"
    crawl_dir.mkdir()
    v1_records = [
        record(1, "http://late/", HTTP_HEADERS + large_payload, "20050101000000"),
        record(1, "dns:a", b"1", kind="text/dns"),
    ]
    v1_records += [record(1, "http://empty/", HTTP_HEADERS)] * 2 + [
        record(1, "http://tie-a/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD)
    ]
    v2_records = [
        make_version_block(2),
        record(2, "http://early/", HTTP_HEADERS + large_payload),
        record(2, "http://tie-b/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
    ]
    (crawl_dir / "a.arc").write_bytes(b"".join([make_version_block(1), *v1_records]))
    (crawl_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (crawl_dir / "c.arc.gz").write_bytes(gzip.compress(make_version_block(1))[:30])

    files_df, errors_df = convert_archives(
        list_archives(spark, str(crawl_dir)), f"{tmp_path}/one", min_revisit_bytes=1
    )
    records = [
        row
        for row in read_warc_records(files_df).collect()
        if row.record_type != "warcinfo"
    ]
    assert sorted((row.url, row.record_type, row.payload) for row in records) == [
        ("dns:a", "resource", b"1"),
        ("http://early/", "response", large_payload),
        *[("http://empty/", "response", b"")] * 2,
        ("http://late/", "revisit", b""),
        ("http://tie-a/", "response", HEADER_LIKE_PAYLOAD),
        ("http://tie-b/", "revisit", b""),
    ]
    by_url = {row.url: row for row in records}
    assert len({row.record_id for row in records}) == len(records)
    assert by_url["http://late/"].refers_to == by_url["http://early/"].record_id
    assert (
        by_url["http://late/"].payload_digest
        == base64.b32encode(hashlib.sha1(large_payload).digest()).decode()
    )
    assert [Path(row.path).name for row in errors_df.collect()] == ["c.arc.gz"]

    convert_archives(
        list_archives(spark, str(crawl_dir)), f"{tmp_path}/two", min_revisit_bytes=1
    )
    first_output, second_output = (
        [path.read_bytes() for path in sorted((tmp_path / name).iterdir())]
        for name in ("one", "two")
    )
    assert first_output == second_output
    (info, _), (revisit, block), *_ = read_warc(
        io.BytesIO(gzip.decompress(first_output[0]))
    )
    assert (revisit["warc-warcinfo-id"], block) == (
        info["warc-record-id"],
        HTTP_HEADERS,
    )
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "2005-01-01T00:00:00Z",
        "2001-02-03T04:05:06Z",
    )


def test_conversion_with_null_and_duplicate_paths_empty_input_and_existing_output(
    spark, tmp_path
):
    (tmp_path / "a.arc").write_bytes(make_version_block(1))
    paths_df = documents(spark, [(None,), *[(f"{tmp_path}/a.arc",)] * 2], "path string")
    assert (
        read_warc_records(convert_archives(paths_df, f"{tmp_path}/out").files).count()
        == 1
    )
    assert (
        read_warc_records(
            convert_archives(paths_df.limit(0), f"{tmp_path}/none").files
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        convert_archives(paths_df, f"{tmp_path}/out")
