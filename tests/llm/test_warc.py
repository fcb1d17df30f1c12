"""Test WARC files and their WAT/WET derivatives. All responses are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json

import pytest

from tests.comparing import assert_tables_equal
from tests.llm.corpus import prose, collect_as_dicts, with_conflicting_columns
from tripflow.llm.warc import CORRUPT_RECORD_TYPE, Record, read_archives, write_archives
from tripflow.llm.warc_derivatives import (
    convert_crawl,
    convert_response,
    derive_records,
    write_derivatives,
)
from tripflow.sources.local import create_local_dataframe

PAGE = "<title>A &amp; B</title><script>x='<p>'</script><h1>Café</h1><p>One <a href='/a?b=1&amp;c'>link</a>"
TEXT = "Café\nOne link"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body: bytes, *http_headers: str, number: int = 1, kind: str = "response"
) -> Record:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2025-01-06T08:00:00Z",
        "WARC-Target-URI": f"https://example.org/{number}",
        "WARC-Payload-Digest": sha1(body),
        "X-Note": "folded\r\n value",
    }
    record = Record.build(
        fields, "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    )
    return Record.parse(record.header, record.block)


def serialise_record(record: Record) -> bytes:
    return record.header.encode() + b"\r\n" + record.block + b"\r\n\r\n"


def test_derivatives_reference_source_and_preserve_headers_and_digests():
    source = make_response_record(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    metadata, conversion = derived_records = convert_response(source)
    for record in derived_records:
        assert Record.parse(record.header, record.block) == record
        assert record.fields["warc-refers-to"] == "<urn:test:1>"
        assert record.fields["warc-target-uri"] == "https://example.org/1"
        assert record.fields["warc-source-block-digest"] == sha1(source.block)
        assert record.fields["warc-source-payload-digest"] == sha1(PAGE.encode())
        assert record.fields["warc-block-digest"] == sha1(record.block)
    parsed_metadata = json.loads(metadata.block)
    assert conversion.block.decode() == TEXT
    assert (
        parsed_metadata["conversion_id"]
        == conversion.fields["warc-record-id"]
        != metadata.fields["warc-record-id"]
    )
    assert parsed_metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert ["X-Note", "folded value"] in parsed_metadata["warc_headers"]
    assert (
        parsed_metadata["title"],
        parsed_metadata["links"],
        parsed_metadata["http_status"],
    ) == ("A & B", ["/a?b=1&c"], 200)
    assert (
        parsed_metadata["block_digest_holds"]
        and parsed_metadata["payload_digest_holds"]
    )


def test_reports_digest_mismatch():
    source = make_response_record(b"<p>a", "Content-Type: text/html")
    parsed_metadata = json.loads(
        convert_response(source._replace(block=source.block + b"!"))[0].block
    )
    assert (
        parsed_metadata["block_digest_holds"],
        parsed_metadata["payload_digest_holds"],
    ) == (False, False)


def encode_chunked(body: bytes) -> bytes:
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:20], body[20:], b"")
    )


@pytest.mark.parametrize(
    "body, headers, text",
    [
        (PAGE.encode("latin-1"), ["Content-Type: text/html; charset=ISO-8859-1"], TEXT),
        (
            b"<meta charset=cp1252>" + PAGE.encode("cp1252"),
            ["Content-Type: text/html; charset=nonsense"],
            TEXT,
        ),
        (PAGE.encode("utf-16"), ["content-type: TEXT/HTML"], TEXT),
        (
            encode_chunked(gzip.compress(PAGE.encode())),
            ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
            TEXT,
        ),
        (PAGE.encode(), ["Transfer-Encoding: chunked"], TEXT),
        (b"a <b>\n\xff", ["Content-Type: text/plain"], "a <b>\n�"),
        (b"\x89PNG", ["Content-Type: image/png"], None),
        (b"\xffnot gzip", ["Content-Type: text/html", "Content-Encoding: gzip"], None),
    ],
    ids=range(8),
)
def test_decompresses_and_decodes_payloads(body, headers, text):
    _, *conversions = convert_response(make_response_record(body, *headers))
    assert [record.block.decode() for record in conversions] == [text] * (
        text is not None
    )


def test_reports_payload_exceeding_decompression_limit(monkeypatch):
    monkeypatch.setattr("tripflow.llm.warc_derivatives._MAX_UNPACKED_BYTES", 1000)
    (metadata,) = convert_response(
        make_response_record(gzip.compress(b"<p>" * 400), "Content-Encoding: gzip")
    )
    assert "cannot unpack" in json.loads(metadata.block)["problem"]


def test_converts_crawl_with_uncompressed_and_gzipped_files(spark, tmp_path):
    nested_warc_body = (
        b"<p>" + serialise_record(make_response_record(b"")) + b"long " * 200_000
    )
    sources = [
        make_response_record(PAGE.encode()),
        make_response_record(nested_warc_body, number=2),
        make_response_record(b"", number=3, kind="request"),
    ]
    (tmp_path / "the crawl").mkdir()
    (tmp_path / "the crawl/a.warc").write_bytes(serialise_record(sources[0]))
    (tmp_path / "the crawl/b 100%.warc.gz").write_bytes(
        b"".join(gzip.compress(serialise_record(r)) for r in sources[1:])
    )
    output_df = convert_crawl(spark, str(tmp_path / "the crawl"), str(tmp_path / "out"))
    expected = {
        (record.header, record.block)
        for source in sources[:2]
        for record in convert_response(source)
    }
    assert sorted(
        (row["header"], row["block"]) for row in collect_as_dicts(output_df)
    ) == sorted(expected)
    assert {
        part_file.name.partition(".")[2]
        for part_file in (tmp_path / "out").glob("*.gz")
    } == {"warc.wat.gz", "warc.wet.gz"}


def test_edge_case_records_are_individually_readable_by_offset(spark, tmp_path):
    valid_record = make_response_record(PAGE.encode())
    rows = [(valid_record.header, valid_record.block)] * 2 + [
        (None, b"x"),
        (valid_record.header, None),
        ("WARC-Type: response", b"<p>a"),
    ]
    derived_df = derive_records(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "header STRING, block BINARY")
        )
    )
    index = collect_as_dicts(write_archives(derived_df, str(tmp_path / "out")))
    assert len(index) == 7
    for entry in index:
        gzip_member = (tmp_path / "out" / entry["file"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        assert f"WARC-Record-ID: {entry['record_id']}\r\n".encode() in gzip.decompress(
            gzip_member
        )
    assert_tables_equal(read_archives(spark, str(tmp_path / "out")), derived_df)
    with pytest.raises(FileExistsError):
        write_archives(derived_df, str(tmp_path / "out"))


def test_derived_files_start_with_warcinfo_and_index_offsets_skip_it(spark, tmp_path):
    source = make_response_record(PAGE.encode())
    output_dir = tmp_path / "out"
    write_derivatives(
        create_local_dataframe(
            spark, [(source.header, source.block)], "header STRING, block BINARY"
        ),
        str(output_dir),
    )
    index = collect_as_dicts(spark.read.parquet(str(output_dir / "_index/records")))
    assert len(index) == 2
    for entry in index:
        content = (output_dir / entry["file"]).read_bytes()
        header, _, remainder = gzip.decompress(content[: entry["offset"]]).partition(
            b"\r\n\r\n"
        )
        warcinfo = Record.parse(header.decode(), remainder.removesuffix(b"\r\n\r\n"))
        assert (warcinfo.fields["warc-type"], warcinfo.fields["warc-filename"]) == (
            "warcinfo",
            entry["file"],
        )
        assert (
            warcinfo.fields["warc-block-digest"] == sha1(warcinfo.block)
            and b"software: tripflow\r\n" in warcinfo.block
        )
        assert entry["record_id"].encode() in gzip.decompress(
            content[entry["offset"] :][: entry["length"]]
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_derivatives(
        create_local_dataframe(spark, [], "header STRING, block BINARY"),
        str(tmp_path / "out"),
    ).isEmpty()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        serialise_record(make_response_record(PAGE.encode()))[:-20]
    )
    with pytest.raises(Exception, match="cut.warc is not a whole WARC file"):
        read_archives(spark, str(tmp_path)).collect()


def test_salvage_converts_records_before_truncation_and_reports_corrupt_files(
    spark, tmp_path
):
    first = make_response_record(PAGE.encode())
    second = make_response_record(prose("noise", 30_000).encode(), number=2)
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "cut.warc").write_bytes(
        serialise_record(first) + serialise_record(second)[:-20]
    )
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(serialise_record(first))
        + gzip.compress(serialise_record(second))[:-500]
    )
    (crawl_dir / "whole.warc").write_bytes(
        serialise_record(make_response_record(PAGE.encode(), number=3))
    )
    output_rows = collect_as_dicts(
        convert_crawl(spark, str(crawl_dir), str(tmp_path / "out"), salvage=True)
    )
    converted_ids = sorted(
        row["refers_to"] for row in output_rows if row["record_type"] == "conversion"
    )
    assert converted_ids == ["<urn:test:1>", "<urn:test:1>", "<urn:test:3>"]
    corrupt_files = sorted(
        row["target_uri"].rpartition("/")[2]
        for row in output_rows
        if row["record_type"] == CORRUPT_RECORD_TYPE
    )
    assert corrupt_files == ["cut.warc", "cut.warc.gz"]
