"""Tests for WARC processing. All captures are synthetic, and some are intentionally corrupted."""

import base64
import cProfile
import gzip
import hashlib
import json
import pstats
import time
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leafmill.llm import warc, web_pages
from leafmill.llm.derivatives import build_derivatives, derive_records
from leafmill.llm.warc import Record
from leafmill.llm.web_pages import parse_html, parse_response
from leafmill.sources.locations import Location
from tests.llm.corpus import generate_prose, table

RECORDS_SCHEMA = "headers map<string,string>, block binary"
PAGE = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>Caf&eacute;</title>'
    '<script>var end = "</p>";</script></head><body><!-- <p>hidden --><p>One <b>bold</b>\n word, 1 < 2.'
    "<P>Two<br><a title='a > b' HREF=/next?x=1&amp;y=2>three</a>"
)


def make_response_record(record_id: int, payload: bytes, *http_headers: str) -> Record:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-02-03T04:05:06Z",
        "WARC-Target-URI": f"https://example.org/{record_id}",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
    }
    return Record(headers, block)


def test_parse_html_extracts_text_title_meta_tags_and_links():
    links = [{"tag": "a", "url": "/next?x=1&y=2"}]
    assert parse_html(PAGE) == (
        "Café\nOne bold word, 1 < 2.\nTwo\nthree",
        "Café",
        {"author": "A & B"},
        links,
    )


def test_parse_html_collapses_whitespace_and_breaks_lines_only_at_block_tags():
    page = "a\n<b><i>b</i></b>&#10;c\u3000\xa0\td</b></p><title> T\n</title><ul><li> </li><LI>e&amp;<b>lt;   f"
    assert parse_html(page)[:2] == ("a b c d\nT\ne&lt; f", "T")


def test_parse_html_makes_few_calls_per_line_with_nested_tags():
    lines = [f"line {i}" for i in range(500)]
    page = "".join(f"<li><p><b>{line}</b></p></li>" for line in lines)
    with cProfile.Profile() as profile:
        text = parse_html(page).text
    assert text == "\n".join(lines) and pstats.Stats(profile).total_calls < 8 * len(
        lines
    )


def test_digests_and_record_ids_match_stdlib():
    for name in map(str, range(200)):
        expected_digest = (
            "sha1:" + base64.b32encode(hashlib.sha1(name.encode()).digest()).decode()
        )
        assert warc.digest(name.encode()) == expected_digest
        assert (
            warc.digest_matches(expected_digest.swapcase(), name.encode())
            and warc.digest_matches(expected_digest, b"") is False
        )
        assert (
            warc.record_id("é", name)
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'é {name}').urn}>"
        )


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "<script>", '<a href="', "<a b= ", "<", "&#"]
)
def test_parses_unclosed_markup_in_linear_time(unclosed):
    start_time = time.process_time()
    parse_html(unclosed * 200_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        ("Grüße".encode("latin-1"), ["content-type: text/plain; charset=ISO-8859-1"]),
        ("\ufeffGrüße".encode(), ["Content-Type: text/plain; charset=no-such-set"]),
        (gzip.compress("Grüße".encode()), ["Content-Encoding: gzip"]),
        (
            b"3;x=y\r\nGr\xc3\r\n4\r\n\xbc\xc3\x9fe\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
        ),
        ("Grüße".encode(), ["Transfer-Encoding: chunked"]),
    ],
)
def test_payloads_are_decoded(payload, fields):
    assert (
        parse_response(make_response_record(1, payload, *fields).block).text()
        == "Grüße"
    )


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        parse_response(
            make_response_record(
                1, gzip.compress(bytes(10**6)), "Content-Encoding: gzip"
            ).block
        ).text()


def test_warc_round_trips_with_one_gzip_member_per_record(spark, out):
    records = [
        make_response_record(i, generate_prose(i, 10**i).encode()) for i in range(6)
    ]
    records.append(make_response_record(6, b"\r\n\r\nWARC/1.1\r\n\x00\xff"))
    manifest = warc.write_warc(
        table(spark, records, RECORDS_SCHEMA), out / "a b%20"
    ).collect()
    assert sum(file.n_records for file in manifest) == len(records)

    actual = (
        warc.read_warc(out)
        .filter(F.col("position") > 0)
        .orderBy(F.col("headers")["WARC-Record-ID"])
        .collect()
    )
    expected = [
        (headers | {"Content-Length": str(len(block))}, block)
        for headers, block in records
    ]
    assert [row[:2] for row in actual] == expected
    member = zlib.decompressobj(31).decompress(
        (Path(out.path) / "a b%20" / manifest[0].file).read_bytes()
    )
    assert (
        member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and member.count(b"WARC/1.1") == 1
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, records, RECORDS_SCHEMA), out / "a b%20")


def test_reads_intact_records_from_truncated_file(tmp_path):
    members = [
        gzip.compress(make_response_record(i, b"text" * 20_000 * i).to_bytes())
        for i in range(2)
    ]
    archive_bytes = b"".join(members)
    file = tmp_path / "cut.warc.gz"
    for size in range(len(members[0]), len(archive_bytes) + 1):
        file.write_bytes(archive_bytes[:size])
        first, *rest = warc._read_warc_file(str(file))
        assert first[0]["WARC-Record-ID"] == "<urn:test:0>"
        assert any(row[-1] for row in rest) == (
            len(members[0]) < size < len(archive_bytes)
        )


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(
    spark, out, tmp_path
):
    page = make_response_record(1, PAGE.encode(), "Content-Type: text/html")
    image = make_response_record(2, b"\x89PNG", "Content-Type: image/png")
    request = b"WARC/1.0\nwarc-type: request\nX-Note: folded\n line\ncontent-length: 3\n\nGET\n\n"
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "plain.warc").write_bytes(request + page.to_bytes())
    truncated = gzip.compress(
        make_response_record(3, generate_prose(0, 900).encode()).to_bytes()
    )[:-200]
    (tmp_path / "crawl" / "cut.warc.gz").write_bytes(
        gzip.compress(image.to_bytes()) + truncated
    )

    build_derivatives(Location(spark, str(tmp_path / "crawl")), out)
    rows = warc.read_warc(out).filter(F.col("position") > 0).collect()
    derivatives = {
        (
            row.headers["WARC-Target-URI"].rpartition("/")[2],
            row.file.split(".")[-2],
        ): row
        for row in rows
    }
    assert sorted(derivatives) == [
        ("1", "wat"),
        ("1", "wet"),
        ("2", "wat"),
        ("cut.warc.gz", "wat"),
    ]

    metadata = derivatives["1", "wat"]
    conversion = derivatives["1", "wet"]
    assert conversion.block.decode() == parse_html(PAGE).text
    assert (
        metadata.headers["WARC-Concurrent-To"] == conversion.headers["WARC-Record-ID"]
    )
    assert conversion.headers["WARC-Record-ID"] != metadata.headers["WARC-Record-ID"]
    for derived in (metadata, conversion):
        assert derived.headers["WARC-Refers-To"] == "<urn:test:1>"
        assert derived.headers["WARC-Date"] == page.headers["WARC-Date"]
        assert (
            derived.headers["WARC-Source-Block-Digest"]
            == page.headers["WARC-Block-Digest"]
        )
        assert (
            derived.headers["WARC-Source-Payload-Digest"]
            == page.headers["WARC-Payload-Digest"]
        )
        assert derived.headers["WARC-Block-Digest"] == warc.digest(derived.block)
    wat_payload = json.loads(metadata.block)
    assert (
        wat_payload["source_headers"].items() >= page.headers.items()
        and wat_payload["html"]["title"] == "Café"
    )
    assert (
        wat_payload["block_digest_holds"]
        and wat_payload["payload_digest_holds"]
        and wat_payload["http"]["status"] == 200
    )


def test_derive_records_handles_edge_cases(spark):
    empty = make_response_record(1, b"")
    tampered = make_response_record(2, b"original", "Content-Type: text/plain")
    rows = [
        empty,
        empty,
        (tampered.headers, tampered.block + b"!"),
        ({"WARC-Type": "response", "WARC-Date": None}, None),
        make_response_record(4, b"?", "Content-Encoding: br"),
        (None, None),
    ]
    derived = derive_records(
        table(spark, rows, RECORDS_SCHEMA).withColumn("problem", F.lit(1))
    ).collect()
    conversions = [row for row in derived if row.headers["WARC-Type"] == "conversion"]
    assert sorted(row.block for row in conversions) == [b"", b"", b"original!"]
    assert len({row.headers["WARC-Record-ID"] for row in conversions}) == 2

    wat_payloads = {
        row.headers["WARC-Refers-To"]: json.loads(row.block)
        for row in derived
        if row not in conversions
    }
    assert (
        "problem" not in wat_payloads.pop("<urn:test:1>")
        and wat_payloads.pop("<urn:test:2>")["payload_digest_holds"] is False
    )
    assert "br is not supported" in wat_payloads.pop("<urn:test:4>")["problem"]
    assert [payload["problem"] for payload in wat_payloads.values()] == [
        "The block is not an HTTP response."
    ]


def test_empty_archive_produces_no_derivatives(spark, out):
    warc.write_warc(table(spark, [], RECORDS_SCHEMA), out / "crawl")
    assert (
        build_derivatives(out / "crawl", out / "derived").isEmpty()
        and warc.read_warc(out / "derived").isEmpty()
    )
