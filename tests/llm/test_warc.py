"""Tests for valid and corrupt WARC records. All pages and corruption are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import PythonException

from platetrace.llm.http_bodies import decode_body
from platetrace.llm.warc import extract_archived_pages, read_warc, write_warc
from platetrace.llm.warc_records import pack_record, read_records
from tests.comparison import collect_sorted
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = pack_record({"WARC-Type": "resource"}, b"sound")


def read(archive, max_bytes=1 << 20):
    return list(read_records(io.BytesIO(archive), max_bytes))


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_framing_follows_content_length_across_reads():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        Random(0).randbytes(300_000),
        VALID_RECORD,
    ]
    members = [pack_record({"WARC-Type": "resource"}, block) for block in blocks]

    records = read(b"".join(members))

    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:i])) for i in range(4)
    ]


def test_verifies_payload_digest_of_third_party_record():
    block = b"HTTP/1.0 200 OK\r\nContent-Type: text/plain\r\n\r\nhello"
    warc_headers = (
        "WARC/1.0\r\nwarc-type: response\r\n"
        "CONTENT-TYPE: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hello').hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    content = warc_headers.encode() + block + b"\r\n\r\n"

    valid, corrupt = read(
        gzip.compress(content) + gzip.compress(content.replace(b"hel", b"jel"))
    )

    assert (valid.payload, valid.error) == (b"hello", None)
    assert (corrupt.payload, corrupt.error) == (
        None,
        "the payload does not match its digest",
    )


@pytest.mark.parametrize(
    "member, complaint",
    [
        (mutate_record(b"sound", b"found"), "block does not match"),
        (mutate_record(b"Length: 5", b"Length: 4"), "Content-Length"),
        (mutate_record(b"Length: 5", b"Length: x"), "Content-Length"),
        (mutate_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD[:-6] + b"\xff" * 6, "gzip"),
        (VALID_RECORD[:40], "gzip"),
        (b"junk", "gzip"),
        (pack_record({}, bytes(2 << 20)), "larger"),
    ],
    ids=range(8),
)
def test_reader_recovers_after_corrupt_record(member, complaint):
    before, corrupt, after = read(VALID_RECORD + member + VALID_RECORD)

    assert complaint in corrupt.error and corrupt.payload is None
    assert before.payload == after.payload == b"sound"


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])

    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), strict=False)
    assert collect_sorted(permissive_df.selectExpr("offset", "error IS NULL")) == [
        (0, True),
        (len(VALID_RECORD), False),
    ]


def test_archives_roll_over_and_revisits_reference_original_response(spark, tmp_path):
    output_dir = tmp_path / "a b"
    html = corpora.random_text(200, seed=1)
    rows = [(i, f"http://example.org/{i}", html) for i in range(6)] + [
        (None, "a\r\nb", html)
    ]
    pages_df = corpora.with_colliding_columns(spark.createDataFrame(rows, PAGES_SCHEMA))

    archives_df = write_warc(
        pages_df, str(output_dir), datetime(2024, 3, 1, tzinfo=UTC), archive_bytes=1
    )

    records = {row.page_id: row for row in read_warc(spark, str(output_dir)).collect()}
    assert [row.n_records for row in archives_df.collect()] == [1] * 7
    assert records[5].payload == records[None].payload == html.encode()
    assert (records[None].url, records[5].date) == ("a%0D%0Ab", "2024-03-01T00:00:00Z")
    revisits = {(records[i].refers_to_record, records[i].payload) for i in range(5)}
    assert revisits == {(records[5].record_id, None)}
    for path in output_dir.glob("files/*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def encode_chunked(body):
    chunks = [body[:3], body[3:], b""]
    return b"".join(
        b"%x;name=value\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks
    )


@pytest.mark.parametrize(
    "body, codings, content_type, text",
    [
        (b"", None, None, ""),
        (b"caf\xc3\xa9 \xff", "identity", "text/html", "café \ufffd"),
        (encode_chunked(b"0\r\n\r\nrest"), "Chunked", None, "0\r\n\r\nrest"),
        (b"already joined", "chunked", None, "already joined"),
        (encode_chunked(gzip.compress(b"both")), "gzip, chunked", None, "both"),
        (zlib.compress(b"wrapped"), "deflate", None, "wrapped"),
        (zlib.compress(b"bare", wbits=-15), "deflate", None, "bare"),
        (b"\x80\xe9", None, 'text/html; Charset="ISO-8859-1"', "€é"),
        (
            "<meta charset=gbk>中".encode("gbk"),
            None,
            "a; charset=hex",
            "<meta charset=gbk>中",
        ),
        ("é".encode("utf-16"), None, "text/html; charset=utf-8", "é"),
        (b"+2AA-", None, "text/html; charset=utf-7", "+2AA-"),
        (encode_chunked(b"cut off")[:-20], "chunked", None, None),
        (gzip.compress(b"cut off")[:-4], "gzip", None, None),
        (gzip.compress(b"x" * 100), "gzip", None, "x" * 100),
        (gzip.compress(b"x" * 101), "gzip", None, None),
        (b"anything", "br", None, None),
    ],
    ids=range(16),
)
def test_decodes_http_body_to_text(body, codings, content_type, text):
    assert decode_body(body, codings, content_type, max_bytes=100) == text


def test_warc_round_trip_preserves_all_pages(spark, odd_corpus, tmp_path):
    rows = corpora.read(odd_corpus, "pages")
    rows += [
        (10**6 + i % 50, "http://example.org/", corpora.random_text(300, 3))
        for i in range(90)
    ]
    write_warc(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path / "crawl"))

    pages_df = extract_archived_pages(read_warc(spark, str(tmp_path / "crawl")))

    expected = sorted((page_id, html or "") for page_id, _, html in rows)
    assert collect_sorted(pages_df.select("page_id", "html")) == expected


def test_decodes_third_party_pages_and_resolves_revisits(spark, tmp_path):
    body = encode_chunked(gzip.compress(b"caf\xe9"))
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin1\r\n"
        b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    )

    def make_record(record_type, url, block, payload=body):
        warc_headers = {
            "WARC-Type": record_type,
            "WARC-Target-URI": url,
            "Content-Type": "application/http",
        }
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        return pack_record(warc_headers | {"WARC-Payload-Digest": digest}, block)

    (tmp_path / "a.warc.gz").write_bytes(
        VALID_RECORD + make_record("response", "first", http_headers + body)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        make_record("revisit", "again", http_headers)
        + make_record("revisit", "orphan", http_headers, b"lost")
        + make_record("response", "damaged", http_headers + b"other")
    )

    pages_df = extract_archived_pages(read_warc(spark, str(tmp_path), strict=False))

    expected = {"first": "café", "again": "café", "orphan": None, "damaged": None}
    assert collect_sorted(pages_df.select("url", "html")) == sorted(expected.items())
