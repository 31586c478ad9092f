"""Archives by round trip. All pages are made up."""
import gzip
import struct

import pytest
from pyarrow.fs import FileSelector

from backcast.llm import warc
from backcast.llm.storage import open_store, shared_folder

HTML = ["<p>a</p>", "", None, "<p>a</p>", "é" * 40_000, "x\r\n\r\ny\r\n\r\n", "<p>a</p>"]


@pytest.fixture
def archive(spark):
    rows = [(i, f"http://example.com/{i} ?q=é", html, "extra") for i, html in enumerate(HTML)] + [(None, None, "<p>a</p>", None)]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"))
    path = shared_folder(spark, "test-warc")
    warc.write_archive(pages.selectExpr("'urn:page:' || page_id AS record_id", "url AS target_uri", "payload", "'urn:page:' || refers_to AS refers_to"), path)
    return path


def test_pages_come_back_and_equal_ones_are_stored_once(spark, archive):
    rows = {r.record_id: r for r in warc.read_archive(spark, archive).collect()}
    assert len(rows) == len(HTML) + 1
    first = {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: None, 6: 0}
    for i, html in enumerate(HTML):
        row, payload = rows[f"urn:page:{i}"], (html or "").encode()
        assert row.refers_to == (None if first[i] is None else f"urn:page:{first[i]}")
        assert row.record_type == ("response" if first[i] is None else "revisit")
        assert bytes(row.payload) == (payload if first[i] is None else b"")
        assert row.payload_bytes == len(payload) and row.payload_digest == warc.digest_of(payload)
        assert row.target_uri == f"http://example.com/{i}%20?q=%C3%A9"


def test_short_payloads_are_stored_each_time(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in warc.with_revisits(pages, 3).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_predicates_reach_the_reader(spark, archive):
    heads = warc.read_archive(spark, archive, "record_id string, record_type string, target_uri string")
    picked = heads.where("record_type = 'response' AND target_uri LIKE 'http://example.com/4%'")
    assert [r.record_id for r in picked.collect()] == ["urn:page:4"]
    assert "Filter (" not in picked._jdf.queryExecution().executedPlan().toString()


def test_unwanted_payloads_are_not_decoded(spark, archive):
    store, folder = open_store(archive)
    for info in store.get_file_info(FileSelector(folder)):
        with store.open_input_file(info.path) as file:
            data = bytearray(file.read())
        for at in range(len(data)):
            if data[at:at + 4] == b"\x1f\x8b\x08\x04":
                _, _, size, plain = struct.unpack_from(warc.LENGTHS, data, at + 12)
                data[at + size - 8] ^= 255 if plain > warc.HEAD_BYTES else 0  # damage the checksum of a long member
        with store.open_output_stream(info.path, compression=None) as out:
            out.write(bytes(data))
    big = warc.read_archive(spark, archive, "record_id string, target_uri string").where("record_id = 'urn:page:4'")
    assert big.count() == 1
    with pytest.raises(Exception, match="(?i)error"):
        warc.read_archive(spark, archive).collect()


def test_archives_of_other_tools_are_read(spark, tmp_path):
    record = lambda i, refers=None: warc.record_bytes(f"urn:x:{i}", None, b"body" * i, refers, "2024-01-01T00:00:00Z")
    (tmp_path / "a.warc").write_bytes(record(1) + record(2000) + record(3))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record(4)) + gzip.compress(record(5000)) + gzip.compress(record(6, "urn:x:4")))
    rows = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert {k: len(r.payload) for k, r in rows.items()} == {"urn:x:1": 4, "urn:x:2000": 8000, "urn:x:3": 12, "urn:x:4": 16, "urn:x:5000": 20000, "urn:x:6": 0}
    assert warc.read_archive(spark, str(tmp_path), "record_id string").where("record_id = 'urn:x:3'").count() == 1


def test_an_empty_table_gives_no_records(spark):
    path = shared_folder(spark, "test-warc")
    pages = warc.with_revisits(spark.createDataFrame([], "page_id long, url string, html string"))
    warc.write_archive(pages.selectExpr("string(page_id) AS record_id", "url AS target_uri", "payload", "string(refers_to) AS refers_to"), path)
    assert warc.read_archive(spark, path).count() == 0
