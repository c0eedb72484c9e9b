"""Archives: every page comes back, copies are stored once, and damage is noticed.  All pages are made up."""

import base64
import hashlib
import io

import pytest
import zstandard

from riskloom.llm import archives


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string")


@pytest.fixture(scope="module")
def rows():
    long = "".join(f"<p>{i * 7919 % 10007} é</p>" for i in range(40000))
    many = [(100 + i, f"http://host/{i}", "<html>the same page</html>", "x") for i in range(1500)]
    return [(1, "http://a/b c\r\nX-Header: 1", "<html>é</html>", None), (2, None, None, None), (3, "http://b", "", None),
            (4, "http://c", long, None), (5, "http://d", "a\r\n\r\nb\r\n\r\n", None), (6, "http://e", "short", None),
            (7, "http://f", "short", None), (None, "http://g", "short", None), (8, "http://h", "twice", None),
            (8, "http://h", "twice", None), *many]


@pytest.mark.parametrize("least_bytes, archive_bytes", [(0, 1 << 30), (6, 10000)])
def test_pages_come_back(spark, rows, tmp_path, least_bytes, archive_bytes):
    written = archives.write_archives(_pages(spark, rows).repartition(3), str(tmp_path / "a"), least_bytes, archive_bytes)
    assert sum(r["records"] for r in written.collect()) == len(rows)
    last = {}
    for page, _, html, _ in rows:
        if page is not None and len((html or "").encode()) >= least_bytes:
            last[html or ""] = max(page, last.get(html or "", page))
    want = []
    for page, _, html, _ in rows:
        data, refers_to = (html or "").encode(), last.get(html or "")
        stored = page is None or refers_to in (None, page)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((f"urn:x-page:{'' if page is None else page}", "response" if stored else "revisit",
                     None if stored else f"urn:x-page:{refers_to}", digest, len(data), data if stored else None))
    found = archives.read_archives(written).collect()
    assert [r["problem"] for r in found if r["problem"]] == []
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
            None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_archives_begin_with_their_dictionary(spark, rows, tmp_path):
    path = archives.write_archives(_pages(spark, rows).coalesce(1), str(tmp_path / "a")).first()["path"]
    with open(path, "rb") as file:
        assert int.from_bytes(file.read(4), "little") == archives.DICTIONARY_FRAME
        file.read(int.from_bytes(file.read(4), "little"))
        with pytest.raises(zstandard.ZstdError):
            zstandard.ZstdDecompressor().decompressobj().decompress(file.read())


def test_compressed_dictionary():
    samples = [f"record {i} of a made-up page with number {i * 7919}".encode() * 5 for i in range(500)]
    known = zstandard.train_dictionary(2000, samples)
    packed = zstandard.ZstdCompressor().compress(known.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=known).compress(s) for s in samples]
    head = archives.DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    assert [d for _, d in archives.read_frames(io.BytesIO(head + b"".join(frames)))] == samples
    cut = list(archives.read_frames(io.BytesIO(head + b"".join(frames)[:-3])))
    assert [d for _, d in cut] == [*samples[:-1], None]


def test_damaged_records_are_named():
    good = archives.page_record(1, "http://a", b"text", 4, base64.b32encode(hashlib.sha1(b"text").digest()).decode(), None, "now")
    assert "problem" not in archives.parse_record(good)
    for old, new, problem in [(b"WARC/1.1", b"HTTP/1.1", "version"), (b"WARC-Date: now\r\n", b"", "warc-date"),
                              (b"\r\n\r\ntext", b"\r\n\r\ntexts", "block"), (b"\r\n\r\ntext", b"\r\n\r\ntest", "digest"),
                              (b"Length: 4", b"Length: 5", "payload"), (b"Content-Length: ", b"Content-Length: x", "block")]:
        assert problem in archives.parse_record(good.replace(old, new))["problem"]
    assert "decoded" in archives.parse_record(None)["problem"]


def test_no_pages(spark, tmp_path):
    written = archives.write_archives(_pages(spark, []), str(tmp_path / "a"))
    assert archives.read_archives(written).collect() == []
