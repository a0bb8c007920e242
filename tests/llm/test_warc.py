"""Archives read back as they were written; damaged ones are noticed."""

import base64
import gzip
import hashlib
import io
from collections import defaultdict

import pytest

from tidemark.llm import warc
from tidemark.llm.warc import WarcSource, archived_pages, page_records, read_archive, record_bytes


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def made_up_pages():
    pages = [(i, f"https://example.org/{i % 7}", f"<p>page {i % 9} é</p>" * (i % 5 + 1)) for i in range(120)]
    pages += [(i, None, None if i % 2 else "") for i in range(200, 260)]
    return pages + [(300, "http://example.org/a b\r\nWARC-Type: x", "x" * 3_000_000), (301, "", "WARC/1.1\r\n\r\nnot a record\r\n\r\n"), (5, "u", "<p>again</p>"), (5, "u", "<p>again</p>")]


def expected(pages, least=0):
    first = defaultdict(list)
    for page, _, text in pages:
        first[text or ""].append(page)
    out = []
    for page, _, text in pages:
        low = min(first[text or ""])
        revisit = page != low and len((text or "").encode()) >= least
        out.append((page, len((text or "").encode()), sha1(text), "revisit" if revisit else "response", low if revisit else None, True))
    return sorted(out, key=str)


def test_pages_come_back_from_archives(spark, tmp_path):
    pages = made_up_pages()
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, payload_digest int").repartition(6)
    frame.write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str) == expected(pages)


def test_payloads_addresses_and_hidden_files(spark, tmp_path):
    spark.dataSource.register(WarcSource)
    pages = [p for p in made_up_pages() if p[0] != 5] + [(None, "v", "<p>no id</p>"), (None, "v", "<p>no id</p>")]
    records = page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"), least_bytes=30)
    folder = str(tmp_path / "archives")
    records.write.format("warc").mode("append").save(folder)
    (tmp_path / "archives" / "_left-over.warc.gz").write_bytes(b"half a file of a lost task")
    back = spark.read.format("warc").load(f"file://{folder}").collect()
    assert len(back) == len(pages) and all(r.digest_ok for r in back)
    by_id = {r.record_id: r for r in back}
    for page, url, text in pages[:-2]:
        r = by_id[f"urn:page:{page}"]
        kept = by_id[r.refers_to] if r.refers_to else r
        assert bytes(kept.payload).decode() == (text or "") and (r.payload is None) == (r.record_type == "revisit")
        assert r.target_uri == (None if url is None else url.replace(" ", "%20").replace("\r\n", "%0D%0A"))
    assert sum(r.payload == b"<p>no id</p>" for r in back) == 2
    assert spark.read.format("warc").load(folder).where("record_type = 'revisit'").count() == sum(r.record_type == "revisit" for r in back)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0


def one_record(text="<p>hello</p>"):
    row = dict.fromkeys(warc.COLUMNS) | {"record_type": "response", "record_id": "urn:page:1", "payload": text.encode()}
    return record_bytes(row)


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_any_size_of_pieces(monkeypatch, piece):
    monkeypatch.setattr(warc, "PIECE", piece)
    texts = ["", "a", "b" * 500, "\r\n\r\n"]
    rows = list(read_archive(io.BytesIO(b"".join(gzip.compress(one_record(t)) for t in texts))))
    assert [r["payload"].decode() for r in rows] == texts and all(r["digest_ok"] for r in rows)


def test_damage_is_noticed():
    whole = one_record()
    read = lambda data: list(read_archive(io.BytesIO(data)))
    # Deliberately corrupted for the test.
    assert read(gzip.compress(whole.replace(b"hello", b"hullo")))[0]["digest_ok"] is False
    good = gzip.compress(whole)
    for bad in (good[:-20], gzip.compress(whole[:-9]), gzip.compress(whole + b"more"), gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"), b"not gzip", gzip.compress(whole.replace(b"Content-Length", b"Length"))):
        with pytest.raises(ValueError, match="record 2"):
            read(good + bad)
