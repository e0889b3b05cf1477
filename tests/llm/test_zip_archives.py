import hashlib
import random
import zipfile

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from normsmith.llm import zip_archives
from normsmith.llm.queries import archived_pages
from normsmith.llm.zip_archives import read_archives, stored_members, write_archives

SCHEMA = "page_id long, url string, html string, payload string, key string"


def expected(pages):
    groups = {}
    for i, html in pages:
        if i is not None and len((html or "").encode()) >= 1000:
            groups[html] = max(i, groups.get(html, i))
    out = []
    for i, html in pages:
        data = (html or "").encode()
        first = groups.get(html, i)
        out.append((i, len(data), hashlib.sha1(data).hexdigest(),
                    *(("response", None) if first == i else ("revisit", first))))
    return sorted(out, key=str)


def number(name):
    return name and (int(name.removeprefix("urn:page:")) if name != "urn:page:" else None)


def test_round_trip(spark, scratch_dir):
    rng = random.Random(1)
    long = ["<p>" + "".join(rng.choices("abc é\r\n", k=n)) for n in (999, 1000, 5000, 400_000)]
    pages = [(k, f"http://x/{k}", long[k % 4]) for k in range(30)]
    pages += [(100, None, None), (101, "http://x/a b\r\nWARC-Type: y", ""), (102, "http://é", "short"),
              (103, "u", "short"), (28, "http://x/28", long[0]), (None, "n", long[2]), (None, None, "alone" * 900),
              (104, "u", "\r\n\r\n" * 300)]
    frame = spark.createDataFrame([(*p, "x", "x") for p in pages], SCHEMA)
    archives = write_archives(frame, f"{scratch_dir}/made")
    records = read_archives(spark, archives).collect()
    assert archives.groupBy().sum("records").first()[0] == len(records) == len(pages)
    assert sorted(((number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to))
                   for r in records), key=str) == expected([(i, html) for i, _, html in pages])
    html = {i: h for i, _, h in pages}
    assert all(r.payload == (html[number(r.record_id)] or "").encode() for r in records
               if r.record_type == "response")
    assert {r.url for r in records} >= {None, "http://é", "http://x/a%20b%0D%0AWARC-Type:%20y"}


def test_no_pages(spark, scratch_dir):
    archives = write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert archives.count() == 0 and read_archives(spark, archives).count() == 0


def test_many_archives_of_one_task(monkeypatch, scratch_dir):
    monkeypatch.setattr(zip_archives, "ARCHIVE_RECORDS", 3)
    rows = [{"record_id": f"urn:page:{k}", "url": None, "refers_to": None, "payload": b"%d" % k, "payload_bytes": 1,
             "payload_digest": hashlib.sha1(b"%d" % k).hexdigest()} for k in range(8)]
    written = list(zip_archives._write(scratch_dir)(iter([pa.RecordBatch.from_pylist(rows)])))
    assert [batch["records"][0].as_py() for batch in written] == [3, 3, 2]
    monkeypatch.setattr(zip_archives, "READ_BYTES", 300)  # a record or two at a time
    places = list(zip_archives._locate(iter(written)))
    assert len(places) > 3
    read = [r for batch in zip_archives._read(True)(iter(places)) for r in batch.to_pylist()]
    assert [r["payload"] for r in read] == [r["payload"] for r in rows]


@pytest.mark.parametrize("far", [False, True])
def test_directory_of_other_writers(monkeypatch, scratch_dir, far):
    if far:  # makes the writer use ZIP64 fields for everything
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch_dir}/a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("first é", b"0123456789")
        archive.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        archive.writestr("last", b"abcdefgh")
        archive.comment = b"a comment"
    with LocalFileSystem().open_input_file(path) as file:
        members = stored_members(file)
        assert {name: zip_archives._range(file, *place) for name, place in members.items()} == {
            "first é": b"0123456789", "last": b"abcdefgh"}


def test_damaged_archives(scratch_dir):
    path = f"{scratch_dir}/bad"
    for data in (b"", b"no archive" * 20, b"PK\x05\x06" + b"\0" * 8 + b"\xff\0\0\0" * 2 + b"\0\0"):
        with open(path, "wb") as file:
            file.write(data)
        with pytest.raises(ValueError):
            list(zip_archives._locate(iter([pa.RecordBatch.from_pydict({"path": [path]})])))


def test_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        assert sorted(map(tuple, archived_pages(spark, folder).collect()), key=str) == expected(pages)
