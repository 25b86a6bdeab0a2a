"""Archives written and read back whole, whatever the byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from tradegrid.llm.queries import page_archives
from tradegrid.llm.warc import archives_in, read_archives, record_bytes, records_in_range, with_revisits, write_archives
from tradegrid.plans.storage import work_folder

PAGES = "id long, uri string, payload binary"


def test_round_trip_with_revisits(spark):
    drawn = random.Random(2)
    noise = drawn.randbytes(90_000)
    # Payloads that hold gzip magic and whole records must not be taken for records.
    trap = b"\x1f\x8b\x08" * 500 + record_bytes("urn:x:1", None, b"inner", None, "2020-01-01T00:00:00Z")
    pages = [(1, "http://a/ä b\r\nX: 1", b"x" * 999), (2, None, b"x" * 999), (3, "http://a", b"y" * 1000), (4, "http://b", b"y" * 1000), (5, "http://c", b"y" * 1000), (6, "u", None), (7, "u", b""), (8, "http://n", noise), (9, "t", trap), (10, "t", b"line\r\n\r\nline")]
    table = spark.createDataFrame([(i, u, p if p is None else bytearray(p)) for i, u, p in pages], PAGES).repartition(3)
    linked = with_revisits(table).selectExpr("concat('urn:p:', id) record_id", "uri", "payload", "'urn:p:' || refers_to refers_to")
    folder = work_folder(spark, "archives")
    files = write_archives(linked, folder)
    assert {tuple(x) for x in archives_in(spark, folder).collect()} == {tuple(x) for x in files.collect()}
    for size in (1 << 25, 5000, 777):
        found = {int(r["record_id"].split(":")[2]): r for r in read_archives(files, size).collect()}
        assert len(found) == len(pages)
        for i, _, payload in pages:
            r, revisit = found[i], i in (3, 4)
            assert r["payload_bytes"] == len(payload or b"") and r["payload_digest"] == hashlib.sha1(payload or b"").hexdigest()
            assert r["record_type"] == ("revisit" if revisit else "response") and r["refers_to"] == ("urn:p:5" if revisit else None)
            assert r["payload"] == (None if revisit else payload or b"")
        assert found[2]["target_uri"] is None and "\n" not in found[1]["target_uri"]


def test_ranges_own_each_record_once():
    records = [record_bytes(f"urn:{i}", "u", b"p" * (i * 37 % 400), None, "2020-01-01T00:00:00Z") for i in range(40)]
    data = b"junk" + b"".join(records)
    expected = [gzip.decompress(x) for x in records]
    for width in (1, 50, 1000, len(data)):
        found = [x for a in range(0, len(data), width) for x in records_in_range(io.BytesIO(data), a, min(a + width, len(data)), len(data))]
        assert found == expected


@pytest.mark.parametrize("inner_bytes", [300, 30_000])
def test_archives_inside_payloads(inner_bytes):
    drawn, date = random.Random(inner_bytes), "2020-01-01T00:00:00Z"
    inner = b"".join(record_bytes(f"urn:in:{i}", "u", drawn.randbytes(inner_bytes), None, date) for i in range(300_000 // inner_bytes))
    # Without compression the inner records lie in the file as they are.
    records = [gzip.compress(gzip.decompress(record_bytes(f"urn:{i}", "u", x, None, date)), 0) for i, x in enumerate([b"a", inner, b"b" * 5000, inner, inner[:70_000], b"c"])]
    data, expected = b"".join(records), [gzip.decompress(x) for x in records]
    assert data.count(inner[:200]) == 3
    for width in (5_000, 64_001, 200_000, len(data)):
        found = [x for a in range(0, len(data), width) for x in records_in_range(io.BytesIO(data), a, min(a + width, len(data)), len(data))]
        assert found == expected


@pytest.mark.parametrize("width", [3_000, 90_000, 1 << 20])
def test_damage_anywhere_is_an_error(width):
    drawn = random.Random(4)
    records = [record_bytes(f"urn:{i}", "u", drawn.randbytes(2_000), None, "2020-01-01T00:00:00Z") for i in range(100)]
    for broken in (0, 1, 41, 98, 99):
        data = bytearray(b"".join(records))
        place = sum(map(len, records[:broken])) + 1_000
        data[place : place + 4] = bytes(x ^ 255 for x in data[place : place + 4])
        with pytest.raises(ValueError):
            for a in range(0, len(data), width):
                for _ in records_in_range(io.BytesIO(data), a, min(a + width, len(data)), len(data)):
                    pass


def test_repeated_pages_and_null_ids(spark):
    rows = [(1, "u", b"x" * 1000)] * 3 + [(2, "u", b"x" * 1000)] * 2 + [(None, "u", b"x" * 1000), (None, None, b"z" * 1000), (None, None, b"z" * 1000), (1, "v", b"y" * 1000), (None, "s", b"s"), (None, "s", None)]
    table = spark.createDataFrame([(i, u, p if p is None else bytearray(p)) for i, u, p in rows], PAGES)
    found = [(r["id"], r["uri"], r["payload"] and bytes(r["payload"]), r["refers_to"]) for r in with_revisits(table).collect()]
    want = [(i, u, p, 2 if p == b"x" * 1000 and i != 2 else None) for i, u, p in rows]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_page_archives_of_odd_pages(spark):
    text = "é" * 600
    pages = [(1, "u", text), (1, "u", text), (7, None, text), (None, "n", text), (None, "n", None), (3, "u", ""), (4, "u", "short"), (5, "u", "short")]
    folder = work_folder(spark, "pages")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = [tuple(r)[:5] for r in page_archives(spark, folder).collect()]
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = html == text and i != 7
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None))
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_damage_is_an_error_and_no_rows():
    data = record_bytes("urn:1", "u", bytes(range(256)) * 40, None, "2020-01-01T00:00:00Z")[:-20]
    with pytest.raises(ValueError):
        list(records_in_range(io.BytesIO(data), 0, len(data), len(data)))


def test_no_rows(spark):
    files = write_archives(spark.createDataFrame([], "record_id string, uri string, payload binary, refers_to string"), work_folder(spark, "archives"))
    assert read_archives(files).count() == 0
