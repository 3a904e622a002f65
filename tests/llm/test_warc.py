"""Test the WARC writer with exact round trips. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tickwright.llm.warc import MANIFEST_FILENAME, WarcWriter, read_archive
from tickwright.llm.warc_records import member, read_records

PAGES_SCHEMA = "page_id long, url string, html string"
WRITER = WarcWriter(file_bytes=4000, min_shards=4)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(generate_text(rng, 60) for _ in range(50)),
    ]
    texts += texts[10:13] * 5
    rows = [
        (i, f"http://example.com/{rng.random()}", text) for i, text in enumerate(texts)
    ]
    return [
        *rows,
        (200, None, "no address"),
        (201, "http://é/a b\r\nX: y", "b"),
        (None, "u", "b"),
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    WRITER.write(spark.createDataFrame(pages, PAGES_SCHEMA), str(archive_dir))
    return archive_dir


def read_files(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_round_trip_preserves_all_pages(spark, pages, archive):
    results = collect_by_id(read_archive(spark, str(archive)), "page_id")
    assert len(results) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = results[page_id]
        canonical_id = max(
            i
            for i, _, other_html in pages
            if i is not None and (other_html or "") == (html or "")
        )
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        assert (row.record_type, row.refers_to) == expected
    assert (results[200].url, results[201].url) == (
        "about:blank",
        "http://%C3%A9/a%20b%0D%0AX:%20y",
    )


def test_files_are_sorted_rotated_and_listed_in_manifest(archive):
    files = read_files(archive)
    entries = [json.loads(line) for line in files.pop(MANIFEST_FILENAME).splitlines()]
    assert [entry["file"] for entry in entries] == sorted(files)
    assert {"pages-00000-00000.warc.gz", "pages-00000-00001.warc.gz"} < set(files)
    urls = []
    for entry in entries:
        data = files[entry["file"]]
        assert (entry["bytes"], entry["sha256"]) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= WRITER.file_bytes or entry["records"] == 1
        warcinfo, *page_records = read_records(io.BytesIO(data))
        assert warcinfo.fields["warc-filename"] == entry["file"]
        urls += [record.fields["warc-target-uri"] for record in page_records]
    regular_urls = [url for url in urls if "example.com" in url]
    assert regular_urls == sorted(regular_urls)


def test_urls_with_long_common_prefix_are_sorted_and_range_partitioned(spark, tmp_path):
    prefix = "http://example.com/" + "a" * 3000
    urls = [
        f"{prefix}/{i:03d}{suffix}" for i in range(60) for suffix in ("", "\0", "/b")
    ]
    pages_df = spark.createDataFrame(
        [(i, url, f"page {i}") for i, url in enumerate(urls)], PAGES_SCHEMA
    )
    entries = (
        WarcWriter(min_shards=4).write(pages_df, str(tmp_path)).sort("file").collect()
    )
    written_ids = []
    for entry in entries:
        _, *page_records = read_records(
            io.BytesIO((tmp_path / entry.file).read_bytes())
        )
        written_ids += [int(record.fields["warc-page-id"]) for record in page_records]
    assert written_ids == list(range(len(urls)))
    assert max(entry.records for entry in entries) < len(urls) / 2


def test_output_is_byte_identical_for_reordered_and_duplicated_input(
    spark, pages, archive, tmp_path
):
    reordered_df = spark.createDataFrame(
        pages[::-1] + pages[5:30], PAGES_SCHEMA
    ).repartition(5)
    WRITER.write(
        reordered_df.selectExpr("*", "1 AS payload", "2 AS identity"), str(tmp_path)
    )
    assert read_files(tmp_path) == read_files(archive)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")], PAGES_SCHEMA
    )
    WarcWriter(min_revisit_bytes=2).write(pages_df, str(tmp_path))
    results = collect_by_id(read_archive(spark, str(tmp_path)), "page_id")
    assert [results[i].refers_to for i in (1, 2, 3, 4)] == [None, None, 4, None]


def test_archive_ignores_files_not_in_manifest_and_rejects_overwrite(
    spark, archive, tmp_path
):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"left by a failed run")
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert WRITER.write(empty_df, str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        WRITER.write(empty_df, str(archive))


def test_corrupt_record_raises():
    # Deliberately corrupted: one byte of the block differs.
    valid_record = gzip.decompress(member({"WARC-Type": "resource"}, b"block"))
    corrupt_record = valid_record.replace(b"block", b"black")
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(gzip.compress(corrupt_record))))
