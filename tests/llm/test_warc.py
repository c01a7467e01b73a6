import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scoreflow.llm import capture_index
from scoreflow.llm.capture_index import loser_tree_merge, merge_runs, url_key
from scoreflow.llm.warc import read_capture_runs, read_payloads, write_archives
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=20))
def test_loser_tree_merge_is_stable(runs):
    # Alternate int and float runs so that equal values can be traced to their source run.
    runs = [list(map(float if i % 2 else int, run)) for i, run in enumerate(runs)]
    assert repr(list(loser_tree_merge(runs))) == repr(sorted(sum(runs, [])))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com:443/a/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://me@blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_archive_round_trip_preserves_pages(spark, prose, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    payloads = [None, "", "x" * 99, "é" * 50, fake_boundary, prose.text(400_000)]
    urls = [None, "", "http://a.example/x y\r\nPage-ID: 0", "https://b.example/ü"]
    rows = [(17 - i, urls[i % 4], html) for i, html in enumerate(payloads * 3)]
    rows += [rows[-1], (None, urls[3], fake_boundary)]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    folder = tmp_path / "my archives"
    archives = write_archives(pages, f"file://{folder}", max_archive_bytes=2_000)
    index = merge_runs(read_capture_runs(archives))

    def expected_record(page_id, html):
        payload = (html or "").encode()
        first_id = min(
            i for i, _, other_html in rows if other_html == html and i is not None
        )
        revisit = (
            ("revisit", first_id)
            if len(payload) >= 100 and (page_id or 0) > first_id
            else None
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *(revisit or ("response", None)),
        )

    actual = index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(actual.collect()) == Counter(
        expected_record(i, html) for i, _, html in rows
    )
    decoded = Counter(
        (row.page_id, row.payload.decode()) for row in read_payloads(index).collect()
    )
    assert decoded == Counter((page_id, html or "") for page_id, _, html in rows)

    files = sorted(folder.iterdir())
    assert len(files) == archives.count() > 1
    warc_bytes = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.count(fake_boundary.encode()) == 2
    )
    write_archives(pages, str(folder), max_archive_bytes=2_000)
    assert sorted(folder.iterdir()) == files


def test_captures_stay_ordered_when_one_url_spans_many_range_partitions(
    spark, prose, tmp_path
):
    urls = [f"http://site{i % 40 if i % 2 else 20}.example/" for i in range(900)]
    timestamps = prose.sample(range(10**9), 900)
    rows = [
        (timestamp, url, f"page {timestamp % 7}")
        for timestamp, url in zip(timestamps, urls)
    ]
    archives = write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path),
        captured_at=F.timestamp_seconds("page_id"),
        max_archive_bytes=30_000,
    )
    index = merge_runs(read_capture_runs(archives, run_captures=25), range_captures=60)

    capture_counts, expected = Counter(), []
    for rank, (key, timestamp) in enumerate(
        sorted(zip(map(url_key, urls), timestamps))
    ):
        expected.append((rank, key, capture_counts[key], timestamp))
        capture_counts[key] += 1
    actual = index.select(
        "rank", "url_key", "capture_number", F.unix_seconds("captured_at")
    )
    assert sorted(actual.collect()) == expected


def test_many_duplicate_captures_are_merged_across_partitions(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    range_starts = capture_index._range_starts

    def range_starts_spy(merged_df):
        partition_sizes.extend(
            count for _, count in merged_df.groupBy("part").count().collect()
        )
        return range_starts(merged_df)

    monkeypatch.setattr(capture_index, "_range_starts", range_starts_spy)
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "the same")] * 2_000, PAGES_SCHEMA
    )
    index = merge_runs(
        read_capture_runs(write_archives(pages, str(tmp_path))), range_captures=200
    )
    actual = index.select("rank", "capture_number").collect()
    assert (
        sorted(actual) == [(i, i) for i in range(2_000)] and max(partition_sizes) < 400
    )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data[:-9], "ends inside"),
        (
            lambda data: gzip.compress(
                gzip.decompress(data).replace(b"hello", b"jello")
            ),
            "digest",
        ),
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, damage, complaint):
    archives = write_archives(
        spark.createDataFrame([(1, "u", "hello")], PAGES_SCHEMA), str(tmp_path)
    )
    archive_path = Path(archives.first().archive)
    # Simulate file corruption.
    archive_path.write_bytes(damage(archive_path.read_bytes()))
    with pytest.raises(PythonException, match=complaint):
        read_capture_runs(archives).collect()


def test_empty_input_produces_no_files_and_empty_index(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert merge_runs(read_capture_runs(archives)).isEmpty() and not list(
        tmp_path.iterdir()
    )
