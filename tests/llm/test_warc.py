"""Tests that pages round-trip through WARC archives and the merged index is globally sorted."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from holdfast.llm.capture_index import add_capture_history, merge_captures, url_key
from holdfast.llm.loser_tree import merge_runs
from holdfast.llm.queries import archived_pages
from holdfast.llm.warc import read_archives, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, digest, read_sample_rows, table
from tests.support import collect_by_key, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIME = datetime(2024, 3, 10, 2, 30)


def test_pages_round_trip_and_duplicates_refer_to_lowest_page_id(spark, folder):
    # One synthetic page mimics a WARC record, and one URL attempts header injection.
    bodies = [
        *EDGE_CASE_TEXTS,
        *["é" * 50, "x" * 99] * 3,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        "long " * 3_400_000,
    ]
    rows = [(-i, f"http://é.example/{i}", body) for i, body in enumerate(bodies)]
    rows += [(1, None, "no url"), (2, "http://a.example/\r\nWARC-Type: revisit", "")]
    pages_df = table(spark, PAGES_SCHEMA, [*rows, rows[4], (None, "http://no.id", "")])
    write_archives(
        pages_df.selectExpr("*", "1 AS original", "2 AS text"),
        folder,
        CRAWL_TIME,
        records_per_archive=3,
    )

    captures = collect_by_key(read_archives(folder, with_payloads=True), "page_id")
    assert (captures[1]["url"], captures[2]["url"]) == (
        None,
        "http://a.example/%0D%0AWARC-Type:%20revisit",
    )
    assert len(captures) == len(rows)
    for page_id, _, html in rows:
        capture = captures[page_id]
        payload = (html or "").encode()
        original_id = (
            min(row[0] for row in rows if row[2] == html)
            if len(payload) >= 100
            else page_id
        )
        expected = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        assert (
            capture["record_type"],
            capture["refers_to"],
            capture["payload"],
        ) == expected
        assert (capture["payload_bytes"], capture["payload_digest"]) == (
            len(payload),
            digest(html or ""),
        )
        assert capture["fetched_at"] == CRAWL_TIME
        gzip_member = Path(folder.path, capture["file"]).read_bytes()[
            capture["offset"] :
        ][: capture["length"]]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {expected[0]}\r\n".encode()
        )


@pytest.mark.parametrize("fault", ["damaged", "cut off"])
def test_reading_corrupt_or_truncated_archive_raises(spark, folder, fault):
    write_archives(
        table(spark, PAGES_SCHEMA, [(1, "http://a.example", "intact")]),
        folder / "whole",
        CRAWL_TIME,
    )
    archive = b"".join(
        map(Path.read_bytes, Path(folder.path, "whole").glob("*.warc.gz"))
    )
    # Deliberately corrupt or truncate a copy of the archive.
    corrupted = gzip.compress(gzip.decompress(archive).replace(b"intact", b"broken"))
    (folder / "broken").create()
    Path(folder.path, "broken", "a.warc.gz").write_bytes(
        corrupted if fault == "damaged" else archive[:-9]
    )
    with pytest.raises(PythonException, match=fault):
        read_archives(folder / "broken").collect()


def test_equivalent_urls_canonicalize_to_same_key(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A/?b=1&a=2#top": "org,example)/a?a=2&b=1",
        "example.org/a?utm_source=feed&a=2&b=1": "org,example)/a?a=2&b=1",
        "http://user@blog.example.org": "org,example,blog)/",
        "http://example.org/a b\n": "org,example)/a%20b%20",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_capture_history_is_globally_sorted_when_url_spans_multiple_ranges(
    spark, folder
):
    rng = random.Random(4)
    urls = ["http://hot.example"] * 30 + [
        f"http://site{n % 7}.example/{n}" for n in range(40)
    ]
    timestamps = [
        CRAWL_TIME + timedelta(milliseconds=250 * n)
        for n in rng.sample(range(9000), 1200)
    ]
    rows = [
        (n, rng.choice(urls), rng.choice("ab"), timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    pages_df = table(spark, f"{PAGES_SCHEMA}, time timestamp_ntz", rows)
    write_archives(pages_df, folder, pages_df.time)
    index_df = merge_captures(read_archives(folder), run_lines=90, block_lines=3)
    captures = collect_rows(add_capture_history(index_df).orderBy("range_no", "place"))

    assert sorted((row["page_id"], row["fetched_at"]) for row in captures) == list(
        enumerate(timestamps)
    )
    assert captures == sorted(
        captures, key=lambda row: (row["url_key"], row["fetched_at"])
    )
    assert (
        len({row["range_no"] for row in captures if row["url_key"] == "example,hot)/"})
        > 2
    )
    for _, history in groupby(captures, lambda row: row["url_key"]):
        previous_digest = None
        for visit, row in enumerate(history, 1):
            assert (row["visit"], row["changed"]) == (
                visit,
                row["payload_digest"] != previous_digest,
            )
            previous_digest = row["payload_digest"]


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(
        item for run in runs for item in run
    )


def test_query_returns_all_sample_pages(spark, sample_dir):
    captures = collect_by_key(archived_pages(spark, sample_dir), "page_id")
    assert {page_id: row["payload_digest"] for page_id, row in captures.items()} == {
        row["page_id"]: digest(row["html"] or "")
        for row in read_sample_rows(sample_dir, "pages")
    }
