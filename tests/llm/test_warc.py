"""Test WARC round trips and compare the capture index with a plain sort. Pages and corrupt files are synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from hashlib import sha1
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import capture_index, queries, queries_sql, warc
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def test_sample_records_match_sql(spark, sample):
    records_df = queries.archived_pages(spark, sample)
    assert_matches_sql(
        records_df.select(records_df.columns[:5]), sample, queries_sql.ARCHIVE_RECORDS
    )


def test_payloads_round_trip_and_are_readable_by_offset(spark, out):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "z" * 2**24,
    ]
    urls = {0: None, 1: "", 2: "http://example.com/a b\r\nWARC-Type: revisit"}
    warc.write_archives(
        make_pages_df(
            spark,
            [
                (n, urls.get(n, "http://é.example/"), text)
                for n, text in enumerate(texts)
            ],
        ),
        out,
    )
    records = sorted(
        warc.read_archives(spark, out).collect(), key=lambda record: int(record.page_id)
    )
    assert [record.payload.decode() for record in records] == [
        text or "" for text in texts
    ]
    assert [record.url for record in records[1:4]] == [
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20revisit",
        "http://é.example/",
    ]
    for record in records:
        archive_bytes = Path(record.file.removeprefix("file:")).read_bytes()
        record_bytes = gzip.decompress(
            archive_bytes[record.offset : record.offset + record.length]
        )
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert record.file.endswith(".warc.gz") and record_bytes in gzip.decompress(
            archive_bytes
        )


def test_only_large_duplicate_payloads_become_revisit_records(spark, out):
    large, small = "é" * 500, "é" * 499 + "e"
    rows = [
        (1, "u", large),
        (10, "u", large),
        (9, "u", large),
        (9, "u", large),
        (None, "u", large),
    ]
    warc.write_archives(
        make_pages_df(spark, [*rows, (3, "u", small), (4, "u", small)]), out
    )
    records_df = warc.read_archives(spark, out)
    revisit = (1000, sha1(large.encode()).hexdigest(), "revisit", "10")
    expected = [(page_id, *revisit) for page_id in ("1", "9", "9", None)] + [
        ("10", *revisit[:2], "response", None)
    ]
    expected += [
        (page_id, 999, sha1(small.encode()).hexdigest(), "response", None)
        for page_id in "34"
    ]
    assert_rows_equal(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == 7
    archive_text = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.gz")
    ).decode()
    original_id = records_df.filter("page_id = '10'").first().record_id
    assert (
        archive_text.count(large) == 1
        and archive_text.count(f"WARC-Refers-To: {original_id}") == 4
    )


def test_reads_uncompressed_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    records_df = warc.read_archives(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("offset", "payload"), [(0, b"hi"), (len(record), b"hi")]
    )
    assert_rows_equal(
        capture_index.build_capture_index(records_df).select("offset", "capture_no"),
        [(0, 1), (len(record), 2)],
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    with pytest.raises(Exception, match="not a whole WARC file"):
        warc.read_archives(spark, str(tmp_path)).collect()


@given(st.lists(st.lists(st.sampled_from([0, 0.0, 1, 1.0, 2])).map(sorted)))
@settings(database=None, deadline=None, derandomize=True)
def test_loser_tree_merge_is_stable(runs):
    assert repr(list(capture_index.merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "http://www.Example.com/a?y&x#top": "com,example)/a?x&y",
        "https://user@m.example.com:443": "com,example,m)/",
        "example.org:8080?q": "org,example:8080)/?q",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows_equal(
        urls_df.select("url", capture_index.url_key("url")), expected_keys.items()
    )


def test_captures_are_ordered_across_range_partitions_with_skewed_url(
    spark, out, many_tasks
):
    rng = random.Random(0)
    start = datetime(1969, 12, 1)
    urls = [
        "http://hot.example/",
        "https://www.hot.example/#top",
        *(f"http://example.org/{n}" for n in range(4)),
    ]
    rows = [
        (n, rng.choice(urls), "page", start + timedelta(days=rng.randrange(90)))
        for n in range(600)
    ]
    captures_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, seen timestamp_ntz"
    )
    warc.write_archives(captures_df, out, time_column="seen")
    index_df = capture_index.build_capture_index(
        warc.read_archives(spark, out), captures_per_range=40
    )
    actual = sorted(
        to_tuples(
            index_df.select(
                "position", "url_key", "date", "capture_no", "n_captures", "page_id"
            )
        )
    )
    keys = [row[1] for row in actual]
    assert [row[0] for row in actual] == list(range(1, 601)) and len(set(keys)) == 5
    assert [row[1:3] for row in actual] == sorted(row[1:3] for row in actual)
    for position, key, date, capture_no, n_captures, page_id in actual:
        assert (capture_no, n_captures) == (position - keys.index(key), keys.count(key))
        assert date.replace(tzinfo=None) == rows[int(page_id)][3]


def test_empty_table(spark, out):
    warc.write_archives(make_pages_df(spark, []), out)
    assert capture_index.build_capture_index(warc.read_archives(spark, out)).isEmpty()
